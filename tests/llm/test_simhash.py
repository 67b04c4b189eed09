import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from funnelmill.llm import queries
from funnelmill.llm.hamming_trie import PatriciaTries
from funnelmill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    are_input_columns_preserved,
    generate_prose,
    read,
    with_conflicting_columns,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(fingerprints, labels, max_distance=4):
    fingerprints, labels = np.array(fingerprints, np.uint64), np.array(labels, np.int64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while not np.array_equal(
        labels,
        min_labels := np.array([labels[row].min() for row in adjacency], np.int64),
    ):
        labels = min_labels
    return labels.tolist()


@pytest.mark.parametrize("max_distance", [0, 1, 4, 9])
def test_trie_components_match_brute_force(max_distance):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < 1500:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        )
    fingerprints = np.sort(np.array(fingerprints, np.uint64))
    roots = PatriciaTries(
        fingerprints, np.array([0]), np.array([len(fingerprints)])
    ).components(max_distance)
    assert roots.tolist() == label_connected_components(
        fingerprints, range(len(fingerprints)), max_distance
    )


def test_dense_cluster_avoids_all_pairs_comparison(monkeypatch):
    original_descend = PatriciaTries._descend
    pair_counts = []
    monkeypatch.setattr(
        PatriciaTries,
        "_descend",
        lambda tries, *args: pair_counts.append(len(args[0]))
        or original_descend(tries, *args),
    )
    fingerprints = np.arange(2**16, dtype=np.uint64)
    assert (
        not PatriciaTries(fingerprints, np.array([0]), np.array([len(fingerprints)]))
        .components(4)
        .any()
    )
    assert sum(pair_counts) < 100 * len(fingerprints)


def test_simhash_groups_match_brute_force(spark, corpus):
    docs = read(corpus, "documents")
    result_df = queries.simhash_groups(spark, corpus)
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [fingerprint(doc["text"]) for doc in docs]
    assert collect_sorted_rows(result_df) == sorted(
        zip(
            ids,
            map("{:016x}".format, fingerprints),
            label_connected_components(fingerprints, ids),
        )
    )
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]


def test_splitting_oversized_cells_preserves_components(spark):
    texts = [
        f"{generate_prose('shared', 500)} {generate_prose(seed, 22)}"
        for seed in range(60)
    ]
    expected = label_connected_components(list(map(fingerprint, texts)), range(60))
    assert 1 < len(set(expected)) < 50
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), max_cell_size=16
    )
    assert collect_sorted_rows(groups_df.select("doc_id", "component_id")) == list(
        enumerate(expected)
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    base_text = generate_prose("story", 2000)
    rows = [
        (5, base_text),
        (3, f"{base_text} end"),
        (3, f"{base_text} end"),
        (None, base_text),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[6],
        rows[1],
        rows[4],
    ]
    assert deduplicated_df.columns == docs_df.columns and are_input_columns_preserved(
        deduplicated_df
    )
