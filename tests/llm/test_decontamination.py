import random
import re

import pytest

from funnelmill.llm import queries
from funnelmill.llm.decontamination import decontaminate, find_contamination
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    are_input_columns_preserved,
    generate_prose,
    read,
    with_conflicting_columns,
)


def brute_force_contamination(docs, items, threshold=0.8):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def build_shingles(tokens, width):
        return set(zip(*(tokens[offset:] for offset in range(width))))

    items = [(item_id, tokenize(text)) for item_id, text in items if tokenize(text)]
    items = [
        (item_id, min(5, len(tokens)), build_shingles(tokens, min(5, len(tokens))))
        for item_id, tokens in items
    ]
    for doc_id, text in docs:
        doc_shingles = {
            width: build_shingles(tokenize(text), width)
            for width in {width for _, width, _ in items}
        }
        scores = [
            (item_id, len(shingles & doc_shingles[width]) / len(shingles))
            for item_id, width, shingles in items
        ]
        yield from (
            (doc_id, item_id, containment)
            for item_id, containment in scores
            if containment >= threshold
        )


def create_benchmark_df(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_contamination_matches_brute_force(spark, corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in read(corpus, "documents")]
    items = [(item["item_id"], item["text"]) for item in read(corpus, "benchmark")]
    result = queries.benchmark_containment(spark, corpus)
    assert_same_rows(
        collect_sorted_rows(result), list(brute_force_contamination(docs, items))
    )
    assert "Python" not in get_physical_plan(result)


@pytest.mark.parametrize("threshold", [0.8, 1.0])
def test_finds_partial_matches_at_threshold_in_every_size_partition(
    spark, threshold, either_route
):
    rng = random.Random(3)
    items = [
        generate_prose(size, size) for size in (3, 5, 6, 9, 14, 20, 21, 37, 70, 300)
    ]
    texts = [
        f"{generate_prose(f'a{n}', rng.choice([0, 2000]))} {' '.join(words[: round(len(words) * rng.uniform(0.7, 1.1))])}"
        for n, words in enumerate([item.upper().split() for item in items] * 12)
    ]
    expected = list(
        brute_force_contamination(enumerate(texts), list(enumerate(items)), threshold)
    )
    assert 25 < len(expected) < len(texts)
    matches = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        threshold=threshold,
    )
    assert_same_rows(collect_sorted_rows(matches), expected)


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    item = generate_prose("item", 30)
    texts = [item, "clean", f"{generate_prose(1, 500)} {item}", None, "clean"]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[1, 1, None, None, 1])
    )
    items = create_benchmark_df(spark, [item] * 2)
    clean_docs = decontaminate(docs, items)
    assert collect_sorted_rows(clean_docs.select("doc_id", "text")) == [
        (None, None),
        (1, "clean"),
        (1, "clean"),
    ]
    assert clean_docs.columns == docs.columns and are_input_columns_preserved(
        clean_docs
    )
    assert collect_sorted_rows(find_contamination(docs, items)) == [
        (None, 0, 1),
        (None, 1, 1),
        (1, 0, 1),
        (1, 1, 1),
    ]
