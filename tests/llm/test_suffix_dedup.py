import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmill.llm import queries
from funnelmill.llm.suffix_array import build_suffix_arrays
from funnelmill.llm.suffix_dedup import remove_duplicate_substrings
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    are_input_columns_preserved,
    read,
    with_conflicting_columns,
)


def brute_force_dedup(texts, length):
    """Yield (original bytes, removed spans, retained bytes) for each text by counting every window of ``length`` bytes."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield text, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=40)
        | st.lists(st.sampled_from([b"\0", b"a", b"ab", b"\xff"])).map(b"".join)
    )
)
def test_build_suffix_arrays_sorts_suffixes_per_text(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start
            for _, start in sorted((text[start:], start) for start in range(len(text)))
        ]
        offset += len(text)
    sizes = np.array([len(text) for text in texts], int)
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), sizes).tolist()
        == expected
    )


def test_suffix_array_dedup_matches_brute_force(spark, corpus):
    docs = read(corpus, "documents")
    result_df = queries.suffix_array_dedup(spark, corpus)
    assert collect_sorted_rows(result_df) == sorted(
        (
            doc["doc_id"],
            len(text),
            len(text) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc, (text, spans, retained_bytes) in zip(
            docs, brute_force_dedup([doc["text"] for doc in docs], 200)
        )
    )
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + ["string"]


@pytest.mark.parametrize(("length", "pieces_per_array"), [(1, 32), (13, 2), (30, 1)])
def test_short_windows_in_split_arrays_match_brute_force_on_edge_cases(
    spark, as_if_huge, length, pieces_per_array
):
    rng = random.Random(length)
    fragments = ["a", "é", "b", "ab" * 9, "the same long phrase, again and again"]
    texts = [
        "".join(rng.choices(fragments, [9, 9, 9, 1, 1], k=rng.randrange(60)))
        for _ in range(40)
    ]
    texts += [None, "z", *["a row that is there twice, to the very last byte"] * 2]
    ids = [rng.choice([None, 0, i]) for i in range(40)] + [1] * 4
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(create_documents_df(spark, texts, ids)),
        length,
        pieces_per_array,
    )
    expected = [
        (doc_id, spans, retained_bytes)
        for doc_id, (_, spans, retained_bytes) in zip(
            ids, brute_force_dedup(texts, length)
        )
    ]
    assert collect_sorted_rows(
        result_df.select("doc_id", "spans", "kept")
    ) == sort_rows(expected) and are_input_columns_preserved(result_df)
