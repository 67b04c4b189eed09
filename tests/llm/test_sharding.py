import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmill.llm import queries
from funnelmill.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    are_input_columns_preserved,
    read,
    with_conflicting_columns,
)


@settings(deadline=None, database=None)
@given(st.integers(0, 1100), st.integers(-(2**63), 2**63))
def test_permutation_is_bijective_and_round_trips_at_any_size(size, seed):
    permutation = FeistelPermutation(size, seed)
    row_numbers = np.arange(size)
    positions = permutation.places(row_numbers)
    assert np.array_equal(np.sort(positions), row_numbers) and np.array_equal(
        permutation.row_numbers(positions), row_numbers
    )


def test_positions_are_uncorrelated_with_row_numbers_and_across_seeds():
    row_numbers = np.arange(20_000)
    correlations = np.corrcoef(
        [
            row_numbers,
            *(
                FeistelPermutation(len(row_numbers), seed).places(row_numbers)
                for seed in (0, 1)
            ),
        ]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.03
    large_permutation = FeistelPermutation(10**15)
    assert large_permutation.row_numbers(
        large_permutation.places([10**15 - 1])
    ).tolist() == [10**15 - 1]
    with pytest.raises(ValueError):
        large_permutation.places([-1])


def test_shard_and_slot_match_permuted_row_number(spark, corpus):
    docs = sorted(
        (doc["doc_id"], (doc["text"] or "").encode())
        for doc in read(corpus, "documents")
    )
    positions = FeistelPermutation(len(docs)).places(np.arange(len(docs)))
    result = queries.feistel_shards(spark, corpus)
    assert collect_sorted_rows(result) == [
        (
            doc_id,
            len(text) + 1,
            zlib.crc32(text),
            "rows",
            position % 8,
            position // 8,
            None,
        )
        for (doc_id, text), position in zip(docs, positions)
    ]
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]


def test_duplicate_rows_get_distinct_slots_regardless_of_partitioning(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, ["a", "b", None] * 30, ids=[7, 7, None] * 30)
    )
    assigned = assign_shards(docs, 4, seed=5)
    assert collect_sorted_rows(assigned.select("slot", "shard")) == [
        divmod(position, 4) for position in range(90)
    ]
    assert collect_sorted_rows(
        assign_shards(docs.repartition(5), 4, seed=5)
    ) == collect_sorted_rows(assigned) and are_input_columns_preserved(assigned)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, ["text"] * 200), 2),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(100))
