"""Deterministic shuffling and sharding using a Feistel permutation of the global row numbers.

Row ``n`` maps to position ``p = permutation(n)``, which is slot ``p // shards`` of shard ``p % shards``. Shard sizes
therefore differ by at most one row, and a reader can compute which row is in a slot without a lookup table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, spark_partition_id, xxhash64

from funnelmill.llm.arrays import mix_bits
from funnelmill.llm.frames import LOW_DISK_CONF, pack_columns, unpack_columns
from funnelmill.scaling.numbering import with_global_position
from funnelmill.settings import overridden

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers from 0 to ``size - 1``.

    The Feistel network's domain is ``size`` rounded up to a power of four. Out-of-range outputs are permuted again
    until they are in range (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def places(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seeds = np.full(_FEISTEL_ROUNDS, self.seed % 2**64, np.uint64)
        return mix_bits(
            mix_bits(seeds) + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be from 0 to {self.size - 1}")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        half_mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & half_mask
            for key in round_keys:
                left, right = right, left ^ (mix_bits(right + key) & half_mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, all zero-based and contiguous.

    Rows are numbered by ``doc_id``, nulls first, then by a hash of ``text``, so the result is independent of the
    input partitioning. Rows that tie on both get distinct slots in arbitrary order.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is required")
    # Salt the sort key with the input partition id so that heavily duplicated rows can be spread across tasks.
    sort_keys = {
        "doc_id": col("doc_id"),
        "content": xxhash64("text"),
        "origin": spark_partition_id(),
    }
    with overridden(docs.sparkSession, LOW_DISK_CONF):
        numbered = with_global_position(
            pack_columns(docs, **sort_keys), list(sort_keys), "position"
        )
    permutation = FeistelPermutation(numbered.count(), seed)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.places(row_numbers.to_numpy()))

    permuted = numbered.withColumn("row_number", col("position") - 1).withColumn(
        "place", permute("row_number")
    )
    shard_columns = {
        "shard": (col("place") % num_shards).cast("int"),
        "slot": expr(f"place div {int(num_shards)}"),
    }
    return unpack_columns(
        permuted.withColumns(shard_columns), "row_number", "shard", "slot"
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned as ``shard=<n>/``. Within a shard, file name order is slot order."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
