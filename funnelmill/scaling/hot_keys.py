"""Detect hot keys (sessions or users too large for one task) and process them separately.

Nearly all groups are small and are best processed in a single shuffle. Sampling detects the oversized
ones (monitors, crawlers, shared accounts), and only those use a multi-stage path where each task processes
only a slice of a group. Sampling affects only the choice of path and the number of tasks:
both paths produce exact results.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from funnelmill.functions.times import HOUR, bucket_index
from funnelmill.scaling.frames import get_shuffle_partitions
from funnelmill.settings import MAX_GROUP_ROWS, MAX_TASK_ROWS

# Expected number of sampled rows for a group at the size limit.
_SAMPLES_AT_GROUP_LIMIT = 50
# Group keys are hashed into this many buckets, which bounds the list of oversized groups.
_HASH_BUCKETS = 2**24
# Join skew detection: hash buckets per task, and sampling rate relative to the group size sample.
_BUCKETS_PER_TASK = 16
_JOIN_SAMPLE_DENSITY = 20
# Sampled row counts up to this threshold are too small to indicate a hot key.
_MIN_HOT_KEY_ROWS = 8
# Approximate upper bound on a row's memory use during sorting and grouping, relative to the shuffle write buffer.
_WORKING_ROW_WEIGHT = 4

GroupTransform = Callable[[DataFrame], DataFrame]


def build_oversized_group_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` matching groups estimated to exceed ``MAX_GROUP_ROWS``, or None if there are none.

    Hash collisions may also match a few small groups. Eagerly runs a Spark job to sample the data.
    """
    return _estimate_group_sizes(df, keys)[0]


def build_group_sample_filter(df: DataFrame) -> Column:
    """Return a predicate that selects a ``sample`` for ``transform_by_group_size`` as part of an existing scan."""
    return rand(seed=0) < 1 / _get_sampling_interval(df)


def estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts per join key, or None if no key needs salting.

    A key is hot if it has over half the average rows per task, and gets salts in proportion to its size.
    Salt counts are therefore bounded by the task count, not the row count. Eagerly runs a Spark job to sample the data.
    """
    num_tasks = get_shuffle_partitions(df)
    bucket_sql = f"pmod({_key_hash_sql(keys)}, {_BUCKETS_PER_TASK * num_tasks})"
    interval = max(
        1,
        MAX_GROUP_ROWS.of(df.sparkSession)
        // (_SAMPLES_AT_GROUP_LIMIT * _JOIN_SAMPLE_DENSITY),
    )
    bucket_sizes = dict(
        _sample_rows(df, interval).groupBy(expr(bucket_sql)).count().collect()
    )
    hot_threshold = max(sum(bucket_sizes.values()) / num_tasks / 2, _MIN_HOT_KEY_ROWS)
    buckets_by_salt_count = defaultdict(list)
    for bucket_id, size in sorted(bucket_sizes.items()):
        if size > hot_threshold:
            buckets_by_salt_count[
                2 ** math.ceil(math.log2(2 * size / hot_threshold))
            ].append(str(bucket_id))
    cases = " ".join(
        f"WHEN {bucket_sql} IN ({', '.join(ids)}) THEN {count}"
        for count, ids in buckets_by_salt_count.items()
    )
    return expr(f"CASE {cases} ELSE 1 END") if cases else None


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    regular_fn: GroupTransform,
    oversized_fn: GroupTransform,
    gather: bool = False,
    min_tasks: int = 0,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Transform regular and oversized groups separately and union the results, which must have the same columns.

    With ``gather``, the input to ``regular_fn`` is repartitioned by ``keys``. The task count then scales with the
    row count, starting at ``min_tasks``, which bounds the memory each task needs for sorting and grouping.

    Without ``gather``, passing a ``sample`` selected with ``build_group_sample_filter`` avoids an extra scan.
    """
    is_oversized, regular_row_count, num_splits = _estimate_group_sizes(
        df, keys, None if gather else sample
    )
    regular_df = df if is_oversized is None else df.where(~is_oversized)
    result = regular_fn(
        _repartition_by_keys(regular_df, keys, regular_row_count, num_splits, min_tasks)
        if gather
        else regular_df
    )
    return (
        result
        if is_oversized is None
        else result.unionByName(oversized_fn(df.where(is_oversized)))
    )


def transform_within_groups(
    df: DataFrame, keys: Sequence[str], transform: GroupTransform
) -> DataFrame:
    """Apply ``transform``, a chain of aggregations and windows that all group by ``keys`` or a superset of them.

    Regular groups are shuffled once for the whole chain. For oversized groups, each step still performs partial
    aggregation before shuffling by its own, finer-grained key.
    """
    return transform_by_group_size(df, keys, transform, transform, gather=True)


def hour_slice() -> Column:
    """Return the ``_hour`` column used to split an oversized group into hourly buckets."""
    return bucket_index(col("epoch_s"), HOUR).alias("_hour")


def deduplicate_with_counts(df: DataFrame, max_copies: int | None = None) -> DataFrame:
    """Deduplicate rows and add their occurrence count as ``_copies``, capped at ``max_copies`` if given."""
    return df.groupBy(*df.columns).agg(
        least(F.count("*"), lit(max_copies)).alias("_copies")
    )


def limit_duplicates(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` of each row, for computations that further duplicates cannot affect."""
    copy_index = explode(sequence(lit(1), "_copies"))
    return (
        deduplicate_with_counts(df, max_copies)
        .withColumn("_copies", copy_index)
        .drop("_copies")
    )


def _get_sampling_interval(df: DataFrame) -> int:
    return max(1, MAX_GROUP_ROWS.of(df.sparkSession) // _SAMPLES_AT_GROUP_LIMIT)


def _estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], sample: DataFrame | None = None
) -> tuple[Column | None, int, int]:
    """Estimate (oversized group predicate, row count of other groups, input split count) from a single sample."""
    max_group_rows = MAX_GROUP_ROWS.of(df.sparkSession)
    interval = _get_sampling_interval(df)
    hash_sql = _key_hash_sql(keys)
    estimated_size = col("count") * interval
    sample = _sample_rows(df, interval) if sample is None else sample
    sample = sample.select(
        expr(hash_sql).alias("group"), spark_partition_id().alias("split")
    )
    group_counts = sample.groupBy("group").agg(
        F.count("*").alias("count"), F.max("split").alias("split")
    )
    buckets, regular_row_count, num_splits = group_counts.agg(
        collect_set(
            when(estimated_size > max_group_rows, pmod("group", lit(_HASH_BUCKETS)))
        ),
        zeroifnull(F.sum(when(estimated_size <= max_group_rows, estimated_size))),
        zeroifnull(F.max("split")) + 1,
    ).first()
    in_list = ", ".join(map(str, sorted(buckets)))
    return (
        expr(f"pmod({hash_sql}, {_HASH_BUCKETS}) IN ({in_list})") if buckets else None,
        regular_row_count,
        num_splits,
    )


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int, num_splits: int, min_tasks: int
) -> DataFrame:
    """Repartition by ``keys`` to about ``MAX_TASK_ROWS`` rows per task, unless the shuffle write would need more memory.

    By default, Spark coalesces partitions by compressed size, which is much smaller than their in-memory
    size. Allow this only when there are too few rows to fill one task per core.

    Spark streams shuffle output up to the bypass merge threshold. Above it, each map task buffers its whole split
    in memory, so exceed the threshold only when a split needs less memory than a reduce task's partition would.
    """
    spark = df.sparkSession
    shuffle_partitions = get_shuffle_partitions(df)
    num_tasks = max(math.ceil(row_count / MAX_TASK_ROWS.of(spark)), min_tasks)
    if num_tasks < min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return df.repartition(*keys)
    num_tasks = max(num_tasks, shuffle_partitions)
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if num_splits * _WORKING_ROW_WEIGHT < bypass_threshold:
        num_tasks = min(num_tasks, bypass_threshold)
    return df.repartition(num_tasks, *keys)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _sample_rows(df: DataFrame, interval: int) -> DataFrame:
    """Sample approximately one in every ``interval`` rows.

    Rows read directly from Parquet are sampled by file name and row index. Spark pushes that filter
    down to the scan, whereas ``DataFrame.sample`` would require parsing every row first.
    """
    if not _has_row_index(df):
        return df.sample(1 / interval, seed=0)
    return df.where(
        f"pmod(hash(_metadata.file_name, _metadata.row_index), {interval}) = 0"
    )


def _has_row_index(df: DataFrame) -> bool:
    try:
        metadata = df.select(df.metadataColumn("_metadata"))
    except AnalysisException:
        return False
    return "row_index" in metadata.schema[0].dataType.names
