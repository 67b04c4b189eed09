"""Behavioural segmentation: k-means over the fraction of a session's events in each site area.

Clusters are initialised from each session's dominant area. This needs no random seed, keeps cluster
ids interpretable across runs, and gives a baseline that each iteration can only improve on.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.files import Location
from funnelmill.sources.scratch import materialize

Centres = dict[int, list[float]]

_MAX_ITERATIONS = 1_000
# The fit has converged when an iteration reassigns at most this fraction of sessions.
_CONVERGENCE_TOLERANCE = 0.005


def build_session_profiles(events: DataFrame, areas: Sequence[str]) -> DataFrame:
    """Return each session's ``event_count`` and ``profile``, the fraction of its tokens with each area prefix."""
    area_shares = [
        count_if(col("event").startswith(area)) / count("*") for area in areas
    ]
    return events.groupBy(*SESSION_KEYS).agg(
        count("*").alias("event_count"), array(*area_shares).alias("profile")
    )


def _nearest_cluster_id(centres: Centres) -> Column:
    def build_distance_struct(cluster_id: int) -> str:
        diffs = [
            f"(profile[{axis}] - {value!r}D)"
            for axis, value in enumerate(centres[cluster_id])
        ]
        return f"struct({' + '.join(f'{diff} * {diff}' for diff in diffs)} AS distance, {cluster_id} AS cluster_id)"

    if not centres:
        return lit(0)
    return expr(
        f"array_min(array({', '.join(map(build_distance_struct, centres))})).cluster_id"
    )


def fit_clusters(
    profiles: DataFrame, area_count: int, model_location: Location
) -> None:
    """Fit and save at most one cluster centre per area. Identical profiles are aggregated into one weighted row."""
    weighted_profiles = materialize(profiles.groupBy("profile").count())
    weight = col("count")
    # Decimal sums are independent of summation order, so a rerun produces the same centres.
    means = [
        F.sum((col("profile")[axis] * weight).cast("decimal(28, 12)")).cast("double")
        / F.sum(weight)
        for axis in range(area_count)
    ]
    previous_assignment = lit(-1)
    assignment = array_position("profile", array_max("profile")) - 1
    centres: Centres = {}
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            weighted_profiles.withColumns(
                {"cluster_id": assignment, "previous": previous_assignment}
            )
            .groupBy("cluster_id")
            .agg(
                array(*means).alias("centre"),
                F.sum(weight).alias("sessions"),
                F.sum(
                    when(col("cluster_id") != col("previous"), weight).otherwise(0)
                ).alias("moved"),
            )
            .collect()
        )
        centres = {cluster.cluster_id: cluster.centre for cluster in sorted(clusters)}
        if (
            sum(
                cluster.moved - _CONVERGENCE_TOLERANCE * cluster.sessions
                for cluster in clusters
            )
            <= 0
        ):
            break
        previous_assignment = assignment
        assignment = _nearest_cluster_id(centres)
    else:
        raise ArithmeticError(
            f"the clusters did not settle in {_MAX_ITERATIONS} passes"
        )
    model_data = {
        "cluster_id": pa.array(list(centres), pa.int32()),
        "centre": pa.array(list(centres.values()), pa.list_(pa.float64())),
    }
    model_location.spark.createDataFrame(pa.table(model_data)).write.parquet(
        model_location.path
    )


def assign_clusters(profiles: DataFrame, model_location: Location) -> DataFrame:
    """Add ``cluster_id``, the id of the nearest saved cluster centre."""
    return profiles.withColumn(
        "cluster_id",
        _nearest_cluster_id(
            dict(model_location.spark.read.parquet(model_location.path).collect())
        ),
    )
