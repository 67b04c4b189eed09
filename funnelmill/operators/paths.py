"""Path analysis: event transitions and common paths within sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    desc,
    flatten,
    get,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from funnelmill.functions.arrays import evaluate_once
from funnelmill.scaling.folds import OrderedFold, fold_in_order
from funnelmill.scaling.ordering import with_ordered_group_columns
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.scratch import materialize

PATH_SEPARATOR = " > "


def compute_transitions(events: DataFrame) -> DataFrame:
    """Compute the transition count, session count, probability and mean time gap per pair of consecutive tokens."""
    lags = {"from_event": ("event", 1), "from_s": ("epoch_s", 1)}
    count = col("transitions")

    def aggregate_by_session(ordered_events: DataFrame) -> DataFrame:
        return (
            ordered_events.where(col("from_event").isNotNull())
            .groupBy(*SESSION_KEYS, "from_event", col("event").alias("to_event"))
            .agg(
                F.count("*").alias("transitions"),
                F.sum(col("epoch_s") - col("from_s")).alias("waited"),
            )
        )

    return (
        with_ordered_group_columns(
            events, SESSION_KEYS, lags=lags, then=aggregate_by_session
        )
        .groupBy("from_event", "to_event")
        .agg(
            F.sum(count).alias("transitions"),
            F.count("*").alias("sessions"),
            F.sum("waited").alias("waited"),
        )
        .withColumn(
            "probability", count / F.sum(count).over(Window.partitionBy("from_event"))
        )
        .withColumn("mean_gap_seconds", col("waited") / count)
        .drop("waited")
    )


def count_paths_to_target(
    events: DataFrame, target: str, goal: str, path_length: int = 3
) -> DataFrame:
    """Count sessions by the path just before their first ``target``. ``paid`` counts those with a later ``goal``."""
    lags = {
        f"before_{offset}": ("event", offset) for offset in range(path_length, 0, -1)
    }
    token = col("event")
    return (
        with_ordered_group_columns(events, SESSION_KEYS, lags=lags)
        .where(token.isin(target, goal))
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min(when(token == target, struct("position", *lags))).alias("arrival"),
            F.max(when(token == goal, col("position"))).alias("last_goal"),
        )
        .where(col("arrival").isNotNull())
        .select("arrival.*", "last_goal")
        .groupBy(*lags)
        .agg(
            F.count("*").alias("sessions"),
            count_if(col("last_goal") > col("position")).alias("paid"),
        )
    )


def _collapse_consecutive_duplicates(tokens: Column) -> Column:
    def collapse(token_array: Column) -> Column:
        return F.filter(
            token_array,
            lambda token, index: ~token.eqNullSafe(get(token_array, index - 1)),
        )

    return evaluate_once(tokens, collapse)


def _count_paths(events: DataFrame, max_length: int) -> DataFrame:
    """Count sessions per ``path``, which is null if any hour of an oversized session exceeds ``max_length`` characters."""

    def build_path(items: Column) -> Column:
        return _collapse_consecutive_duplicates(items["event"])

    def build_partial_path(items: Column) -> Column:
        return when(
            length(array_join(build_path(items), PATH_SEPARATOR)) <= max_length,
            build_path(items),
        )

    fold = OrderedFold(
        build_path,
        build_partial_path,
        combine=lambda parts: _collapse_consecutive_duplicates(flatten(parts)),
        telling_copies=1,
    )
    return (
        fold_in_order(events, SESSION_KEYS, struct("epoch_s", "event"), fold, "tokens")
        .groupBy(array_join("tokens", PATH_SEPARATOR).alias("path"))
        .agg(F.count("*").alias("sessions"))
    )


def find_top_paths(events: DataFrame, count: int = 100) -> DataFrame:
    """Return the most common full paths, collapsing consecutive duplicate tokens and breaking ties lexicographically.

    An oversized session's path is built only if it could rank in the top ``count``: that is, if the session counts
    of all skipped paths and the most common long path together would reach the lowest-ranked result.
    """
    sessions, path = col("sessions"), col("path")
    max_length = 1024
    while True:
        path_counts = materialize(_count_paths(events, max_length))
        top_paths = (
            path_counts.where(path.isNotNull())
            .orderBy(desc("sessions"), "path")
            .limit(count)
        )
        total_sessions, skipped_sessions, max_long_path_sessions = path_counts.agg(
            F.sum(sessions),
            F.sum(when(path.isNull(), sessions)),
            F.max(when(length(path) > max_length, sessions).otherwise(0)),
        ).first()
        if (
            not skipped_sessions
            or top_paths.where(
                sessions > skipped_sessions + max_long_path_sessions
            ).count()
            == count
        ):
            break
        max_length *= 32
    ranked = top_paths.agg(
        sort_array(collect_list(struct(-sessions, path, sessions))).alias("ranked")
    )
    return ranked.select(posexplode("ranked").alias("index", "entry")).select(
        (col("index") + 1).alias("path_rank"),
        "entry.path",
        "entry.sessions",
        (col("entry.sessions") / lit(total_sessions)).alias("share"),
    )
