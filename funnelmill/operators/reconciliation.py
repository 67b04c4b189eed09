"""Reconcile a fact table with the plain and timed rollups built from the same log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    grouping,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from funnelmill.functions.event_lists import ITEM_OVERHEAD
from funnelmill.functions.steps import Steps, step_list
from funnelmill.functions.times import DateRange
from funnelmill.operators.pieces import (
    compute_sequence_depths_from_pieces,
    compute_timed_depths_from_pieces,
)
from funnelmill.scaling.frames import union_all
from funnelmill.schema import SESSION_KEYS


def control_totals(
    fact: DataFrame,
    skipped_rows: DataFrame,
    plain: DataFrame,
    timed: DataFrame,
    steps: Steps,
    dates: DateRange,
) -> DataFrame:
    """Compute control totals per date: ``fact_rows`` and counts for the sessions that start on that date.

    The counts are ``sessions``, ``session_events``, sessions passing all steps under each rule, and ``disagreeing``
    sessions, whose date or events differ across the three tables. The rollups must hold the complete sessions that
    start within ``dates``, so they are also checked against ``skipped_rows``: fact rows not loaded due to their date.

    Tokens may contain commas, so event lists are compared by byte length instead of being split. The plain and timed
    formats differ by a fixed number of bytes per event, and the fact rows determine the expected length of each.
    """
    passed_all_steps = col("depth") == len(step_list(steps))
    event_dt = col("event_dt")
    # A session's fact row sizes sum to the length of its event list plus one extra comma.
    event_bytes = octet_length("event") + 1
    list_bytes = octet_length("events") + 1
    all_facts = fact.withColumn("is_loaded", lit(True)).unionByName(
        skipped_rows.withColumn("is_loaded", lit(False))
    )
    plain = compute_sequence_depths_from_pieces(
        plain.withColumn("plain_bytes", list_bytes), steps, summed=["plain_bytes"]
    )
    timed = compute_timed_depths_from_pieces(
        timed.withColumn("timed_bytes", list_bytes), steps, summed=["timed_bytes"]
    )
    source_metrics = [
        all_facts.select(
            *SESSION_KEYS,
            event_dt.alias("fact_dt"),
            event_bytes.alias("fact_bytes"),
            "is_loaded",
        ),
        plain.select(
            *SESSION_KEYS,
            event_dt.alias("plain_dt"),
            "plain_bytes",
            passed_all_steps.alias("sequence_passed"),
        ),
        timed.select(
            *SESSION_KEYS,
            event_dt.alias("timed_dt"),
            "timed_bytes",
            passed_all_steps.alias("timed_passed"),
        ),
    ]
    is_in_scope = dates.covers(F.min("fact_dt")) | (
        F.count("plain_dt") + F.count("timed_dt") > 0
    )
    rollup_event_count = (F.sum("timed_bytes") - F.sum("plain_bytes")) / ITEM_OVERHEAD
    is_consistent = (rollup_event_count == F.count("fact_dt")) & expr(
        "sum(plain_bytes) = sum(fact_bytes) AND min(plain_dt) = min(fact_dt) AND min(timed_dt) = min(fact_dt)"
    )
    session_aggregates = {
        "sessions": F.count("timed_dt"),
        "session_events": rollup_event_count.cast("bigint"),
        "sequence_passed": count_if("sequence_passed"),
        "timed_passed": count_if("timed_passed"),
        "disagreeing": (~is_consistent.eqNullSafe(True)).cast("int"),
    }
    # Use grouping sets to aggregate by session and by fact date in a single scan of the fact table.
    is_session_group = grouping("fact_dt") == 1
    fact_row_count = count_if("is_loaded")
    counts = (
        union_all(source_metrics)
        .groupingSets([list(SESSION_KEYS), ["fact_dt"]], *SESSION_KEYS, "fact_dt")
        .agg(
            when(is_session_group, F.min("timed_dt"))
            .otherwise(F.min("fact_dt"))
            .alias("event_dt"),
            when(~is_session_group, fact_row_count).alias("fact_rows"),
            *(
                when(is_session_group, count).alias(name)
                for name, count in session_aggregates.items()
            ),
            when(is_session_group, is_in_scope)
            .otherwise(fact_row_count > 0)
            .alias("is_wanted"),
        )
        .where("is_wanted")
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("fact_rows", *session_aggregates)
    ]
    return counts.groupBy("event_dt").agg(*totals)
