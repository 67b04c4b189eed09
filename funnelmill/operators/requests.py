"""Evaluate a table of funnel requests (``schema.REQUEST_SCHEMA``) in a single pass over the event lists.

The scan is pruned to the requested runs and dates. Totals come from daily session counts. Each session is joined
only to requests that cover its run and date, and is evaluated only if it contains the request's first step. Steps
are passed as column values, so the number of passes does not grow with the number of requests. Rollups that are
split into pieces are processed without reassembling them.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    contains,
    explode_outer,
    expr,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from funnelmill.functions.sequence_parts import (
    sequence_depth_from_parts,
    summarize_part,
)
from funnelmill.functions.steps import (
    DEFAULT_WINDOW_MINUTES,
    longest_literal,
    sequence_depth_by_row,
    split_steps,
    step_pieces,
    timed_depth_by_row,
)
from funnelmill.functions.times import parse_day
from funnelmill.operators.parsing import filter_accepted
from funnelmill.operators.pieces import (
    extract_rollup_events,
    filter_first_pieces,
    collect_in_piece_order,
    split_by_piece_count,
)
from funnelmill.operators.rollups import rollup_items, may_have_token, rollup_tokens
from funnelmill.scaling.frames import union_all, ensure_min_parallelism
from funnelmill.scaling.lookups import look_up
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.scratch import materialize

_RUN_DATE_KEYS = ["run_id", "event_dt"]
# Prune the scan for up to this many requests. Larger batches would cover nearly all dates and tokens anyway.
_MAX_REQUESTS_FOR_PRUNING = 2_000


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid requests."""
    reason = (
        when(split_steps(col("funnel_events")).isNull(), "no_steps")
        .when(parse_day(col("start_date")).isNull(), "bad_start_date")
        .when(parse_day(col("end_date")).isNull(), "bad_end_date")
    )
    return requests.withColumn("reason", reason)


def answer_sequence_requests(
    requests: DataFrame, rollups: DataFrame, latest_run_id: int | None = None
) -> DataFrame:
    """Evaluate each valid request as a sequence funnel over plain or typed rollups.

    Each result has ``request_id``, ``steps``, ``total_events`` and ``passed``, an array of session counts per step.
    ``latest_run_id`` is used for requests with no run ID, and defaults to the maximum ``run_id`` in ``rollups``.
    """
    request_dates, rollups, _ = _prune_to_requested_dates(
        requests, rollups, latest_run_id
    )
    steps = col("steps")
    search_terms = col("sought")
    tokens = col("tokens")
    request_lookup = request_dates.withColumns(
        {"sought": step_pieces(steps), "needed": longest_literal(steps[0])}
    )
    single_piece, multi_piece = split_by_piece_count(rollups)
    sessions = ensure_min_parallelism(
        single_piece.select(
            *_RUN_DATE_KEYS, *SESSION_KEYS, rollup_tokens(single_piece).alias("tokens")
        )
    )
    candidates = look_up(
        sessions, request_lookup, _RUN_DATE_KEYS, spread_by=SESSION_KEYS
    ).where(contains(tokens, "needed"))
    depth_dfs = [
        candidates.withColumn(
            "depth", sequence_depth_by_row(tokens, search_terms, size(steps))
        )
    ]
    if multi_piece is not None:
        parts = look_up(
            multi_piece.withColumn("tokens", rollup_tokens(multi_piece)),
            request_lookup,
            _RUN_DATE_KEYS,
            [*SESSION_KEYS, "piece"],
        )
        summaries = collect_in_piece_order(summarize_part(tokens, search_terms)).alias(
            "summaries"
        )
        summary_df = parts.groupBy(
            "request_id", *SESSION_KEYS, steps, search_terms
        ).agg(summaries)
        depth_dfs.append(
            summary_df.withColumn(
                "depth",
                sequence_depth_from_parts(col("summaries"), search_terms, size(steps)),
            )
        )
    return _aggregate_request_results(
        request_dates, union_all([df.select("request_id", "depth") for df in depth_dfs])
    )


def answer_timed_requests(
    requests: DataFrame, rollups: DataFrame, latest_run_id: int | None = None
) -> DataFrame:
    """Evaluate each valid request as a timed funnel over timed or typed rollups. See ``answer_sequence_requests``."""
    request_dates, rollups, step_lists = _prune_to_requested_dates(
        requests, rollups, latest_run_id
    )
    single_piece, multi_piece = split_by_piece_count(rollups)
    requested_tokens = None
    if step_lists:
        requested_tokens = sorted({step for steps in step_lists for step in steps})
        single_piece = single_piece.where(
            may_have_token(single_piece, *sorted({steps[0] for steps in step_lists}))
        )
    event_lists = ensure_min_parallelism(
        single_piece.select(*_RUN_DATE_KEYS, *SESSION_KEYS, "events")
    ).withColumn("events", rollup_items(single_piece, requested_tokens))
    if multi_piece is not None:
        latest_events = extract_rollup_events(
            multi_piece, [*_RUN_DATE_KEYS, *SESSION_KEYS], requested_tokens
        ).groupBy(*_RUN_DATE_KEYS, *SESSION_KEYS, "event")
        latest_events = latest_events.agg(F.max("epoch_s").alias("epoch_s")).groupBy(
            *_RUN_DATE_KEYS, *SESSION_KEYS
        )
        event_lists = event_lists.union(
            latest_events.agg(collect_list(struct("epoch_s", "event")))
        )
    # Sort descending so that array_position finds each token's latest occurrence, which is its step time.
    sessions = (
        event_lists.withColumn("items", sort_array("events", asc=False))
        .select(
            *_RUN_DATE_KEYS,
            *SESSION_KEYS,
            col("items.event").alias("tokens"),
            col("items.epoch_s").alias("seconds"),
        )
        .withColumn("first_step", explode_outer(array_distinct("tokens")))
    )
    request_lookup = request_dates.withColumn("first_step", col("steps")[0])
    candidates = look_up(
        sessions,
        request_lookup,
        [*_RUN_DATE_KEYS, "first_step"],
        spread_by=SESSION_KEYS,
    )
    step_times = transform(
        "steps",
        lambda step: get("seconds", (array_position("tokens", step) - 1).cast("int")),
    )
    return _aggregate_request_results(
        request_dates,
        candidates.withColumn(
            "depth", timed_depth_by_row(step_times, col("window_minutes"))
        ),
    )


def explode_results_by_step(results: DataFrame) -> DataFrame:
    """Explode funnel results into one row per request and step."""
    return results.select("*", posexplode("steps").alias("index", "step")).select(
        "request_id",
        (col("index") + 1).alias("step_no"),
        "step",
        "total_events",
        get("passed", "index").alias("passed"),
    )


def _prune_to_requested_dates(
    requests: DataFrame, rollups: DataFrame, latest_run_id: int | None
) -> tuple[DataFrame, DataFrame, list[list[str]] | None]:
    """Return the dates covered by each request, the rollups pruned to those dates, and the requests' step lists.

    The first DataFrame has one row per valid request and covered date of its run, with the ``sessions`` count.
    A request with no sessions gets a single row with a null date and count. Above ``_MAX_REQUESTS_FOR_PRUNING``
    requests, the rollups are not pruned and the step lists are None.
    """
    latest_run_id = (
        rollups.agg(F.max("run_id")).first()[0]
        if latest_run_id is None
        else latest_run_id
    )
    valid_requests = filter_accepted(validate_requests(requests)).select(
        "request_id",
        split_steps(col("funnel_events")).alias("steps"),
        coalesce("window_minutes", lit(DEFAULT_WINDOW_MINUTES)).alias("window_minutes"),
        coalesce("run_id", lit(latest_run_id)).alias("chosen_run"),
        parse_day(col("start_date")).alias("first_day"),
        parse_day(col("end_date")).alias("last_day"),
    )
    request_rows = valid_requests.take(_MAX_REQUESTS_FOR_PRUNING + 1)
    step_lists = None
    if len(request_rows) <= _MAX_REQUESTS_FOR_PRUNING:
        rollups = rollups.where(_build_pruning_predicate(request_rows))
        step_lists = [request.steps for request in request_rows]
    daily_counts = (
        filter_first_pieces(rollups)
        .groupBy(*_RUN_DATE_KEYS)
        .agg(F.count("*").alias("sessions"))
    )
    join_condition = expr(
        "run_id = chosen_run AND event_dt BETWEEN first_day AND last_day"
    )
    request_dates = materialize(
        valid_requests.join(daily_counts, join_condition, "left").drop(
            "chosen_run", "first_day", "last_day"
        )
    )
    return request_dates, rollups, step_lists


def _build_pruning_predicate(requests: list[Row]) -> str:
    """Build a pushdown predicate on run and date, merging overlapping date ranges within each run."""
    ranges_by_run = defaultdict(list)
    for request in sorted(requests, key=lambda request: request.first_day):
        run_ranges = ranges_by_run[request.chosen_run]
        if run_ranges and request.first_day <= run_ranges[-1][1]:
            run_ranges[-1][1] = max(run_ranges[-1][1], request.last_day)
        elif request.chosen_run is not None:
            run_ranges.append([request.first_day, request.last_day])
    conditions = [
        f"run_id = {run_id} AND event_dt BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        for run_id, run_ranges in ranges_by_run.items()
        for start_date, end_date in run_ranges
    ]
    return " OR ".join(conditions) or "false"


def _aggregate_request_results(
    request_dates: DataFrame, session_depths: DataFrame
) -> DataFrame:
    """Sum each request's daily session counts, and count the sessions that passed each step from their ``depth``."""
    depth_counts = session_depths.groupBy("request_id", "depth").count()
    histogram = depth_counts.select("request_id", struct("depth", "count").alias("bar"))

    def count_passed_sessions(_: Column, index: Column) -> Column:
        passed_bins = F.filter("bars", lambda depth_bin: depth_bin["depth"] > index)
        total = aggregate(
            passed_bins["count"], lit(0).cast("bigint"), lambda acc, count: acc + count
        )
        return when(col("total_events") > 0, total)

    return (
        union_all([request_dates, histogram])
        .groupBy("request_id")
        .agg(
            any_value("steps", ignoreNulls=True).alias("steps"),
            zeroifnull(F.sum("sessions")).alias("total_events"),
            collect_list("bar").alias("bars"),
        )
        .select(
            "request_id",
            "steps",
            "total_events",
            transform("steps", count_passed_sessions).alias("passed"),
        )
    )
