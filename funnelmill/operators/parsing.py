"""Parse pipe-delimited log lines into events, and convert between events and fact table rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    rtrim,
    size,
    split,
    when,
)

from funnelmill.functions.times import (
    epoch_to_date,
    epoch_seconds,
    parse_time,
    repair_time_format,
    time_text,
)
from funnelmill.scaling.frames import with_column_evaluated_once
from funnelmill.schema import EVENT_COLUMNS, EVENT_DEDUP_KEYS, LOG_FIELDS

TOO_FEW_FIELDS = "too_few_fields"
EMPTY_SESSION_ID = "empty_session_id"
BAD_TIMESTAMP = "bad_timestamp"
REJECT_REASONS = (TOO_FEW_FIELDS, EMPTY_SESSION_ID, BAD_TIMESTAMP)
REPLAYED = "replayed"


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``line`` into one column per field, plus ``epoch_s``, the ``event`` token and ``field_count``.

    ``reason`` is null for a valid line, otherwise the first of ``REJECT_REASONS`` that applies. In ``strict``
    mode, trailing empty fields are not counted, and an empty session id alone does not reject a line.
    """
    text = rtrim("line", lit("|")) if strict else col("line")
    fields = {
        name: expr(f"get(_fields, {index})") for index, name in enumerate(LOG_FIELDS)
    }
    split_lines = with_column_evaluated_once(
        lines, "_fields", split(coalesce(text, lit("")), r"\|")
    )
    with_epoch = with_column_evaluated_once(
        split_lines, "epoch_s", parse_time(fields["event_ts"])
    )
    reason = when(size("_fields") < len(LOG_FIELDS), TOO_FEW_FIELDS)
    if not strict:
        reason = reason.when(fields["session_id"] == "", EMPTY_SESSION_ID)
    derived_columns = {
        "event": concat_ws(
            ":", fields["category"], fields["action"], fields["event_name"]
        ),
        "field_count": size("_fields"),
        "reason": reason.when(col("epoch_s").isNull(), BAD_TIMESTAMP),
    }
    return with_epoch.withColumns(fields | derived_columns).drop("_fields")


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows with no reject ``reason``."""
    return df.where(col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a reject ``reason``."""
    return df.where(col("reason").isNotNull())


def events_of_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into events, with one column per field."""
    return filter_accepted(parse_lines(lines))


def to_fact_rows(events: DataFrame) -> DataFrame:
    """Convert events to fact rows, dated by event time and preserving the logged timestamp string."""
    return events.select(
        epoch_to_date(col("epoch_s")).alias("event_dt"), *EVENT_DEDUP_KEYS
    )


def retry_with_repaired_times(rejected: DataFrame) -> DataFrame:
    """Add a ``status`` to rejected lines: 'replayed' if only the timestamp format was wrong, else their ``reason``.

    Replayed lines also get their fact columns, with the repaired timestamp. These columns are null for other lines.
    """
    parsed = parse_lines(rejected.withColumnRenamed("reason", "status")).withColumn(
        "reason", col("status")
    )
    repaired = with_column_evaluated_once(
        parsed, "event_ts", repair_time_format(col("event_ts"))
    )
    epoch_s = when(col("reason") == BAD_TIMESTAMP, parse_time(col("event_ts")))
    return repaired.select(
        *rejected.columns,
        when(epoch_s.isNotNull(), REPLAYED).otherwise(col("reason")).alias("status"),
        epoch_to_date(epoch_s).alias("event_dt"),
        *(
            when(epoch_s.isNotNull(), col(name)).alias(name)
            for name in EVENT_DEDUP_KEYS
        ),
    )


def _has_required_fields() -> Column:
    not_null_sql = " AND ".join(
        f"{column} IS NOT NULL" for column in ("event_dt", *EVENT_DEDUP_KEYS)
    )
    return expr(f"{not_null_sql} AND session_id != ''")


def extract_fact_events(fact: DataFrame) -> DataFrame:
    """Extract events from fact rows with no nulls, a non-empty session id and a valid timestamp."""
    with_epoch = with_column_evaluated_once(
        fact.where(_has_required_fields()), "epoch_s", parse_time(col("event_ts"))
    )
    return with_epoch.where(col("epoch_s").isNotNull()).select(*EVENT_COLUMNS)


def find_invalid_fact_rows(fact: DataFrame, also: Column | None = None) -> DataFrame:
    """Return the rows that ``extract_fact_events`` drops, with their ``reason``, plus any rows matching ``also``."""
    reason = (
        when(col("session_id") == "", EMPTY_SESSION_ID)
        .when(~_has_required_fields(), "null_column")
        .when(parse_time(col("event_ts")).isNull(), BAD_TIMESTAMP)
    )
    with_reason = fact.withColumn("reason", reason)
    return (
        filter_rejected(with_reason)
        if also is None
        else with_reason.where(col("reason").isNotNull() | also)
    )


def filter_signed_in(df: DataFrame) -> DataFrame:
    """Drop rows with the empty user id, which all signed-out visitors share."""
    return df.where(col("user_id") != "")


def typed_events_to_lines(events: DataFrame, category: str, action: str) -> DataFrame:
    """Convert a table of ``ts``, ``user_id`` and ``event_type``, with no session ids, to log lines.

    Events are sessionized by user and UTC day. Rows containing a null are dropped, as are event types
    that the log or rollup format cannot represent.
    """
    is_tz_aware = dict(events.dtypes)["ts"] == "timestamp"
    epoch_s = col("ts").cast("bigint") if is_tz_aware else epoch_seconds(col("ts"))
    user_id = col("user_id").cast("string")
    fields = {
        "user_id": user_id,
        "event_ts": time_text(epoch_s),
        "event_name": col("event_type"),
        "category": lit(category),
        "action": lit(action),
        "session_id": concat_ws("-", user_id, epoch_to_date(epoch_s).cast("string")),
    }
    valid_events = events.dropna(subset=["ts", "user_id", "event_type"]).where(
        ~col("event_type").rlike(r"[|\[\]\r\n]")
    )
    return valid_events.select(
        concat_ws("|", *(fields.get(name, lit("")) for name in LOG_FIELDS)).alias(
            "line"
        )
    )
