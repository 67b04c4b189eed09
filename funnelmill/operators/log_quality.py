"""Data quality and arrival delay reports for raw log files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    min_by,
    timestamp_seconds,
    when,
)

from funnelmill.functions.times import DAY, epoch_to_date, epoch_seconds
from funnelmill.operators.parsing import REJECT_REASONS, events_of_lines, parse_lines


def summarize_file_quality(lines: DataFrame) -> DataFrame:
    """Return each file's line counts by parse outcome and its earliest and latest accepted timestamps."""
    is_valid = col("reason").isNull()
    valid_ts = when(is_valid, timestamp_seconds("epoch_s"))
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(is_valid).alias("accepted"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in REJECT_REASONS
            ),
            F.min(valid_ts).alias("first_ts"),
            F.max(valid_ts).alias("last_ts"),
        )
    )


def validate_files_for_strict_load(lines: DataFrame) -> DataFrame:
    """Report whether each file would pass a strict load and, if not, the first line that fails."""
    reason_counts = (
        parse_lines(lines, strict=True)
        .groupBy("file_name", "reason")
        .agg(count("*").alias("lines"), F.min("line_no").alias("line_no"))
    )
    is_fatal = col("reason").isNotNull()
    fatal_line_no = when(is_fatal, col("line_no"))
    return reason_counts.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(is_fatal, col("lines")).otherwise(0)).alias("fatal_lines"),
        F.min(fatal_line_no).alias("first_fatal_line_no"),
        min_by("reason", fatal_line_no).alias("first_reason"),
        bool_and(~is_fatal).alias("loadable"),
    )


def compute_arrival_delays(lines: DataFrame) -> DataFrame:
    """Summarize the delay from event time to landing time, and count source files, per event date."""
    delay = epoch_seconds(col("landed_at")) - col("epoch_s")
    buckets = {
        "line_count": lit(True),
        "early": delay < 0,
        "within_1d": delay.between(0, DAY),
        "within_3d": delay.between(DAY + 1, 3 * DAY),
        "later": delay > 3 * DAY,
    }
    return (
        events_of_lines(lines)
        .groupBy(epoch_to_date(col("epoch_s")).alias("event_dt"), "file_name")
        .agg(
            *(count_if(condition).alias(name) for name, condition in buckets.items()),
            F.max(delay).alias("delay"),
        )
        .groupBy("event_dt")
        .agg(
            *(F.sum(name).alias(name) for name in buckets),
            F.max("delay").alias("max_delay_seconds"),
            count("*").alias("file_count"),
        )
    )
