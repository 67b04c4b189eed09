"""Schemas for log lines, events, the fact table, rollups and funnel requests."""

# The fields of a pipe-delimited log line, in order. Extra trailing fields are ignored.
LOG_FIELDS = (
    "user_id",
    "event_id",
    "event_ts",
    "event_name",
    "category",
    "action",
    "item",
    "amount",
    "page",
    "load_ms",
    "referrer",
    "channel",
    "campaign",
    "platform",
    "system",
    "browser",
    "tracker_version",
    "country",
    "area",
    "language",
    "screen",
    "network",
    "address",
    "device_id",
    "variant",
    "search_text",
    "visit_no",
    "session_id",
)

# Raw log lines stored as a table, with the time (UTC) at which their file became readable.
LANDED_SCHEMA = "file_name string, line_no bigint, landed_at timestamp_ntz, line string"

# Sessions have a composite key, because the same session id may occur for several users.
SESSION_KEYS = ("user_id", "session_id")

# The event columns required by the analyses. ``epoch_s`` is the event time in whole Unix epoch seconds, and
# ``event`` is the event token, ``category:action:event_name``.
EVENT_COLUMNS = (*SESSION_KEYS, "epoch_s", "event")
EVENT_SCHEMA = "user_id string, session_id string, epoch_s bigint, event string"

# The fact table has one row per logged event, with the timestamp string exactly as it was logged.
FACT_SCHEMA = (
    "event_dt date, session_id string, user_id string, event_ts string, event string"
)
# Fact table rows that match on these columns are duplicates of the same event.
EVENT_DEDUP_KEYS = ("session_id", "user_id", "event_ts", "event")

# A rollup has one row per session, partitioned by the date of the session's first event.
ROLLUP_DETAILS = ("event_dt", "session_min_ts", "session_max_ts", "events")
ROLLUP_COLUMNS = (*SESSION_KEYS, *ROLLUP_DETAILS)
# Each stored row holds one piece of the session's event list, with its piece number and the total piece count.
PIECE_COLUMNS = ("piece", "pieces")
TEXT_ROLLUP_SCHEMA = "user_id string, session_id string, event_dt date, session_min_ts string, session_max_ts string, events string"
TYPED_ROLLUP_SCHEMA = (
    "user_id string, session_id string, event_dt date, session_min_ts timestamp, session_max_ts timestamp, "
    "events array<struct<ts: timestamp, event: string>>"
)

# An analyst's funnel request. ``funnel_events`` holds comma-separated steps. A null ``run_id`` selects
# the latest rollup run, and a null ``window_minutes`` selects the default time limit.
REQUEST_SCHEMA = "request_id bigint, start_date string, end_date string, funnel_events string, run_id bigint, window_minutes int"
