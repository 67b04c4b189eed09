"""Generate small tables that use the shop schema and cover many edge cases.

All data is synthetic, and the malformed log lines and event lists are intentional.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import make_log_line

PURCHASE_STEPS = [
    "item:view:page",
    "cart:add:item",
    "checkout:start:form",
    "order:pay:done",
]
CHECKOUT_STEPS = [
    "checkout:start:form",
    "checkout:enter:address",
    "checkout:choose:shipping",
    "order:pay:done",
]
EDGE_CASE_TOKENS = [
    "::",
    "::ping",
    "search:submit:query",
    "cart:remove:item",
    "order:pay:error",
    "item:view:page_reviews",
    "minicart:add:item",
    "order:pay:done_late",
    "cart:add:item after item:view:page",
    " cart:add:item",
    "Item:View:Page",
    "list:sort:price,asc",
    "list:view:size[42]",
    'list:view:kid\'s "corner"',
    "promo:claim:50%_off",
    "file:open:docs\\terms",
    "search:submit:＋",
    "search:submit:👍",
    "help:open:a > b",
]
GAPS = [0, 0, 1, 1, 7, 30, 59, 60, -59, -60, 600, 1799, 1800, 1801, 1859, 1860, 3600]
LONG_GAPS = [0, 1, 1800, 1801, 86_400, 604_799, 604_800, 604_801]
DELAYS = [
    0,
    1,
    600,
    600,
    600,
    9_000,
    9_000,
    86_400,
    86_401,
    172_800,
    172_800.5,
    172_801,
    259_200,
    259_201,
    -1,
]
INVALID_TIMESTAMPS = [
    "",
    "2024-03-01",
    "2024-13-01 10:00:00",
    "2023-02-29 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01T10:00:00",
    " 2024-03-01 10:00:00",
    "2024-3-1 10:00:00.00",
    "２０２４-03-01 10:00:00",
    "0000-00-00 00:00:00",
]
USERS = [
    "",
    " ",
    "kiosk",
    "kiosk",
    "kiosk",
    "Ann",
    "ann",
    "ünï",
    *(f"user{i}" for i in range(25)),
]


def _generate_sessions(rng, count, start):
    """Yield (user, session, [(time, token)]) tuples. The timestamps cover a US daylight saving time transition."""
    for i in range(count):
        time = start + timedelta(days=rng.randrange(14), seconds=rng.choice(LONG_GAPS))
        if i % 40 == 39:
            time = rng.choice(
                [datetime(1969, 12, 31, 23, 59, 30), datetime(2031, 6, 11)]
            )
        steps = rng.choice(
            [
                PURCHASE_STEPS,
                PURCHASE_STEPS,
                CHECKOUT_STEPS,
                PURCHASE_STEPS[:2],
                PURCHASE_STEPS[1:2],
                PURCHASE_STEPS * 3,
            ]
        )
        events = []
        for step in steps * (60 if i == 7 else 1):
            for token in rng.choice(
                [[step]] * 6
                + [[step] * 3, [rng.choice(EDGE_CASE_TOKENS), step], ["::ping"]]
            ):
                events.append((time, token))
                time += timedelta(seconds=rng.choice(GAPS[: 4 if i % 9 == 0 else None]))
        if i == 11:
            events += [(time, "cart:add:item after item:view:page")] * 30
        yield rng.choice(USERS), rng.choice([f"s{i}"] * 8 + ["undefined", " "]), events


def _format_time_with_random_suffix(rng, time):
    if rng.random() < 0.03:
        return rng.choice(INVALID_TIMESTAMPS)
    return f"{time}{rng.choice(['', '', '.999', '+02:00', 'x'])}"


def _generate_raw_lines(rng, sessions):
    lines = []
    for user, session, events in sessions:
        for time, token in events:
            line = make_log_line(
                user,
                session,
                _format_time_with_random_suffix(rng, time),
                token,
                event_id=rng.choice(["", "e1", "e2"]),
                item=rng.choice(["", "sku1", "sku1", "sku1", "SKU1"]),
                amount=rng.choice(["", "12.50", "3", "-1.25", "n/a"]),
                page=rng.choice(["", "/", "/cart", f"/item/{rng.randrange(30)}"]),
                search_text=rng.choice(
                    ["", " ", "lamp", "lamp", "Lamp", "50% off", "👍"]
                ),
                channel=rng.choice(["", "ads", "mail", "direct", "Direct"]),
                platform=rng.choice(["", "web", "tv"]),
                tracker_version=rng.choice(["4.0", "4.1"]),
                device_id=rng.choice(["", user, f"of-{user}", f"of-{user}"[:8]]),
                variant=rng.choice(
                    ["", "ABC"[len(user + (session if user == "kiosk" else "")) % 3]]
                ),
            )
            malformed_lines = [
                "",
                line[:30],
                line.rpartition("|")[0] + "|",
                line.rpartition("|")[0] + "||x",
                "|" + line,
            ]
            for output_line in rng.choice(
                [[line]] * 20
                + [[line, line], [line + "|more|"], [rng.choice(malformed_lines)]]
            ):
                clamped_time = min(
                    max(time, datetime(2024, 2, 1)), datetime(2024, 4, 1)
                )
                lines.append(
                    (clamped_time + timedelta(seconds=rng.choice(DELAYS)), output_line)
                )
    file_names = [
        f"logs/{landed_at:%Y-%m-%d}/{'edge 1+%é.log.gz' if landed_at.hour < 3 else 'edge.log'}"
        for landed_at, _ in lines
    ]
    return {
        "file_name": file_names,
        "line_no": list(range(1, len(lines) + 1)),
        "landed_at": [landed_at for landed_at, _ in lines],
        "line": [line for _, line in lines],
    }


def _inject_nulls(rng, row):
    return [None if rng.random() < 0.015 else value for value in row]


def _generate_fact_events(rng, sessions):
    rows = [
        _inject_nulls(
            rng,
            (
                time.date(),
                rng.choice([session] * 60 + [""]),
                user,
                _format_time_with_random_suffix(rng, time),
                token,
            ),
        )
        for user, session, events in sessions
        for time, token in events
    ]
    rows += rng.sample(rows, 40)
    return dict(
        zip(("event_dt", "session_id", "user_id", "event_ts", "event"), zip(*rows))
    )


def _generate_rollup(rng, sessions, timed):
    rows = {}
    for run_id in (900, 1000, 20000):
        for user, session, events in rng.sample(sessions, len(sessions) * 2 // 3):
            events = rng.choice([events, events, sorted(events), events[1:] or events])
            text = ",".join(
                (
                    f"[{_format_time_with_random_suffix(rng, time)},{token}]"
                    if timed
                    else token
                )
                for time, token in events
            )
            min_ts, max_ts = min(events)[0], max(events)[0]
            malformed_lists = [
                "",
                "[",
                "[]",
                text[:-4],
                text[1:],
                f"[{min_ts}],{text}",
                f"{text},[{max_ts},]",
            ]
            text = rng.choice([text] * 40 + malformed_lists)
            values = (
                min_ts.date(),
                _format_time_with_random_suffix(rng, min_ts),
                str(rng.choice([max_ts] * 9 + [datetime.min])),
                text,
            )
            rows[run_id, user, session] = _inject_nulls(rng, values)
    column_names = (
        "run_id",
        "user_id",
        "session_id",
        "event_dt",
        "session_min_ts",
        "session_max_ts",
        "events",
    )
    return dict(
        zip(column_names, zip(*([*key, *values] for key, values in rows.items())))
    )


def _generate_requests():
    purchase_funnel = ",".join(PURCHASE_STEPS)
    full_date_range = ("1900-01-01", "2100-01-01")
    step_lists = [
        None,
        "",
        ",,",
        ",cart:add:item",
        "item:view:page,,order:pay:done,,",
        "item:view:page,item:view:page,item:view:page",
        "search:submit:_,cart",
        "submit:__",
        "page_cart,%,pay%done",
        "%",
        "_",
        "👍,c_rt:add",
        "list:view:.*",
        *EDGE_CASE_TOKENS,
    ]
    days = [
        None,
        "",
        "2024-2-1",
        "2024-02-30",
        "2024-02-01 ",
        "2024-02-01\n",
        "2024-02-10",
        "2100-01-02",
    ]
    rows = [(*full_date_range, steps, None, None) for steps in step_lists]
    rows += [
        (*full_date_range, purchase_funnel, run_id, window)
        for run_id in (None, 900, 5)
        for window in (None, -1, 0, 2**31 - 1)
    ]
    rows += [(day, full_date_range[1], purchase_funnel, None, None) for day in days]
    rows += [("2024-02-10", day, purchase_funnel, None, None) for day in days]
    columns = dict(
        zip(
            ("start_date", "end_date", "funnel_events", "run_id", "window_minutes"),
            zip(*rows),
        )
    )
    columns["window_minutes"] = pa.array(columns["window_minutes"], pa.int32())
    return {"request_id": range(len(rows)), **columns}


def _generate_typed_events(rng):
    event_types = ["view", "click", "purchase"] * 4 + [
        "viewer",
        "",
        "a|b",
        "a[",
        "a\n",
        "a,b",
    ]
    start = datetime.combine(date(2024, 3, 9), datetime.max.time())
    rows = [
        _inject_nulls(
            rng,
            (
                start + timedelta(seconds=sum(rng.sample(GAPS, 4))),
                user,
                rng.choice(event_types),
            ),
        )
        for user in range(40)
        for _ in range(8)
    ]
    return dict(zip(("ts", "user_id", "event_type"), zip(*rows)))


def _generate_erasure_requests(sessions):
    users = [user for user, *_ in sessions[::25]] * 2 + [
        None,
        "",
        " ",
        "%",
        "nobody",
        sessions[1][1],
    ]
    return {
        "request_id": range(len(users)),
        "user_id": users,
        "requested_at": [datetime(2024, 3, 1)] * len(users),
    }


def write(output_dir, empty=False, seed=1):
    rng = random.Random(seed)
    earlier_sessions = list(_generate_sessions(rng, 200, datetime(2024, 2, 1, 23, 30)))
    earlier_sessions += _generate_sessions(rng, 30, datetime(2024, 1, 10))
    later_sessions = list(_generate_sessions(rng, 160, datetime(2024, 2, 26, 1, 30)))
    plain_rollup = _generate_rollup(rng, earlier_sessions, timed=False)
    tables = {
        "raw_lines": _generate_raw_lines(rng, later_sessions + earlier_sessions[:5]),
        "fact_events": _generate_fact_events(
            rng, earlier_sessions + later_sessions[:30]
        ),
        "rollup_plain": plain_rollup
        | {
            "platform": [
                "web" if run_id > 1000 else None for run_id in plain_rollup["run_id"]
            ]
        },
        "rollup_timed": _generate_rollup(
            rng, earlier_sessions + later_sessions[:60], timed=True
        ),
        "rollup_legacy": _generate_rollup(rng, earlier_sessions[:60], timed=True),
        "funnel_requests": _generate_requests(),
        "events": _generate_typed_events(rng),
        "erasure_requests": _generate_erasure_requests(earlier_sessions),
    }
    for name, columns in tables.items():
        table = pa.table(columns)
        pq.write_table(
            table[:0] if empty and name != "funnel_requests" else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
