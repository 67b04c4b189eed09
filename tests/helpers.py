"""Test helpers for building small inputs and comparing results."""

import gzip
import io
import math
import os
import re
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelmill.schema import LOG_FIELDS
from funnelmill.sources.files import Location


def get_path_from_env(env_var):
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var])


class SimulatedInterruption(Exception):
    pass


@contextmanager
def stopped_at_move(move_number):
    """Inject a failure at the n-th rename and assert that the job in the ``with`` block reaches it."""
    original_move_to = Location.move_to
    move_counter = count(1)

    def move_or_fail(source, target):
        if next(move_counter) >= move_number:
            raise SimulatedInterruption
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(Location, "move_to", move_or_fail)
        yield


@contextmanager
def losing_shuffle_output(spark):
    """Simulate losing the worker that holds all existing shuffle output whenever a job starts."""
    context = spark.sparkContext._jsc.sc()
    finished = threading.Event()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()

    def inject_worker_losses():
        jobs_seen = scheduler.numTotalJobs()
        loss_count = 0
        while not finished.wait(0.002):
            if (jobs_started := scheduler.numTotalJobs()) > jobs_seen:
                scheduler.workerRemoved("worker", host, "lost on purpose")
                jobs_seen = jobs_started
                loss_count = loss_count + 1
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(inject_worker_losses)
        try:
            yield
        finally:
            finished.set()
    assert loss_count_future.result() > 0


def read_csv_text(folder):
    return "".join(path.read_text() for path in sorted(Path(folder.path).glob("*.csv")))


def get_normalized_column_types(table):
    """Return an Arrow table's column types without engine-specific time zones, nullability and list field names."""
    return [
        re.sub(r", tz=[^\]]*| not null|(?<=list<)\w*: ", "", str(field.type))
        for field in table.schema
    ]


def make_log_line(
    user="u", session="s", time="2024-03-01 10:00:00", token="a:b:c", **fields
):
    category, action, name = token.split(":", 2)
    fields |= dict(
        user_id=user,
        session_id=session,
        event_ts=time,
        category=category,
        action=action,
        event_name=name,
    )
    return "|".join(fields.get(field, "") for field in LOG_FIELDS)


def write_log(folder, name, lines):
    path = Path(folder.path) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    return path


def read_data_files(folder):
    """Return the contents of the non-hidden Parquet files under a folder, keyed by relative path."""
    base_dir = Path(folder.path)
    files = {
        str(path.relative_to(base_dir)): path.read_bytes()
        for path in base_dir.rglob("*.parquet")
    }
    return {
        name: content
        for name, content in files.items()
        if not name.startswith(("_", "."))
    }


def create_df(spark, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def _to_nested_tuple(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_to_nested_tuple, value.values()))
    return (
        tuple(map(_to_nested_tuple, value))
        if isinstance(value, (list, tuple))
        else value
    )


def sort_rows(rows):
    """Return the rows as sorted tuples, ignoring float values so that rounding errors do not affect the order."""
    return sorted(
        map(_to_nested_tuple, rows),
        key=lambda row: [
            (v is not None, 0 if isinstance(v, float) else v) for v in row
        ],
    )


def collect_sorted_rows(df):
    return sort_rows(df.toArrow().to_pylist())


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql, tables_dir):
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql, tables_dir):
    return sort_rows(run_sql(sql, tables_dir).to_pylist())


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, tables_dir):
    expected = run_sql(sql, tables_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(df), expected.to_pylist())
