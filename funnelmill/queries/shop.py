"""Event tokens and archived table readers for the shop dataset."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.operators.parsing import extract_fact_events, events_of_lines
from funnelmill.operators.rollups import filter_latest_run
from funnelmill.schema import (
    FACT_SCHEMA,
    LANDED_SCHEMA,
    REQUEST_SCHEMA,
    TEXT_ROLLUP_SCHEMA,
)
from funnelmill.sources.layout import DataRoot
from funnelmill.sources.scratch import create_work_folder

SEARCH = "search:submit:query"
ITEM_VIEW = "item:view:page"
CART_ADD = "cart:add:item"
CART_REMOVE = "cart:remove:item"
CHECKOUT = "checkout:start:form"
PAYMENT = "order:pay:done"
PURCHASE_STEPS = (ITEM_VIEW, CART_ADD, CHECKOUT, PAYMENT)

_RUNS_SCHEMA = f"run_id bigint, {TEXT_ROLLUP_SCHEMA}"
SCHEMAS = {
    "raw_lines": LANDED_SCHEMA,
    "fact_events": FACT_SCHEMA,
    "rollup_plain": f"{_RUNS_SCHEMA}, platform string",
    "rollup_timed": _RUNS_SCHEMA,
    "rollup_legacy": _RUNS_SCHEMA,
    "funnel_requests": REQUEST_SCHEMA,
    "erasure_requests": "request_id bigint, user_id string, requested_at timestamp_ntz",
}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read ``<sf_dir>/<name>.parquet``, using an explicit schema if one is defined."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{sf_dir}/{name}.parquet")


def read_log_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read events from the valid log lines, keeping all fields."""
    return events_of_lines(table(spark, sf_dir, "raw_lines"))


def read_fact_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read events from the valid rows of the fact table."""
    return extract_fact_events(table(spark, sf_dir, "fact_events"))


def read_latest_plain_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read sessions from the latest plain rollup run."""
    return filter_latest_run(table(spark, sf_dir, "rollup_plain"))


def read_latest_timed_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read sessions from the latest timed rollup run."""
    return filter_latest_run(table(spark, sf_dir, "rollup_timed"))


def create_data_root(spark: SparkSession) -> DataRoot:
    """Create an empty data root in a work folder."""
    return DataRoot(spark, create_work_folder(spark).path)
