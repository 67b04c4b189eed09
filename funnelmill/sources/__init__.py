"""Readers and writers for log files, date-partitioned Parquet tables, rollup runs and reports."""
