"""Reading the input and stored tables, each a Parquet dataset under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input feeds and stored tables, by name.
FEED_TABLES = ("roster", "crumb_messages", "crumb_payloads", "stop_pages",
               "stop_messages", "tsv_lines")
STORED_TABLES = ("trip", "breadcrumb", "stop_event")


def table_path(base: str, name: str) -> str:
    """Where table ``name`` lives under ``base``: ``name.parquet`` (file or folder)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; Parquet scans keep filter and column pushdown."""
    return spark.read.parquet(table_path(base, name))
