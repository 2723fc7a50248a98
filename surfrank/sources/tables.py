"""Readers for the Parquet tables of a ranking workload.

Every reader takes the folder (or file) path from the caller and selects only the columns
the jobs use, so scans prune columns at the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DUMP_COLUMNS = ["shard", "byte_offset", "line"]
FEED_COLUMNS = ["rev_id", "page_title", "action", "event_ts", "arrival_ts", "line"]
STATE_COLUMNS = ["run_name", "snapshot", "line"]
MANIFEST_COLUMNS = ["run_name", "snapshot", "committed", "written_at", "max_iter"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines: (shard, byte_offset, line); rows at one position are copies."""
    return spark.read.parquet(table_path(data_dir, "dump_lines")).select(*DUMP_COLUMNS)


def read_page_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision feed rows as landed; rows sharing rev_id are copies."""
    return spark.read.parquet(table_path(data_dir, "page_updates")).select(*FEED_COLUMNS)


def read_state_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rank-state lines of stopped runs: (run_name, snapshot, line)."""
    return spark.read.parquet(table_path(data_dir, "state_lines")).select(*STATE_COLUMNS)


def read_run_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of snapshot folders; one row per run and snapshot."""
    return spark.read.parquet(table_path(data_dir, "run_snapshots")).select(*MANIFEST_COLUMNS)

