"""Streaming jobs run over a folder of tables: each drains its stream and returns the result.

The stream's output and checkpoint live in a fresh folder below the session's checkpoint
directory; the returned DataFrame reads that output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surfrank.session import Workspace
from surfrank.sources.page_table import create_page_table, read_page_table
from surfrank.sources.tables import read_dump_lines
from surfrank.streaming import dump as dump_stream
from surfrank.streaming import feed as feed_stream
from surfrank.streaming.common import drain, table_stream_path
from surfrank.streaming.ranking import latest_ranks, start_rank_on_arrival


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    ws = Workspace(spark, name)
    return f"{ws.root}/out", f"{ws.root}/checkpoint"


def stream_dedup_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed landed exactly once: one row per rev_id."""
    out, ck = _folders(spark, "stream_dedup")
    drain(feed_stream.start_dedup_revisions(spark, table_stream_path(spark, data_dir, "page_updates"), out, ck))
    return spark.read.schema(feed_stream.FEED_SCHEMA).parquet(out)


def stream_extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of dump lines parsed as the files arrive; untitled lines go to quarantine."""
    out, ck = _folders(spark, "stream_links")
    drain(dump_stream.start_extract_links(spark, table_stream_path(spark, data_dir, "dump_lines"), out, ck))
    return dump_stream.extracted_links(spark, out)


def stream_hourly_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions and edited titles per event hour and action, late rows included."""
    out, ck = _folders(spark, "stream_hourly")
    drain(feed_stream.start_hourly_edit_counts(spark, table_stream_path(spark, data_dir, "page_updates"), out, ck))
    return feed_stream.latest_batch(spark, out, feed_stream.HOURLY_SCHEMA)


def stream_hourly_edit_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts closed one hour after the latest event seen; later arrivals dropped."""
    out, ck = _folders(spark, "stream_hourly_wm")
    drain(feed_stream.start_hourly_edit_counts_watermarked(
        spark, table_stream_path(spark, data_dir, "page_updates"), out, ck))
    return spark.read.schema(feed_stream.HOURLY_SCHEMA).parquet(out)


def stream_apply_page_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page table kept current by upserting the feed stream by title."""
    out, ck = _folders(spark, "stream_upsert")
    table = f"{out}/pages"
    create_page_table(read_dump_lines(spark, data_dir), table)
    drain(feed_stream.start_upsert_pages(spark, table_stream_path(spark, data_dir, "page_updates"), table, out, ck))
    return read_page_table(spark, table).select("title", "line", "rev_id", "source")


def stream_rank_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page ranks re-computed, warm-started, after each batch of landed dump files and revisions."""
    out, ck = _folders(spark, "stream_rank")
    sources = [table_stream_path(spark, data_dir, name) for name in ("dump_lines", "page_updates")]
    drain(start_rank_on_arrival(spark, *sources, out, ck))
    return latest_ranks(spark, out)
