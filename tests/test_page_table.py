"""Upserts into the bucketed page table. All pages are made up."""

import datetime as dt
import glob
import os

import pytest

from surfrank.sources import page_table
from surfrank.streaming import feed as feed_stream
from surfrank.streaming.common import drain
from tests.test_streaming import T0, land, rev

DUMP = "shard string, byte_offset long, line string"


def rows_of(spark, root):
    return sorted((r["title"], r["rev_id"] or 0, r["source"]) for r in page_table.read_page_table(spark, root).collect())


def test_only_touched_buckets_are_rewritten_and_a_stop_loses_nothing(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/pages"
    lines = [("s", i, f"<page><title>P{i % 40}</title>{i}</page>") for i in range(50)]
    page_table.create_page_table(spark.createDataFrame(lines + lines[:5] + [("s", 99, "no title")], DUMP), root)
    assert len(rows_of(spark, root)) == 50
    feed = spark.createDataFrame([rev(1, "P3", "edit", 10), rev(2, "P4", "delete", 10), rev(3, "new", "create", 5)], feed_stream.FEED_SCHEMA)

    real = page_table._places
    with monkeypatch.context() as patched:  # stop between the rows and the list that names them
        patched.setattr(page_table, "_places", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            page_table.upsert_pages(feed, root, 1)
    os.makedirs(f"{root}/commits/version=1")  # left half-written
    assert page_table._places is real and len(rows_of(spark, root)) == 50

    page_table.upsert_pages(feed, root, 1)
    want = sorted([(f"P{i % 40}", 0, "dump") for i in range(50) if i % 40 not in (3, 4)] + [("P3", 1, "feed"), ("new", 3, "feed")])
    assert rows_of(spark, root) == want
    assert len(glob.glob(f"{root}/data/version=1/bucket=*")) <= 3 < len(glob.glob(f"{root}/data/version=0/bucket=*"))
    page_table.upsert_pages(feed.limit(0), root, 1)  # the same version again
    page_table.upsert_pages(feed, root, 2)  # the same revisions again
    late = [rev(4, "P4", "edit", 9), rev(0, "P3", "edit", 10), rev(5, "P5", "edit", None)]
    page_table.upsert_pages(spark.createDataFrame(late, feed_stream.FEED_SCHEMA), root, 3)
    assert rows_of(spark, root) == want


def test_upsert_stream_restarts_where_it_stopped(spark, scratch_dir):
    src, table, out, ck = (f"{scratch_dir}/{name}" for name in ("src", "table", "out", "ck"))
    page_table.create_page_table(spark.createDataFrame([("s", 0, "<page><title>A</title>")], DUMP), table)
    land(spark, src, 1, [rev(10, "A", "edit", 30), rev(11, "B", "create", 5), rev(12, "C", "edit", None)])
    drain(feed_stream.start_upsert_pages(spark, f"{src}/*", table, out, ck))
    land(spark, src, 2, [rev(9, "A", "delete", 10), rev(10, "A", "edit", 30), rev(13, "B", "delete", 40)])
    drain(feed_stream.start_upsert_pages(spark, f"{src}/*", table, out, ck))
    assert rows_of(spark, table) == [("A", 10, "feed")]
    assert [r["rev_id"] for r in spark.read.parquet(f"{out}/undated").collect()] == [12]


def test_closed_hours_count_each_title_once_and_drop_later_rows(spark, scratch_dir):
    src, out, ck = (f"{scratch_dir}/{name}" for name in ("src", "out", "ck"))
    run = lambda: drain(feed_stream.start_hourly_edit_counts_watermarked(spark, f"{src}/*", out, ck))
    land(spark, src, 1, [rev(1, "A", "edit", 1), rev(1, "A", "edit", 1), rev(2, "A", "edit", 59), rev(3, "B", "edit", 30)])
    run()
    land(spark, src, 2, [rev(4, "A", "edit", 58), rev(5, "C", "edit", 200)])  # late, but its hour is open
    run()
    land(spark, src, 3, [rev(6, "D", "edit", 2), rev(7, "E", "edit", 400)])  # its hour is closed
    run()
    found = {(r["hour_start"], r["revisions"], r["titles"]) for r in spark.read.schema(feed_stream.HOURLY_SCHEMA).parquet(out).collect()}
    assert found == {(T0, 4, 2), (T0 + dt.timedelta(hours=3), 1, 1)}
