"""Streaming jobs: batches landed one file at a time, restarts, redelivery and late rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from surfrank.plans import feed_jobs
from surfrank.plans.ranking_job import rank_dump
from surfrank.streaming import dump as dump_stream
from surfrank.streaming import feed as feed_stream
from surfrank.streaming.common import drain
from surfrank.streaming.jobs import stream_rank_on_arrival
from surfrank.streaming.ranking import latest_ranks, start_rank_on_arrival

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def rev(rev_id, title, action, minutes, arrive_minutes=None, line=None):
    event = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    arrival = T0 + dt.timedelta(minutes=arrive_minutes if arrive_minutes is not None else (minutes or 0))
    text = line if line is not None else (None if action == "delete" else f"<page><title>{title}</title>r{rev_id}</page>")
    return (rev_id, title, action, event, arrival, text)


def land(spark, folder, batch_no, rows):
    df = spark.createDataFrame(rows, feed_stream.FEED_SCHEMA)
    df.coalesce(1).write.mode("error").parquet(f"{folder}/landed-{batch_no:03d}")


def test_dedup_survives_restart_and_redelivery(spark, scratch_dir):
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    land(spark, src, 1, [rev(1, "A", "edit", 0), rev(2, "B", "create", 5), rev(1, "A", "edit", 0)])
    drain(feed_stream.start_dedup_revisions(spark, f"{src}/*", out, ck))
    land(spark, src, 2, [rev(2, "B", "create", 5), rev(3, "A", "edit", 9)])
    drain(feed_stream.start_dedup_revisions(spark, f"{src}/*", out, ck))
    got = sorted(r["rev_id"] for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3]


def test_upsert_stream_keeps_newest_revision(spark, scratch_dir):
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    land(spark, src, 1, [rev(10, "A", "edit", 30), rev(11, "B", "delete", 5), rev(12, "C", "edit", None)])
    drain(feed_stream.start_apply_updates(spark, f"{src}/*", out, ck))
    # a late arrival with an older event time must not replace the newer winner
    land(spark, src, 2, [rev(9, "A", "edit", 10, arrive_minutes=90), rev(10, "A", "edit", 30),
                         rev(13, "D", "create", 40)])
    drain(feed_stream.start_apply_updates(spark, f"{src}/*", out, ck))
    dump = spark.createDataFrame(
        [("s", 0, "<page><title>A</title>old</page>"), ("s", 1, "<page><title>B</title>old</page>"),
         ("s", 2, "<page><title>C</title>old</page>"), ("s", 2, "<page><title>C</title>old</page>")],
        "shard string, byte_offset bigint, line string")
    pages = {(r["title"], r["rev_id"], r["source"]) for r in feed_stream.current_pages(spark, dump, out).collect()}
    assert pages == {("A", 10, "feed"), ("C", None, "dump"), ("D", 13, "feed")}
    undated = spark.read.parquet(f"{out}/undated").select("rev_id").collect()
    assert [r[0] for r in undated] == [12]


def test_hourly_counts_include_late_rows(spark, scratch_dir):
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    land(spark, src, 1, [rev(1, "A", "edit", 0), rev(2, "B", "edit", 10), rev(3, "A", "edit", 70)])
    drain(feed_stream.start_hourly_edit_counts(spark, f"{src}/*", out, ck))
    land(spark, src, 2, [rev(4, "C", "edit", 20, arrive_minutes=600), rev(1, "A", "edit", 0)])
    drain(feed_stream.start_hourly_edit_counts(spark, f"{src}/*", out, ck))
    got = {(r["hour_start"], r["action"]): (r["revisions"], r["titles"])
           for r in feed_stream.latest_batch(spark, out, feed_stream.HOURLY_SCHEMA).collect()}
    assert got == {(T0, "edit"): (3, 3), (T0 + dt.timedelta(hours=1), "edit"): (1, 1)}


def test_link_stream_matches_batch_and_quarantines(spark, scratch_dir, data_root):
    from surfrank.plans import dump_reports

    d = os.path.join(data_root, "odd")
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    dump = spark.read.parquet(f"{d}/dump_lines.parquet")
    # land the table as three files, the middle one repeating rows of the first
    ordered = dump.orderBy("byte_offset")
    n = dump.count()
    first = ordered.limit(n // 2)
    first.coalesce(1).write.parquet(f"{src}/part-1")
    first.limit(5).coalesce(1).write.parquet(f"{src}/part-2")
    ordered.subtract(first).coalesce(1).write.parquet(f"{src}/part-3")
    q = dump_stream.start_extract_links(spark, f"{src}/*", out, ck)
    drain(q)
    got = sorted(tuple(r) for r in dump_stream.extracted_links(spark, out).collect())
    want = sorted(tuple(r) for r in dump_reports.normalized_links(spark, d).collect())
    assert got == want
    bad = {(r["shard"], r["byte_offset"]) for r in dump_stream.quarantined_lines(spark, out).collect()}
    want_bad = {(r["shard"], r["byte_offset"]) for r in dump_reports.validate_dump_lines(spark, d).collect()}
    assert bad == want_bad


def test_ranks_follow_dump_files_and_revisions(spark, scratch_dir):
    lines, feed, out, ck = (f"{scratch_dir}/{name}" for name in ("lines", "feed", "out", "ck"))
    page = lambda title, *links: f"<page><title>{title}</title>{''.join(f'[[{x}]]' for x in links)}</page>"

    def arrive(number, pages, revisions):
        rows = [(f"file{number}", i, text) for i, text in enumerate(pages)]
        spark.createDataFrame(rows, dump_stream.DUMP_SCHEMA).coalesce(1).write.parquet(f"{lines}/landed-{number}")
        land(spark, feed, number, revisions)
        drain(start_rank_on_arrival(spark, f"{lines}/*", f"{feed}/*", out, ck))
        return {r["title"]: r["rank"] for r in latest_ranks(spark, out).collect()}

    def ranked(*pages):
        dump = spark.createDataFrame([("all", i, text) for i, text in enumerate(pages)], dump_stream.DUMP_SCHEMA)
        return {r["title"]: r["rank"] for r in rank_dump(spark, dump).ranking().collect()}

    # the revision of C lands before C's own file
    first = arrive(1, [page("A", "B", "B", "C"), page("B", "A"), "<siteinfo>"], [rev(1, "C", "edit", 5, line=page("C", "A")), rev(2, "B", "edit", None)])
    assert first == pytest.approx(ranked(page("A", "B", "B", "C"), page("B", "A"), page("C", "A")))
    second = arrive(2, [page("C", "B"), page("D", "A")], [rev(3, "B", "delete", 9), rev(4, "C", "edit", 1, line=page("C", "D"))])
    want = ranked(page("A", "C"), page("C", "A"), page("D", "A"))
    assert second == pytest.approx(want, abs=0.01)  # both stop within the tolerance, from other starts


def test_ranks_on_arrival_of_all_files_equal_the_updated_ranking(spark, data_root):
    path = f"{data_root}/sf0.01"
    found = {r["title"]: r["rank"] for r in stream_rank_on_arrival(spark, path).collect()}
    assert found == pytest.approx({r["title"]: r["rank"] for r in feed_jobs.rerank_after_updates(spark, path).collect()}, rel=1e-9)
