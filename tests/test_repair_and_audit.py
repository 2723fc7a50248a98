"""Repairable links, link changes, snapshot audits and the resumed runs' files, on made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from surfrank.plans import dump_reports, feed_jobs, saved_runs
from tests.test_jobs_output import saved_run
from tests.test_ranking import dump_of, page


def rows(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_repairable_dead_links(spark, scratch_dir):
    lines = [page("IPod", "New_York", " new  York_", "Nowhere", "_"), page("iPod", "I Pod"), page("New York", "_IPod")]
    dump_of(spark, lines).write.parquet(f"{scratch_dir}/dump_lines.parquet")
    assert rows(dump_reports.repairable_dead_links(spark, scratch_dir)) == {
        ("New_York", "New York", 1, 1), (" new  York_", "New York", 1, 1),
        ("_IPod", "IPod", 1, 2), ("_IPod", "iPod", 1, 2)}


def test_link_changes_after_updates(spark, scratch_dir):
    lines = [page("A", "B", "B", "C", "New"), page("B", "A"), page("C", "A")]
    dump_of(spark, lines).write.parquet(f"{scratch_dir}/dump_lines.parquet")
    at = dt.datetime(2024, 1, 1)
    feed = [(1, "C", "delete", at, at, None), (2, "New", "create", at, at, page("New", "B")),
            (3, "B", "edit", at, at, page("B", "A", "A")), (3, "B", "edit", at, at, page("B", "A", "A"))]
    spark.createDataFrame(feed, "rev_id bigint, page_title string, action string, event_ts timestamp, "
                                "arrival_ts timestamp, line string").write.parquet(f"{scratch_dir}/page_updates.parquet")
    assert rows(feed_jobs.link_changes_after_updates(spark, scratch_dir)) == {
        ("A", "C", 1, 0), ("A", "New", 0, 1), ("B", "A", 1, 2), ("C", "A", 1, 0), ("New", "B", 0, 1)}


def test_audit_and_resume_output(spark, scratch_dir):
    lines, snaps = saved_run(spark, "0042")
    damaged = [("0042", "iter03", x) for x in ["A\t0.4|B", "D", "E\tx|A", None]] + [("lost", "iter00", "Q\t1.0E-3|Q|R")]
    lines.unionByName(spark.createDataFrame(damaged, lines.schema)).write.parquet(f"{scratch_dir}/state_lines.parquet")
    snaps.write.parquet(f"{scratch_dir}/run_snapshots.parquet")
    audit = {r[:2]: r[2:] for r in rows(saved_runs.audit_saved_snapshots(spark, scratch_dir))}
    assert {k: v[:-1] for k, v in audit.items()} == {
        ("0042", "iter02"): (True, 3, 0, 0, 0), ("0042", "iter03"): (False, 5, 3, 1, 2), ("lost", "iter00"): (None, 1, 0, 0, 1)}
    assert audit["0042", "iter03"][-1] == pytest.approx(0.8)
    written = saved_runs.resume_ranking_job_output(spark, scratch_dir).collect()
    final = sorted((r["position"], r["title"]) for r in written if r["folder"] == "final")
    assert final == [(1, "A"), (2, "B"), (3, "C")]
    first = {r["title"]: r for r in written if r["folder"] == "iter03"}
    assert first["A"]["links"] == ["B", "C"] and first["C"]["links"] == [] and first["A"]["position"] is None
    # A receives all of B's rank and its part of the rank that C, without links, spreads
    assert first["A"]["rank"] == pytest.approx(0.15 / 3 + 0.85 * (0.3 + 0.2 / 3))
    assert {r["run_name"] for r in written} == {"0042"}
