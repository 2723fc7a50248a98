"""Jobs that write folders: the ranking job and resuming saved runs across a stop."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from surfrank.plans import saved_runs as sr
from surfrank.plans.ranking_job import run_parse_job, run_ranking_job
from surfrank.sources.state_text import read_state
from tests.test_ranking import SIX_PAGE_DUMP, dump_of


def test_ranking_job_writes_result_folders(spark, scratch_dir):
    root = f"{scratch_dir}/result"
    lines = SIX_PAGE_DUMP + ["", "<mediawiki>"]
    result = run_ranking_job(spark, dump_of(spark, lines), root, snapshots=True, single_file=True)
    files = sorted(glob.glob(f"{root}/final/part-*"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read().splitlines()
    assert [x.split("\t")[0] for x in text] == ["C", "A", "R&D", "B", "D", "E"]
    assert sorted(os.path.basename(p) for p in glob.glob(f"{root}/iter*")) == [f"iter{i:02d}" for i in range(9)]
    start = {r["title"]: (r["rank"], r["links"]) for r in read_state(spark, f"{root}/iter00").collect()}
    assert start["A"] == (1 / 6, ["B", "B", "C"]) and start["D"] == (1 / 6, [])
    assert spark.read.parquet(f"{root}/untitled").count() == 2
    assert result.counts()["n_pages"] == 6
    with pytest.raises(FileExistsError):
        run_ranking_job(spark, dump_of(spark, lines), root)
    with pytest.raises(ValueError):
        run_ranking_job(spark, dump_of(spark, lines), f"{scratch_dir}/strict", strict=True)


def test_resume_job_continues_after_a_stop(spark, scratch_dir, data_root):
    d = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{d}/state_lines.parquet")
    snaps = spark.read.parquet(f"{d}/run_snapshots.parquet")
    want = {(r["run_name"], r["title"]): (r["rank"], r["last_step"]) for r in sr.resume_ranking_from_state(spark, d).collect()}
    # stop early: cap every run two steps past its resume point
    capped = snaps.withColumn("max_iter", F.lit(None).cast("int"))
    points = {r["run_name"]: r["step"] for r in sr.latest_committed_snapshots(spark, d).collect()}
    early = capped.withColumn("max_iter", F.element_at(
        F.create_map(*[x for k, s in points.items() for x in (F.lit(k), F.lit(s + 2))]), F.col("run_name")))
    root = f"{scratch_dir}/resume"
    first = {r["run_name"]: r["last_step"] for r in sr.run_resume_job(spark, lines, early, root).collect()}
    assert first == {k: s + 2 for k, s in points.items()}
    manifest = spark.read.parquet(f"{root}/manifest").where("snapshot <> 'final'").count()
    # restart with the real caps: continues from the committed steps, never repeats them
    full = snaps
    got = {(r["run_name"], r["title"]): (r["rank"], r["last_step"]) for r in sr.run_resume_job(spark, lines, full, root).collect()}
    for k, (rank, step) in want.items():
        assert got[k][1] == step
        assert got[k][0] == pytest.approx(rank, rel=1e-9)
    marks = spark.read.parquet(f"{root}/manifest").where("snapshot <> 'final'")
    last = {run: step for (run, _), (_, step) in want.items()}
    assert marks.count() == manifest + sum(last[run] - points[run] - 2 for run in last)
    assert marks.groupBy("run_name", "snapshot").count().where("count > 1").count() == 0


def test_parse_job_writes_the_start_state(spark, scratch_dir):
    state = {r["title"]: (r["rank"], r["links"]) for r in
             run_parse_job(spark, dump_of(spark, SIX_PAGE_DUMP), f"{scratch_dir}/parsed").collect()}
    assert len(state) == 6 and state["A"] == (1 / 6, ["B", "B", "C"]) and state["D"] == (1 / 6, [])
    summary = spark.read.json(f"{scratch_dir}/parsed/summary").first()
    assert (summary["n_pages"], summary["n_dangling"]) == (6, sum(not links for _, links in state.values()))


def saved_run(spark, name):
    """A made-up stopped run: three pages, one committed snapshot and one cut off."""
    lines = [("iter02", "A\t0.5|B|C"), ("iter02", "B\t0.3|A"), ("iter02", "C\t0.2"), ("iter03", "A\t0.4|B")]
    marks = [("iter02", True), ("iter03", False)]
    return (spark.createDataFrame([(name, s, x) for s, x in lines], "run_name string, snapshot string, line string"),
            spark.createDataFrame([(name, s, c, None, None) for s, c in marks],
                                  "run_name string, snapshot string, committed boolean, written_at timestamp, max_iter int"))


def test_resume_job_survives_a_stop_before_the_commit_mark(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/resume"
    lines, snaps = saved_run(spark, "0042")
    whole = {r["title"]: r for r in sr.run_resume_job(spark, lines, snaps, f"{scratch_dir}/whole").collect()}
    real, calls = sr.write_state, []

    def stops_after_the_third_write(*args, **options):
        real(*args, **options)
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt

    monkeypatch.setattr(sr, "write_state", stops_after_the_third_write)
    with pytest.raises(KeyboardInterrupt):
        sr.run_resume_job(spark, lines, snaps, root)
    monkeypatch.setattr(sr, "write_state", real)
    got = {r["title"]: r for r in sr.run_resume_job(spark, lines, snaps, root).collect()}
    assert {t: (r["run_name"], r["last_step"], r["converged"]) for t, r in got.items()} == {
        t: ("0042", r["last_step"], True) for t, r in whole.items()}
    assert all(got[t]["rank"] == pytest.approx(whole[t]["rank"], rel=1e-12) for t in whole)
    saved, marks = sr.read_resumed(spark, root)
    sizes = {r["snapshot"]: r["count"] for r in saved.groupBy("snapshot").count().collect()}
    last = got["A"]["last_step"]
    assert sizes == {**{f"iter{i:02d}": 3 for i in range(3, last + 1)}, "final": 3}
    # a finished run is left alone when the job starts again
    n_marks = marks.count()
    again = sr.run_resume_job(spark, lines, snaps, root).collect()
    assert {(r["last_step"], r["converged"]) for r in again} == {(last, True)}
    assert sr.read_resumed(spark, root)[1].count() == n_marks


def test_sort_and_id_jobs_write_tables(spark, scratch_dir, data_root):
    from surfrank.plans.ranking_job import run_page_id_job
    from tests.test_ranking import SIX_PAGE_DUMP, dump_of as dump_rows

    d = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{d}/state_lines.parquet")
    snaps = spark.read.parquet(f"{d}/run_snapshots.parquet")
    sr.run_sort_job(spark, lines, snaps, f"{scratch_dir}/sorted", single_file=True)
    want = {}
    for r in sr.write_ranking_text(spark, d).collect():
        want.setdefault(r["run_name"], []).append((r["position"], r["line"]))
    for run, rows in want.items():
        files = glob.glob(f"{scratch_dir}/sorted/run_name={run}/snapshot=final/part-*")
        assert len(files) == 1
        assert open(files[0], encoding="utf-8").read().splitlines() == [x for _, x in sorted(rows)]
    ids = run_page_id_job(spark, dump_rows(spark, SIX_PAGE_DUMP), f"{scratch_dir}/ids").collect()
    assert len({r["page_id"] for r in ids}) == len(ids) == 6


def test_text_dump_reader_ranks_like_the_table(spark, scratch_dir):
    from surfrank.plans.ranking_job import rank_dump
    from surfrank.sources.dump_text import read_dump_text

    path = f"{scratch_dir}/dump"
    os.makedirs(path)
    with open(f"{path}/pages-1.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(SIX_PAGE_DUMP[:3]) + "\n")
    with open(f"{path}/pages-2.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(SIX_PAGE_DUMP[3:]) + "\n<mediawiki>\n")
    text = read_dump_text(spark, path)
    assert text.select("shard", "byte_offset").distinct().count() == 7
    got = {r["title"]: r["rank"] for r in rank_dump(spark, text).ranks.collect()}
    want = {r["title"]: r["rank"] for r in rank_dump(spark, dump_of(spark, SIX_PAGE_DUMP)).ranks.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-15)
