"""What the jobs leave on disk, read with plain Python."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from surfrank.operators.rankgraph import build_rank_graph
from surfrank.operators.extract import titled_pages
from surfrank.operators.walks import random_walk_ranks
from surfrank.plans import dump_ranking, dump_reports, feed_jobs, saved_runs
from surfrank.session import Workspace, checkpoint_root


def new_files(spark, before: set, pattern: str) -> list[str]:
    root = checkpoint_root(spark).removeprefix("file:")
    return sorted(set(glob.glob(f"{root}/surfrank-{pattern}")) - before)


def read_lines(paths: list[str]) -> list[str]:
    return [line for path in sorted(paths) for line in open(path, encoding="utf-8", newline="\n").read().split("\n")[:-1]]


def test_sorted_runs_are_written_in_order(spark, data_root):
    before = set(new_files(spark, set(), "sorted_runs*"))
    rows = saved_runs.sort_state_to_ranking(spark, f"{data_root}/sf0.01").collect()
    (root,) = new_files(spark, before, "sorted_runs*")
    for run in {r["run_name"] for r in rows}:
        lines = read_lines(glob.glob(f"{root}/runs/run_name={run}/snapshot=final/part-*"))
        ranked = sorted((r["position"], r["title"]) for r in rows if r["run_name"] == run)
        assert [line.split("\t")[0] for line in lines] == [title for _, title in ranked]


def test_line_numbers_come_from_the_file(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/run_name=a%3Ab")
    with open(f"{scratch_dir}/run_name=a%3Ab/part-0", "w", encoding="utf-8") as file:
        file.write("low\t0.1\nhigh\t0.9\n")  # in the wrong order on purpose
    with open(f"{scratch_dir}/run_name=a%3Ab/part-1", "w", encoding="utf-8") as file:
        file.write("last\t0.5\n")
    found = saved_runs.read_ranking_lines(spark, f"{scratch_dir}/run_name=*")
    assert sorted((r["run_name"], r["position"], r["line"]) for r in found.collect()) == [
        ("a:b", 1, "low\t0.1"), ("a:b", 2, "high\t0.9"), ("a:b", 3, "last\t0.5")]


def test_snapshots_ids_and_updated_ranking_are_written(spark, data_root):
    path = f"{data_root}/sf0.001"
    before = set(new_files(spark, set(), "*"))
    states = dump_ranking.rank_wiki_dump_with_snapshots(spark, path).groupBy("snapshot").count().collect()
    (root,) = new_files(spark, before, "dump_snapshots*")
    for row in states:
        assert len(read_lines(glob.glob(f"{root}/result/{row['snapshot']}/part-*"))) == row["count"]
    ids = {tuple(r) for r in dump_ranking.assign_page_ids(spark, path).collect()}
    (root,) = new_files(spark, before, "page_ids*/page_ids")
    assert {tuple(r) for r in spark.read.parquet(root).collect()} == ids
    ranking = feed_jobs.rerank_after_updates(spark, path).orderBy("position").collect()
    (root,) = new_files(spark, before, "updated_ranking*")
    first = read_lines(glob.glob(f"{root}/version=1/final/part-*"))
    assert [line.split("\t")[0] for line in first] == [r["title"] for r in ranking]
    dump = spark.createDataFrame([("f", 0, "<page><title>A</title>")], "shard string, byte_offset long, line string")
    feed_jobs.run_rerank_job(spark, dump, root)
    assert read_lines(glob.glob(f"{root}/version=2/final/part-*")) == ["A\t1.0"]
    assert read_lines(glob.glob(f"{root}/version=1/final/part-*")) == first


def test_untitled_lines_are_quarantined_and_can_fail_the_run(spark, data_root):
    before = set(new_files(spark, set(), "*"))
    rows = {tuple(r) for r in dump_reports.validate_dump_lines(spark, f"{data_root}/odd").collect()}
    (root,) = new_files(spark, before, "quarantine*")
    assert rows and {tuple(r) for r in spark.read.parquet(f"{root}/untitled_lines").collect()} == rows
    with pytest.raises(ValueError, match="without a title"):
        dump_reports.validate_dump_lines(spark, f"{data_root}/odd", strict=True)


def test_surfers_on_a_hub_are_one_row_for_each_step(spark):
    # made-up pages: all link to one hub, which links back to each of them
    names = [f"P{i}" for i in range(200)]
    lines = [f"<page><title>{n}</title>[[Hub]]" for n in names] + ["<page><title>Hub</title>" + "".join(f"[[{n}]]" for n in names)]
    dump = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "shard string, byte_offset long, line string")
    ws = Workspace(spark, "hub_walks")
    graph = build_rank_graph(ws, titled_pages(dump))
    ranks, steps = random_walk_ranks(ws, graph, walkers=50)
    visits = spark.read.parquet(f"{ws.root}/visits")
    assert visits.groupBy("v", "step").count().filter("count > 1").isEmpty()
    first, second = (visits.filter(F.col("step") == k).agg(F.sum("n")).first()[0] for k in (0, 1))
    assert first == 201 * 50 and abs(second - 0.85 * first) < 200
    hub = graph.vertices.filter("title = 'Hub'").join(ranks, "v").first()["rank"]
    assert hub == pytest.approx(0.15 / 201 + 0.85 * (1 - hub), abs=0.01)
    assert ranks.agg(F.sum("rank")).first()[0] == pytest.approx(1)
