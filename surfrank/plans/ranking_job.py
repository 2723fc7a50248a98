"""The ranking job: dump lines in, ordered ranking out, with counts and a convergence trace.

``rank_dump`` builds the graph once, iterates to the threshold or the step cap and returns
the ranking with positions. ``run_ranking_job`` adds the job's outputs: the final ranking
as ``title TAB rank`` text in order, optional ``iterNN`` state folders, the set-aside
untitled lines and a small JSON summary of counts and steps.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators.extract import titled_pages, untitled_lines
from surfrank.operators.order import assign_positions, rank_order
from surfrank.operators.rank import DAMPING, MAX_STEPS, TOLERANCE, GroupRun, RankOutcome, iterate_ranks
from surfrank.operators.rankgraph import RankGraph, build_rank_graph, id_adjacency
from surfrank.session import Workspace, path_exists
from surfrank.sources.state_text import read_state, write_state

TRACE_SCHEMA = "iteration int, l1_delta double, dangling_mass double, converged boolean"


@dataclass
class DumpRanking:
    graph: RankGraph
    outcome: RankOutcome
    ranks: DataFrame  # title, v, out_degree, rank
    workspace: Workspace
    ordered: DataFrame | None = None  # the ranking with positions, once it was asked for

    @property
    def steps(self) -> int:
        return self.outcome.last_step.get(0, 0)

    def trace(self) -> DataFrame:
        rows = [(t["iteration"], t["l1_delta"], t["dangling_mass"], t["converged"]) for t in self.outcome.trace]
        return self.workspace.spark.createDataFrame(rows, TRACE_SCHEMA)

    def ranking(self) -> DataFrame:
        """title, rank, position: rank descending, then title by UTF-16 code units."""
        if self.ordered is None:
            self.ordered = assign_positions(
                self.workspace, self.ranks.select("title", "rank"), rank_order(), name="final_order")
        return self.ordered

    def snapshots(self) -> DataFrame:
        """snapshot, title, rank, links for the start and every step (needs keep_snapshots)."""
        names = self.graph.vertices.select("v", "title")
        links = id_adjacency(self.graph)
        frames = [
            snap.select(F.lit(f"iter{step:02d}").alias("snapshot"), "v", "rank")
            for step, snap in self.outcome.snapshots
        ]
        if not frames:
            raise ValueError("rank_dump was run without keep_snapshots")
        allsteps = frames[0]
        for f in frames[1:]:
            allsteps = allsteps.unionByName(f)
        return allsteps.join(names, "v").join(links, "v").select("snapshot", "title", "rank", "links")

    def counts(self) -> dict[str, Any]:
        n_dangling = self.graph.start.where(F.col("out_degree") == 0).count()
        return {
            "n_pages": self.graph.n_pages,
            "n_vertices": self.graph.n_vertices,
            "n_dangling": n_dangling,
            "steps": self.steps,
            "converged": self.outcome.converged.get(0, False),
        }


def rank_dump(
    spark: SparkSession,
    dump: DataFrame,
    damping: float = DAMPING,
    tol: float = TOLERANCE,
    max_iter: int = MAX_STEPS,
    one_page_per_title: bool = False,
    keep_snapshots: bool = False,
    buckets: int | None = None,
    hot_degree: int | None = None,
    workspace: Workspace | None = None,
    start_ranks: DataFrame | None = None,
) -> DumpRanking:
    """Rank every vertex of a dump: its lines (shard, byte_offset, line) or its parsed pages (title, targets).

    N is the number of distinct titled lines; with ``one_page_per_title`` lines sharing a
    title count as one page, so N equals the vertex count and ranks sum to one.
    Untitled lines are left out (see ``untitled_lines``). ``start_ranks`` (title, rank)
    warm-starts the titles it holds, for example from a previous ranking of the same
    dump; other titles start at 1/V, and the start is rescaled to total 1.
    """
    ws = workspace or Workspace(spark, "rank")
    graph = build_rank_graph(ws, dump if "targets" in dump.columns else titled_pages(dump))
    n = graph.n_vertices if one_page_per_title else graph.n_pages
    runs = {0: GroupRun(n_pages=n, start_step=0, cap=max_iter)} if graph.n_vertices else {}
    start = graph.start
    if start_ranks is not None:
        named = start.join(graph.vertices.select("v", "title"), "v")
        prior = start_ranks.select("title", F.col("rank").alias("_prior"))
        start = named.join(prior, "title", "left").select(
            "g", "v", "out_degree", F.coalesce("_prior", F.col("rank")).alias("rank"))
        # a start whose total differs from the uniform start's total of 1 carries an error that
        # shrinks only by the damping factor per step, so rescale it to total 1
        total = start.agg(F.sum("rank")).first()[0]
        if total:
            start = start.withColumn("rank", F.col("rank") / F.lit(float(total)))
    outcome = iterate_ranks(
        ws, graph.edges, start, runs, damping=damping, tol=tol, buckets=buckets,
        hot_degree=hot_degree, keep_snapshots=keep_snapshots,
    )
    ranks = outcome.ranks.join(graph.vertices.select("v", "title"), "v").select("title", "v", "out_degree", "rank")
    return DumpRanking(graph, outcome, ranks, ws)


def run_ranking_job(
    spark: SparkSession,
    dump: DataFrame,
    result_dir: str,
    max_iter: int = MAX_STEPS,
    snapshots: bool = False,
    overwrite: bool = False,
    single_file: bool = False,
    strict: bool = False,
    **options: Any,
) -> DumpRanking:
    """The whole job: rank the dump and write ``final/`` (plus ``iterNN/`` when asked).

    The result folder must not exist unless ``overwrite`` is set. Untitled lines go to
    ``untitled/`` as Parquet; with ``strict`` the job fails instead when there are any.
    ``summary/`` reports page, vertex and dangling counts and the steps done. ``final/`` holds
    part files whose names sort in rank order, or one file with ``single_file``.
    """
    from surfrank.sources.state_text import format_state_lines
    from surfrank.sources.ranking_text import write_ranking

    root = result_dir.rstrip("/")
    if path_exists(spark, root) and not overwrite:
        raise FileExistsError(f"result folder exists: {root}")
    mode = "overwrite" if overwrite else "error"
    bad = untitled_lines(dump)
    if strict and bad.limit(1).count():
        raise ValueError("dump has lines without a title; rerun without strict to set them aside")
    bad.write.mode(mode).parquet(f"{root}/untitled")
    result = rank_dump(spark, dump, max_iter=max_iter, keep_snapshots=snapshots, **options)
    if snapshots:
        states = result.snapshots()
        for step, _ in result.outcome.snapshots:
            label = f"iter{step:02d}"
            lines = format_state_lines(states.where(F.col("snapshot") == label))
            lines.select("line").write.mode(mode).text(f"{root}/{label}")
    write_ranking(result.ranking(), f"{root}/final", single_file=single_file, mode=mode)
    summary = json.dumps(result.counts())
    spark.createDataFrame([(summary,)], "value string").coalesce(1).write.mode(mode).text(f"{root}/summary")
    return result


def run_parse_job(spark: SparkSession, dump: DataFrame, result_dir: str) -> DataFrame:
    """Only the first part of the job: write the start state ``iter00/`` and ``summary/``; return the state read back."""
    root = result_dir.rstrip("/")
    graph = build_rank_graph(Workspace(spark, "parse"), titled_pages(dump))
    state = graph.start.select("v", "rank", "out_degree").join(graph.vertices.select("v", "title"), "v").join(
        id_adjacency(graph), "v")
    write_state(state.select("title", "rank", "links"), f"{root}/iter00")
    summary = json.dumps({"n_pages": graph.n_pages, "n_vertices": graph.n_vertices,
                          "n_dangling": graph.start.where("out_degree = 0").count()})
    spark.createDataFrame([(summary,)], "value string").coalesce(1).write.text(f"{root}/summary")
    return read_state(spark, f"{root}/iter00")


def run_page_id_job(spark: SparkSession, dump: DataFrame, path: str) -> DataFrame:
    """Write the title-to-id table (title, page_id) of a dump for reuse; return it as read back."""
    ws = Workspace(spark, "page_ids")
    graph = build_rank_graph(ws, titled_pages(dump))
    graph.vertices.select("title", F.col("v").alias("page_id")).write.mode("error").parquet(path)
    return spark.read.parquet(path)
