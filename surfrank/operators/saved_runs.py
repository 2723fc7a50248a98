"""Saved rank state of ranking runs: manifests, resume points and per-run graphs.

A run's result folder holds one state snapshot per step (``iter00`` initial, ``iterNN``
after step NN) and a manifest row per snapshot saying whether it was completely written.
Only committed snapshots are read; a restart continues from the committed snapshot with
the largest step. Runs are ranked together, keyed by run name, so many small runs share
one job and a large run spreads over the whole cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.operators.rank import MAX_STEPS, GroupRun
from surfrank.session import Workspace, bucket_count
from surfrank.sources.state_text import parse_state_lines


def snapshot_step(snapshot) -> F.Column:
    """Step number of an ``iterNN`` folder name, null for any other name."""
    digits = F.regexp_extract(snapshot, r"^iter(\d+)$", 1)
    return F.when(digits != "", digits.cast("int"))


def manifest(snapshots: DataFrame) -> DataFrame:
    """Distinct manifest rows with their step number and the run's cap (30 when unset)."""
    return snapshots.dropDuplicates(["run_name", "snapshot"]).select(
        "run_name",
        "snapshot",
        "committed",
        "written_at",
        "max_iter",
        snapshot_step(F.col("snapshot")).alias("step"),
        F.coalesce(F.col("max_iter"), F.lit(MAX_STEPS)).cast("int").alias("cap"),
    )


def resume_points(snapshots: DataFrame) -> DataFrame:
    """Per run with a committed snapshot: run_name, snapshot, step, cap (largest committed step)."""
    m = manifest(snapshots).where(F.col("committed") & F.col("step").isNotNull())
    best = m.groupBy("run_name").agg(F.max(F.struct("step", "snapshot", "cap")).alias("b"))
    return best.select("run_name", F.col("b.snapshot").alias("snapshot"), F.col("b.step").alias("step"),
                       F.col("b.cap").alias("cap"))


def committed_state(state_lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Parsed lines of every committed snapshot: run_name, snapshot, title, rank, links.

    A committed snapshot holds each title once; a repeated copy of a line counts once.
    """
    ok = manifest(snapshots).where(F.col("committed")).select("run_name", "snapshot")
    lines = state_lines.join(ok, ["run_name", "snapshot"], "left_semi")
    return parse_state_lines(lines).dropDuplicates(["run_name", "snapshot", "title"])


def resume_state(state_lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Parsed lines of each run's resume snapshot, with its step and cap (one row per title)."""
    points = resume_points(snapshots)
    lines = state_lines.join(points, ["run_name", "snapshot"])
    return parse_state_lines(lines).dropDuplicates(["run_name", "snapshot", "title"])


@dataclass
class SavedGraphs:
    """Per-run graphs from state: numbered pages, start ranks, edges and the per-run parameters."""

    pages: DataFrame  # g, v, title, links (bucketed like the ranks, so joining them moves no row)
    start: DataFrame  # g, v, out_degree, rank
    edges: DataFrame  # g, src, dst, occ
    runs: dict


def saved_graphs(ws: Workspace, state: DataFrame, uniform_start: bool = False, cap_override: int | None = None,
                 start_at_zero: bool = False, steps: int | None = None) -> SavedGraphs:
    """Turn parsed resume state into engine tables.

    ``state`` needs run_name, title, rank, links, step, cap. Every page gets a number, which
    takes the place of its title in the ranking steps. Out-degree is the number of targets,
    also of those without a line of their own, which receive nothing; N is the number of lines
    of the run's snapshot. The per-run figures (one row per run) are the only values collected.
    """
    # Numbers depend on where rows lie, so they are written once before anything reads them.
    numbered = ws.materialize(state.withColumn("v", F.monotonically_increasing_id()), "numbered_state")
    per_run = numbered.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n"), F.first("step").alias("step"), F.first("cap").alias("cap")
    ).collect()
    runs = {}
    for r in per_run:
        start_step = 0 if start_at_zero else int(r["step"])
        cap = cap_override if cap_override is not None else int(r["cap"])
        if steps is not None:
            cap = start_step + steps
        runs[r["run_name"]] = GroupRun(n_pages=int(r["n"]), start_step=start_step, cap=cap)
    rank = F.col("rank")
    if uniform_start:
        sizes = F.create_map(*[x for k, run in runs.items() for x in (F.lit(k), F.lit(1.0 / run.n_pages))]) \
            if runs else F.create_map()
        rank = F.element_at(sizes, F.col("run_name"))
    group = F.col("run_name").alias("g")
    start = numbered.select(group, "v", F.size("links").cast("bigint").alias("out_degree"), rank.alias("rank"))
    links = (
        numbered.select(group, F.col("v").alias("src"), F.explode("links").alias("title"))
        .groupBy("g", "src", "title")
        .agg(F.count(F.lit(1)).alias("occ"))
    )
    edges = links.join(numbered.select(group, "title", F.col("v").alias("dst")), ["g", "title"]).select("g", "src", "dst", "occ")
    pages = ws.materialize_bucketed(
        numbered.select(group, "v", "title", "links"), "numbered_pages", ["g", "v"], bucket_count(ws.spark))
    return SavedGraphs(pages, start, edges, runs)
