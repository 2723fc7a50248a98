"""Damped random-surfer ranking over edge and rank tables.

The engine ranks one or many independent graphs at once. Tables are keyed by a group
column ``g`` (one value per graph: 0 for a single dump, the run name for saved runs) and a
vertex key ``v``:

    ranks (g, v, out_degree, rank)        one row per vertex
    edges (g, src, dst, occ)              one row per distinct link pair, occ >= 1

Edges without ``g`` belong to every graph: the same links ranked from several starts. These
graphs take their steps together, so a link is read and shuffled once for all of them.

One step, for every vertex of an active graph with N pages and damping d:

    new(v) = (1 - d) / N + d * (inbound(v) + D / N)
    inbound(v) = sum over pairs u -> v of old(u) / out_degree(u) * occ
    D = sum of old(u) over vertices with out_degree 0

Where ranks also hold ``weight`` (its sum is 1 in each graph), the surfer restarts at ``v`` with that
probability instead of anywhere: ``weight`` takes the place of 1 / N.

Physical layout. Joins are sort-merge joins, which can spill. Ranks and ordinary edges are written as tables hash-bucketed on the
join key (g, v) and (g, src) with the same bucket count, so the edge-rank join needs no
exchange and the only shuffle of a step is the contributions, combined map-side before
it. All links of a source lie in one row, so a step sorts sources, not links. Sources whose out-degree exceeds ``hot_degree`` would make one bucket huge; their
edges are stored apart, spread evenly, and joined with a broadcast of the hot ranks. The
broadcast is bounded by construction: fewer than E / hot_degree vertices can exceed it.

Each step's ranks are written to the job's workspace below the checkpoint directory,
which cuts the lineage and lets any executor loss recover from files. Only two scalars
per graph (L1 change and next dangling mass) return to the driver per step.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.session import Workspace, bucket_count, small_table

DAMPING = 0.85
TOLERANCE = 0.001
MAX_STEPS = 30
# Hot sources: at most HOT_SOURCES_MAX vertices can have more than E / HOT_SOURCES_MAX edges.
HOT_SOURCES_MAX = 10_000
HOT_DEGREE_FLOOR = 100_000


@dataclass
class GroupRun:
    """Per-graph parameters: page count N, the step already done, and the step cap."""

    n_pages: int
    start_step: int = 0
    cap: int = MAX_STEPS


@dataclass
class RankOutcome:
    ranks: DataFrame  # g, v, out_degree, rank
    trace: list[dict[str, Any]]  # g, iteration, l1_delta, dangling_mass, converged
    last_step: dict[Any, int]
    converged: dict[Any, bool]
    snapshots: list[tuple[int, DataFrame]] = field(default_factory=list)


def contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """(g, dst, share): rank / out_degree * occ sent along each pair (title-free join)."""
    r = ranks.select("g", F.col("v").alias("src"), "out_degree", "rank")
    return edges.join(r, ["g", "src"]).select(
        "g", "dst", (F.col("rank") / F.col("out_degree") * F.col("occ")).alias("share")
    )


def inbound_mass(contribs: DataFrame) -> DataFrame:
    """(g, dst, inbound): shares summed per target, combined map-side first."""
    return contribs.groupBy("g", "dst").agg(F.sum("share").alias("inbound"))


def step_ranks(ranks: DataFrame, inbound: DataFrame, runs: dict[Any, GroupRun], dangling: dict[Any, float],
               damping: float) -> DataFrame:
    """Apply one update to every graph in ``ranks``; adds prev_rank and inbound.

    The constants of a graph come from a table with one row per graph of ``dangling``, which
    the caller holds in memory anyway.
    """
    inb = inbound.select("g", F.col("dst").alias("v"), "inbound").hint("merge")
    return _updated(ranks.join(inb, ["g", "v"], "left"), runs, dangling, damping)


def _updated(ranks: DataFrame, runs: dict[Any, GroupRun], dangling: dict[Any, float], damping: float) -> DataFrame:
    """``step_ranks`` for ranks that already hold ``inbound``."""
    weighted = ["weight"] if "weight" in ranks.columns else []
    pages = {k: 1 if weighted else runs[k].n_pages for k in dangling}
    rows = [(k, (1.0 - damping) / pages[k], mass / pages[k]) for k, mass in dangling.items()]
    constants = small_table(ranks.sparkSession, rows, f"g {ranks.schema['g'].dataType.simpleString()}, _base double, _spread double")
    received = F.coalesce(F.col("inbound"), F.lit(0.0))
    restart = F.col("weight") if weighted else F.lit(1.0)
    return ranks.join(F.broadcast(constants), "g").select(
        "g",
        "v",
        "out_degree",
        (F.col("_base") * restart + F.lit(damping) * (received + F.col("_spread") * restart)).alias("rank"),
        F.col("rank").alias("prev_rank"),
        received.alias("inbound"),
        *weighted,
    )


def _shares(ranks: DataFrame, together: list[Any]) -> DataFrame:
    """What a source sends along each link: ``share_0`` for its own graph, or one share for each graph of ``together``."""
    share = F.col("rank") / F.col("out_degree")
    sources = ranks.where("out_degree > 0").withColumnRenamed("v", "src")
    if not together:
        return sources.select("g", "src", share.alias("share_0"))
    return sources.groupBy("src").agg(*[F.sum(F.when(F.col("g") == k, share)).alias(f"share_{i}") for i, k in enumerate(together)])


def _step_scalars(ranks: DataFrame) -> dict[Any, tuple[float, float]]:
    """Per graph of a written step: (L1 change, dangling mass for the next step)."""
    rows = ranks.groupBy("g").agg(
        F.sum(F.abs(F.col("rank") - F.col("prev_rank"))).alias("delta"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dmass"),
    ).collect()
    return {r["g"]: (float(r["delta"]), float(r["dmass"])) for r in rows}


def iterate_ranks(
    ws: Workspace,
    edges: DataFrame,
    start: DataFrame,
    runs: dict[Any, GroupRun],
    damping: float = DAMPING,
    tol: float = TOLERANCE,
    buckets: int | None = None,
    hot_degree: int | None = None,
    keep_snapshots: bool = False,
    on_step=None,
) -> RankOutcome:
    """Iterate every graph until its L1 change drops below ``tol`` or it reaches its cap.

    ``start`` holds (g, v, out_degree, rank) for every vertex, and ``weight`` where the surfer
    restarts at chosen vertices; ``runs`` maps each graph to
    its page count, the step it starts after and its cap. ``edges`` without ``g`` are those of every graph. ``tol=0`` runs exactly to the cap.
    ``on_step(ranks, steps, converged)`` is called after each step with the written rank table,
    the step number each advanced graph reached and whether it settled, for example to save
    state snapshots.
    """
    spark = start.sparkSession
    nb = bucket_count(spark, buckets)
    runs = {k: r for k, r in runs.items() if r.n_pages > 0}
    columns = ["g", "v", "out_degree", "rank", *(["weight"] if "weight" in start.columns else [])]
    group = [c for c in edges.columns if c == "g"]
    ranks = ws.materialize_bucketed(start.select(*columns), "ranks_start", [*group, "v"], nb)
    snapshots = [(0, ranks)] if keep_snapshots else []
    last_step = {k: r.start_step for k, r in runs.items()}
    converged = {k: False for k in runs}
    active = [k for k, r in runs.items() if r.start_step < r.cap]
    trace: list[dict[str, Any]] = []
    if not active:
        return RankOutcome(ranks.select("g", "v", "out_degree", "rank"), trace, last_step, converged, snapshots)

    # one pass over the start table: per graph its edge total, largest out-degree and dangling mass
    summary = ranks.groupBy("g").agg(
        F.coalesce(F.sum("out_degree"), F.lit(0)).alias("e"),
        F.coalesce(F.max("out_degree"), F.lit(0)).alias("top"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dmass"),
    ).collect()
    n_edges = sum(int(r["e"]) for r in summary)
    dangling = {k: 0.0 for k in runs}
    dangling.update({r["g"]: float(r["dmass"]) for r in summary if r["g"] in runs})
    # never below E / HOT_SOURCES_MAX, so the broadcasts of hot sources stay bounded
    threshold = max(HOT_DEGREE_FLOOR if hot_degree is None else hot_degree, n_edges // HOT_SOURCES_MAX)
    e = edges.select(*group, "src", "dst", "occ")
    hot_edges = None
    if any(int(r["top"]) > threshold for r in summary):
        # fewer than n_edges / threshold sources qualify, so this broadcast is bounded
        hot_keys = ranks.where(F.col("out_degree") > threshold).select(*group, F.col("v").alias("src"))
        hot_edges = ws.materialize(
            e.join(F.broadcast(hot_keys), [*group, "src"], "left_semi").repartition(nb, *group, "src", "dst"), "edges_hot"
        )
        e = e.join(F.broadcast(hot_keys), [*group, "src"], "left_anti")
    links = e.repartition(nb, *group, "src").groupBy(*group, "src").agg(F.collect_list(F.struct("dst", "occ")).alias("links"))
    norm_edges = ws.materialize_bucketed(links, "edges", [*group, "src"], nb, shuffle=False)

    step = 0
    previous_name = None
    columns = ["g", "v", "out_degree", "rank"]
    finished = ranks.where(~F.col("g").isin(active)).select(*columns)
    while active:
        step += 1
        # graphs that are done leave the loop: their ranks stay in the table of their last step
        live = ranks.where(F.col("g").isin(active))
        together = [] if group else active
        shares = [f"share_{i}" for i in range(len(together) or 1)]
        sent = norm_edges.join(_shares(live, together).hint("merge"), [*group, "src"]).select(*group, *shares, F.inline("links"))
        if hot_edges is not None:
            hot_shares = _shares(live.where(F.col("out_degree") > threshold), together)
            sent = sent.unionByName(hot_edges.join(F.broadcast(hot_shares), [*group, "src"]).select(*sent.columns))
        inbound = sent.groupBy(*group, F.col("dst").alias("v")).agg(*[F.sum(F.col(s) * F.col("occ")).alias(s) for s in shares])
        own = F.coalesce(*[F.when(F.col("g") == k, F.col(s)) for k, s in zip(together, shares)]) if together else F.col("share_0")
        received = live.join(inbound.hint("merge"), [*group, "v"], "left").withColumn("inbound", own)
        masses = {k: dangling[k] for k in active}
        new = _updated(received, runs, masses, damping).drop("inbound")
        name = f"ranks_{step:04d}"
        ranks = ws.materialize_bucketed(new, name, [*group, "v"], nb, shuffle=False)
        scalars = _step_scalars(ranks)
        still = []
        for k in active:
            delta, next_mass = scalars[k]
            last_step[k] += 1
            converged[k] = delta < tol
            trace.append({"g": k, "iteration": last_step[k], "l1_delta": delta, "dangling_mass": dangling[k],
                          "converged": converged[k]})
            dangling[k] = next_mass
            if not converged[k] and last_step[k] < runs[k].cap:
                still.append(k)
        if on_step is not None:
            on_step(ranks, {k: last_step[k] for k in active}, {k: converged[k] for k in active})
        done = [k for k in active if k not in set(still)]
        if done:
            finished = finished.unionByName(ranks.where(F.col("g").isin(done)).select(*columns))
        if keep_snapshots:
            snapshots.append((step, ranks))
        elif previous_name is not None:
            ws.forget(previous_name)
        # a table that holds the last ranks of a finished graph is kept
        previous_name = None if done else name
        active = still
    return RankOutcome(finished, trace, last_step, converged, snapshots)
