"""Ranking jobs over a dump: final ranks, positions, the trace and rank-based reports.

Each function takes (spark, data_dir), runs the iterative ranking (which executes its
steps eagerly and writes them below the checkpoint directory) and returns a DataFrame
over the written results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.functions import utf16_key
from surfrank.operators.distance import click_distances
from surfrank.operators.extract import titled_pages
from surfrank.operators.order import assign_positions, rank_order, top_rows
from surfrank.operators.rank import GroupRun, contributions, inbound_mass, step_ranks
from surfrank.operators.rankgraph import build_rank_graph, id_adjacency
from surfrank.plans.common import dump_graph
from surfrank.plans.ranking_job import rank_dump, run_page_id_job, run_parse_job, run_ranking_job
from surfrank.session import Workspace
from surfrank.sources.tables import read_dump_lines


def _ranking(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    result = rank_dump(spark, read_dump_lines(spark, data_dir), **options)
    return result.ranking().select("title", "rank", "position")


def rank_wiki_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rank and position of every vertex (d = 0.85, stop below 0.001 or at 30 steps), written as text too."""
    out = f"{Workspace(spark, 'dump_ranking').root}/result"
    return run_ranking_job(spark, read_dump_lines(spark, data_dir), out).ranking().select("title", "rank", "position")


def rank_fixed_steps(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    """Ranks after exactly ``steps`` updates, with no early stop."""
    return _ranking(spark, data_dir, tol=0.0, max_iter=steps)


def rank_with_damping(spark: SparkSession, data_dir: str, damping: float = 0.5) -> DataFrame:
    """Final ranks with a caller-chosen damping factor."""
    return _ranking(spark, data_dir, damping=damping)


def rank_deduplicated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final ranks counting each title once (N = vertices), so ranks sum to one."""
    return _ranking(spark, data_dir, one_page_per_title=True)


def top_ranked_pages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k best-ranked vertices with their in-degree."""
    result = rank_dump(spark, read_dump_lines(spark, data_dir))
    top = top_rows(result.ranks.select("title", "v", "rank"), k, rank_order())
    # in-degrees from the id graph already written, so the dump is parsed once
    inc = result.graph.edges.join(top.select(F.col("v").alias("dst")), "dst", "left_semi").groupBy(
        F.col("dst").alias("v")).agg(F.sum("occ").alias("in_degree"))
    return top.join(inc, "v", "left").select(
        "position", "title", "rank", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"))


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step: L1 change, the dangling mass it used, and whether it stopped the run."""
    return rank_dump(spark, read_dump_lines(spark, data_dir)).trace()


def rank_with_link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rank beside in-degree, linking pages, out-degree, dangling flag and line count."""
    result = rank_dump(spark, read_dump_lines(spark, data_dir))
    graph = result.graph
    names = graph.vertices.select("v", "title", "n_lines")
    inc = graph.edges.groupBy(F.col("dst").alias("v")).agg(
        F.sum("occ").alias("in_degree"), F.count(F.lit(1)).alias("linking_pages")
    )
    return (
        result.ranks.select("v", "rank", "out_degree")
        .join(names, "v")
        .join(inc, "v", "left")
        .select(
            "title",
            "rank",
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
            F.coalesce("linking_pages", F.lit(0)).cast("bigint").alias("linking_pages"),
            "out_degree",
            (F.col("out_degree") == 0).alias("dangling"),
            "n_lines",
        )
    )


def rank_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact deciles of the final ranks, ties counted at or below each decile rank."""
    result = rank_dump(spark, read_dump_lines(spark, data_dir))
    v_count = result.graph.n_vertices
    ranks = result.ranks.select("rank", "v")
    ordered = assign_positions(result.workspace, ranks, [F.col("rank").asc(), F.col("v").asc()], name="deciles")
    wanted = spark.createDataFrame(
        [(k, (k * v_count + 9) // 10) for k in range(1, 11) if v_count], "decile int, position bigint"
    )
    picks = ordered.join(F.broadcast(wanted), "position").select("decile", "rank")
    # ties: the last ascending position holding each picked rank value
    at_or_below = ordered.join(F.broadcast(picks.select("rank").distinct()), "rank").groupBy("rank").agg(
        F.max("position").alias("vertices_at_or_below")
    )
    return picks.join(at_or_below, "rank").select("decile", "rank", "vertices_at_or_below")


def dangling_rank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rank, rank on dangling vertices, the top vertex and the steps done, in one row."""
    result = rank_dump(spark, read_dump_lines(spark, data_dir))
    top = top_rows(result.ranks.select("title", "rank"), 1, rank_order())
    totals = result.ranks.agg(
        F.sum("rank").alias("total_rank"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling_rank"),
    )
    head = top.select(F.col("title").alias("top_title"), F.col("rank").alias("top_rank"))
    # both sides hold exactly one row (zero for an empty dump); unioned columns, one aggregate
    both = totals.select("total_rank", "dangling_rank", F.lit(None).cast("string").alias("top_title"),
                         F.lit(None).cast("double").alias("top_rank")).unionByName(
        head.select(F.lit(None).cast("double").alias("total_rank"), F.lit(None).cast("double").alias("dangling_rank"),
                    "top_title", "top_rank"))
    return both.agg(
        F.max("total_rank").alias("total_rank"),
        F.max("dangling_rank").alias("dangling_rank"),
        F.max("top_title").alias("top_title"),
        F.max("top_rank").alias("top_rank"),
    ).withColumn("steps", F.lit(result.steps).cast("int"))


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex at 1 / V."""
    vertices = dump_graph(spark, data_dir).vertices
    n = vertices.count()
    return vertices.select("title", F.lit(1.0 / n if n else 0.0).alias("rank"))


def parse_dump_to_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start state written as text: title, rank 1 / V, sorted edge targets (the iter00 snapshot)."""
    out = f"{Workspace(spark, 'start_state').root}/result"
    return run_parse_job(spark, read_dump_lines(spark, data_dir), out)


def first_step_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share each link pair sends in the first step: occurrences * (1 / V) / out_degree."""
    tg = dump_graph(spark, data_dir)
    n = tg.vertices.count()
    deg = tg.edges.groupBy("src").agg(F.sum("occurrences").alias("out_degree"))
    start = F.lit(1.0 / n if n else 0.0)
    return tg.edges.join(deg, "src").select(
        "src", "dst", (start / F.col("out_degree") * F.col("occurrences")).alias("share")
    )


def first_step_ranks(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """One update from the start: inbound mass, new rank and change per vertex."""
    ws = Workspace(spark, "first_step")
    graph = build_rank_graph(ws, titled_pages(read_dump_lines(spark, data_dir)))
    if not graph.n_vertices:
        return spark.createDataFrame([], "title string, inbound double, rank double, change double")
    start = graph.start
    dmass = start.where(F.col("out_degree") == 0).count() * (1.0 / graph.n_vertices)
    inbound = inbound_mass(contributions(graph.edges, start))
    runs = {0: GroupRun(n_pages=graph.n_pages)}
    new = step_ranks(start, inbound, runs, {0: dmass}, damping)
    names = graph.vertices.select("v", "title")
    return new.join(names, "v").select(
        "title", "inbound", "rank", (F.col("rank") - F.col("prev_rank")).alias("change")
    )


def rank_wiki_dump_with_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """State after the start (iter00) and after every step, written as text folders: snapshot, title, rank, links."""
    out = f"{Workspace(spark, 'dump_snapshots').root}/result"
    return run_ranking_job(spark, read_dump_lines(spark, data_dir), out, snapshots=True).snapshots()


def assign_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A collision-free 64-bit id per title, the ids the ranking runs on, written as a table for later steps."""
    return run_page_id_job(spark, read_dump_lines(spark, data_dir), f"{Workspace(spark, 'page_ids').root}/page_ids")


def edge_list_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved link pairs as id pairs with multiplicity, titles beside them."""
    ws = Workspace(spark, "edge_ids")
    graph = build_rank_graph(ws, titled_pages(read_dump_lines(spark, data_dir)))
    names = graph.vertices.select("v", "title")
    return (
        graph.edges.join(names.select(F.col("v").alias("src"), F.col("title").alias("src_title")), "src")
        .join(names.select(F.col("v").alias("dst"), F.col("title").alias("dst_title")), "dst")
        .select(
            F.col("src").alias("src_id"),
            F.col("dst").alias("dst_id"),
            F.col("occ").cast("bigint").alias("occurrences"),
            F.col("src_title").alias("src"),
            F.col("dst_title").alias("dst"),
        )
    )


def click_distance_from_top_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks from the page with the most incoming links to every page; null where no path leads."""
    ws = Workspace(spark, "clicks")
    graph = build_rank_graph(ws, titled_pages(read_dump_lines(spark, data_dir)))
    linked = graph.edges.groupBy(F.col("dst").alias("v")).agg(F.sum("occ").alias("in_degree"))
    pages = graph.vertices.join(linked, "v", "left").select("v", "title", F.coalesce("in_degree", F.lit(0)).alias("in_degree"))
    start = pages.orderBy(F.desc("in_degree"), utf16_key(F.col("title"))).limit(1)
    return pages.join(click_distances(ws, graph.edges, start), "v", "left").select("title", "clicks")


def page_adjacency_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency from the id-keyed graph (title, links); equals the title-keyed adjacency."""
    ws = Workspace(spark, "adjacency")
    graph = build_rank_graph(ws, titled_pages(read_dump_lines(spark, data_dir)))
    return id_adjacency(graph).join(graph.vertices.select("v", "title"), "v").select("title", "links")


def approx_rank_random_walks(spark: SparkSession, data_dir: str, walkers: int = 16) -> DataFrame:
    """Ranks estimated by simulating damped random-surfer walks: title, rank, visits, steps."""
    from surfrank.operators.walks import random_walk_ranks

    ws = Workspace(spark, "walks")
    graph = build_rank_graph(ws, titled_pages(read_dump_lines(spark, data_dir)))
    if not graph.n_vertices:
        return spark.createDataFrame([], "title string, rank double, visits bigint, steps int")
    ranks, steps = random_walk_ranks(ws, graph, walkers=walkers)
    return ranks.join(graph.vertices.select("v", "title"), "v").select(
        "title", "rank", F.col("visits").cast("bigint").alias("visits"), F.lit(steps).cast("int").alias("steps")
    )
