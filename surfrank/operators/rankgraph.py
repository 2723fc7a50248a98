"""The rank-ready graph: numeric vertex ids and id-keyed edge pairs.

Titles are replaced by 64-bit ids once, so every ranking step shuffles and joins 8-byte
keys instead of strings. Ids come from ``monotonically_increasing_id`` over the distinct
titles (partition index in the high bits, row in the low bits): collision-free without a
sort, and written once so every later stage sees the same mapping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.operators.graph import link_pairs_of, vertices_of
from surfrank.session import Workspace


@dataclass
class RankGraph:
    pages: DataFrame  # title, targets (materialized distinct titled lines)
    vertices: DataFrame  # v, title, n_lines (materialized)
    edges: DataFrame  # g, src, dst, occ (id-keyed resolved pairs, materialized)
    start: DataFrame  # g, v, out_degree, rank = 1 / n_vertices
    n_pages: int
    n_vertices: int


def build_rank_graph(ws: Workspace, pages: DataFrame) -> RankGraph:
    """From distinct titled lines (title, targets) to ids, edges, degrees and start ranks."""
    pages_m = ws.materialize(pages.select("title", "targets"), "pages")
    vertices = ws.materialize(
        vertices_of(pages_m).select(F.monotonically_increasing_id().alias("v"), "title", "n_lines"), "vertices"
    )
    pairs = link_pairs_of(pages_m)
    dst_ids = vertices.select(F.col("title").alias("dst"), F.col("v").alias("dst_id"))
    src_ids = vertices.select(F.col("title").alias("src"), F.col("v").alias("src_id"))
    edges = ws.materialize(
        pairs.join(dst_ids, "dst")
        .join(src_ids, "src")
        .select(
            F.lit(0).alias("g"),
            F.col("src_id").alias("src"),
            F.col("dst_id").alias("dst"),
            F.col("occurrences").alias("occ"),
        ),
        "edge_pairs",
    )
    n_pages = pages_m.count()
    n_vertices = vertices.count()
    deg = edges.groupBy("g", F.col("src").alias("v")).agg(F.sum("occ").alias("out_degree"))
    start = (
        vertices.select(F.lit(0).alias("g"), "v")
        .join(deg, ["g", "v"], "left")
        .select(
            "g",
            "v",
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            F.lit(1.0 / n_vertices if n_vertices else 0.0).alias("rank"),
        )
    )
    return RankGraph(pages_m, vertices, edges, start, n_pages, n_vertices)


def id_adjacency(graph: RankGraph) -> DataFrame:
    """v, links: sorted target titles per vertex, repeats kept, empty when dangling."""
    names = graph.vertices.select(F.col("v").alias("dst"), F.col("title").alias("dst_title"))
    lists = (
        graph.edges.join(names, "dst")
        .groupBy(F.col("src").alias("v"))
        .agg(F.sort_array(F.flatten(F.collect_list(F.array_repeat("dst_title", F.col("occ").cast("int"))))).alias("links"))
    )
    return graph.vertices.select("v").join(lists, "v", "left").select(
        "v", F.coalesce("links", F.array().cast("array<string>")).alias("links")
    )
