"""The link graph of a dump: vertices, resolved edges, degrees, adjacency and counts.

Vertices are distinct titles; an edge is a link occurrence whose key equals a vertex.
Edges are a bag: repeated links and self-links each count. They are kept here as
distinct (src, dst) pairs with an ``occurrences`` multiplicity, pre-aggregated before the
join that resolves targets, so a hub target arrives at the join as one row per linking
page rather than one row per link.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.functions import link_target_keys
from surfrank.operators.extract import line_facts, titled_pages


@dataclass
class TitleGraph:
    """Lazy, title-keyed graph. ``pages`` are distinct titled lines with their link keys."""

    pages: DataFrame  # shard, byte_offset, title, targets
    vertices: DataFrame  # title, n_lines
    link_pairs: DataFrame  # src, dst, occurrences (all links, dead ones included)
    edges: DataFrame  # src, dst, occurrences (resolved links only)


def vertices_of(pages: DataFrame) -> DataFrame:
    """Distinct titles and the number of distinct lines carrying each."""
    return pages.groupBy("title").agg(F.count(F.lit(1)).alias("n_lines"))


def link_pairs_of(pages: DataFrame) -> DataFrame:
    """Link occurrences aggregated to (src, dst, occurrences), dead links included."""
    return (
        pages.select(F.col("title").alias("src"), F.explode("targets").alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def links_per_target(link_pairs: DataFrame) -> DataFrame:
    """dst, occurrences, linking_pages of every target, dead ones included.

    Summed map-side before any join, so a hub target meets the titles as one row.
    """
    return link_pairs.groupBy("dst").agg(
        F.sum("occurrences").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("linking_pages")
    )


def resolve_links(link_pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Keep pairs whose target is a vertex (left semi join on the exact title)."""
    return link_pairs.join(vertices.select(F.col("title").alias("dst")), "dst", "left_semi").select(
        "src", "dst", "occurrences"
    )


def pages_from_facts(facts: DataFrame) -> DataFrame:
    """Titled pages (shard, byte_offset, title, targets) from ``line_facts``, reusing its parse."""
    return facts.where(F.col("titled")).select("shard", "byte_offset", "title", link_target_keys(F.col("raw_targets")).alias("targets"))


def build_title_graph(dump: DataFrame, pages: DataFrame | None = None) -> TitleGraph:
    """The title graph of a dump; pass ``pages`` to reuse lines that were already parsed."""
    pages = pages if pages is not None else titled_pages(dump)
    vertices = vertices_of(pages)
    pairs = link_pairs_of(pages)
    return TitleGraph(pages, vertices, pairs, resolve_links(pairs, vertices))


def out_degrees(graph: TitleGraph) -> DataFrame:
    """title, out_degree (valid link occurrences), dangling; 0 and true when none."""
    deg = graph.edges.groupBy("src").agg(F.sum("occurrences").alias("out_degree"))
    return (
        graph.vertices.join(deg, graph.vertices.title == deg.src, "left")
        .select("title", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"))
        .withColumn("dangling", F.col("out_degree") == 0)
    )


def in_degrees(graph: TitleGraph) -> DataFrame:
    """title, in_degree (incoming edge occurrences), linking_pages (distinct sources)."""
    inc = links_per_target(graph.link_pairs)
    return graph.vertices.join(inc, graph.vertices.title == inc.dst, "left").select(
        "title",
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("linking_pages", F.lit(0)).cast("bigint").alias("linking_pages"),
    )


def adjacency(graph: TitleGraph) -> DataFrame:
    """title, links: every edge target, repeats kept, sorted by code point; empty when dangling."""
    lists = graph.edges.groupBy("src").agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("dst", F.col("occurrences").cast("int"))))).alias(
            "links"
        )
    )
    return graph.vertices.join(lists, graph.vertices.title == lists.src, "left").select(
        "title", F.coalesce("links", F.array().cast("array<string>")).alias("links")
    )


def dangling_pages(graph: TitleGraph) -> DataFrame:
    """Vertices with no edge; has_link_markup tells whether any of their lines had a link."""
    with_edges = graph.edges.select(F.col("src").alias("title")).distinct()
    markup = graph.pages.groupBy("title").agg(F.max(F.size("targets") > 0).alias("has_link_markup"))
    return (
        graph.vertices.join(with_edges, "title", "left_anti")
        .join(markup, "title", "left")
        .select("title", F.coalesce("has_link_markup", F.lit(False)).alias("has_link_markup"))
    )


def graph_stats(dump: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row: n_pages, n_untitled, n_vertices, n_dangling, n_link_occurrences, n_edges.

    Position counts and vertex counts come from two inputs unioned into one global
    aggregate, so no join of one-row tables is needed. ``parsed`` (``line_facts`` of the
    dump, ideally written once) avoids parsing the text again.
    """
    parsed = parsed if parsed is not None else line_facts(dump)
    graph = build_title_graph(dump, pages_from_facts(parsed))
    facts = parsed.select(
        F.col("titled"),
        F.when(F.col("titled"), F.size("raw_targets")).alias("n_links"),
        F.lit(None).cast("bigint").alias("out_degree"),
    )
    degs = out_degrees(graph).select(
        F.lit(None).cast("boolean").alias("titled"), F.lit(None).cast("int").alias("n_links"), "out_degree"
    )
    both = facts.unionByName(degs)
    return both.agg(
        F.count_if(F.col("titled")).alias("n_pages"),
        F.count_if(~F.col("titled")).alias("n_untitled"),
        F.count("out_degree").alias("n_vertices"),
        F.count_if(F.col("out_degree") == 0).alias("n_dangling"),
        F.coalesce(F.sum("n_links"), F.lit(0)).cast("bigint").alias("n_link_occurrences"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("n_edges"),
    )
