"""Reports over a dump: titles, links, the link graph and its quality.

Every function takes (spark, data_dir), reads ``dump_lines`` from that folder and returns
a lazy DataFrame; nothing is collected. Positions deduplicate reloaded rows first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.functions import capitalize_leading_ascii, plain_title, utf16_key
from surfrank.operators import extract, graph as g
from surfrank.operators.order import top_rows
from surfrank.plans.common import dump_graph, parsed_dump
from surfrank.session import Workspace
from surfrank.sources.tables import read_dump_lines


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dump_lines(spark, data_dir)


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct titled line keyed by its decoded title."""
    return extract.extract_titles(_dump(spark, data_dir))


def extract_link_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw link occurrence of titled lines, numbered left to right per line."""
    return extract.link_occurrences(_dump(spark, data_dir))


def normalized_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link occurrences with their targets turned into title join keys."""
    return extract.normalized_links(_dump(spark, data_dir))


def link_label_meanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that links show, with the pages they lead to and how often."""
    return extract.label_meanings(_dump(spark, data_dir))


def vertex_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles with the number of lines carrying each."""
    return g.vertices_of(extract.extract_titles(_dump(spark, data_dir)))


def resolve_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved link pairs (src, dst) with their edge multiplicity."""
    return dump_graph(spark, data_dir).edges


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid outgoing link occurrences per vertex and whether it is dangling."""
    return g.out_degrees(dump_graph(spark, data_dir))


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices without edges, split by whether their lines had link markup at all."""
    return g.dangling_pages(dump_graph(spark, data_dir))


def page_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted edge targets per vertex, repeats kept, empty for dangling vertices."""
    return g.adjacency(dump_graph(spark, data_dir))


def in_degree_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming edge occurrences and distinct linking pages per vertex."""
    return g.in_degrees(dump_graph(spark, data_dir))


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page, untitled-line, vertex, dangling, link and edge counts in one row."""
    return g.graph_stats(None, parsed_dump(spark, data_dir))


def top_pages_by_in_degree(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most linked-to vertices by incoming edge occurrences."""
    deg = g.in_degrees(dump_graph(spark, data_dir))
    top = top_rows(deg, k, [F.col("in_degree").desc(), utf16_key(F.col("title")).asc()])
    return top.select("position", "title", "in_degree", "linking_pages")


def out_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of vertices per out-degree value."""
    deg = g.out_degrees(dump_graph(spark, data_dir))
    return deg.groupBy("out_degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def in_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of vertices per in-degree value."""
    deg = g.in_degrees(dump_graph(spark, data_dir))
    return deg.groupBy("in_degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def validate_dump_lines(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Lines without a title, set aside in a quarantine table with a reason and their copy count.

    With ``strict`` any such line fails the run, after the table was written.
    """
    ws = Workspace(spark, "quarantine")
    bad = ws.materialize(extract.untitled_lines(_dump(spark, data_dir)), "untitled_lines")
    if strict and not bad.isEmpty():
        raise ValueError(f"dump has lines without a title; they are listed in {ws.root}/untitled_lines")
    return bad


def repeated_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions loaded more than once, with the number of copies."""
    dump = _dump(spark, data_dir)
    return (
        dump.groupBy("shard", "byte_offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles carried by two or more distinct lines, with their shards."""
    titles = extract.extract_titles(_dump(spark, data_dir))
    return (
        titles.groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_set("shard")).alias("shards"))
        .where(F.col("n_lines") > 1)
    )


def shard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: lines, untitled lines, bytes, link occurrences and reloaded rows."""
    facts = extract.line_facts(_dump(spark, data_dir))
    return facts.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("titled")).alias("n_untitled"),
        F.sum("n_bytes").cast("bigint").alias("n_bytes"),
        F.coalesce(F.sum(F.when(F.col("titled"), F.size("raw_targets"))), F.lit(0)).cast("bigint").alias(
            "n_link_occurrences"
        ),
        F.sum(F.col("n_copies") - 1).cast("bigint").alias("n_reloaded_rows"),
    )


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets that match no page, by link occurrences and distinct linking pages."""
    tg = dump_graph(spark, data_dir)
    titles = tg.vertices.select(F.col("title").alias("dst"))
    return g.links_per_target(tg.link_pairs).join(titles, "dst", "left_anti").select(
        F.col("dst").alias("target"), "occurrences", "linking_pages"
    )


def repairable_dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead link targets that differ from a page only in blanks, underscores or the first letter's case."""
    tg = dump_graph(spark, data_dir)
    titles = tg.vertices.select("title", plain_title(F.col("title")).alias("plain")).where(F.col("plain") != "")
    counts = titles.groupBy("plain").agg(F.count(F.lit(1)).alias("candidates"))
    dead = g.links_per_target(tg.link_pairs).join(titles.select(F.col("title").alias("dst")), "dst", "left_anti")
    return (
        dead.select(F.col("dst").alias("target"), "occurrences", plain_title(F.col("dst")).alias("plain"))
        .join(counts, "plain")
        .join(titles, "plain")
        .select("target", "title", "occurrences", "candidates")
    )


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices no other title links to, with their self-link count."""
    tg = dump_graph(spark, data_dir)
    linked = tg.link_pairs.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("title")).distinct()
    selfs = tg.link_pairs.where(F.col("src") == F.col("dst")).select(
        F.col("dst").alias("title"), F.col("occurrences").alias("self_links")
    )
    return (
        tg.vertices.join(linked, "title", "left_anti")
        .join(selfs, "title", "left")
        .select("title", F.coalesce("self_links", F.lit(0)).cast("bigint").alias("self_links"))
    )


def self_linking_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices with edges to themselves: self-link count and full out-degree."""
    tg = dump_graph(spark, data_dir)
    return tg.edges.groupBy(F.col("src").alias("title")).agg(
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("occurrences")).otherwise(0)).cast("bigint").alias(
            "self_links"
        ),
        F.sum("occurrences").cast("bigint").alias("out_degree"),
    ).where(F.col("self_links") > 0)


def unlinkable_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices starting with ASCII a-z, which no link can reach, and whether a capitalized twin exists."""
    vertices = extract.extract_titles(_dump(spark, data_dir)).select("title").distinct()
    lower = vertices.where(F.substring("title", 1, 1).between("a", "z")).withColumn(
        "twin", capitalize_leading_ascii(F.col("title"))
    )
    twins = vertices.select(F.col("title").alias("twin"), F.lit(True).alias("twin_exists"))
    return lower.join(twins, "twin", "left").select(
        "title", F.coalesce("twin_exists", F.lit(False)).alias("twin_exists")
    )


def link_markup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link occurrences by closing markup and whether the target is a page."""
    links, titles = extract.link_matches(_dump(spark, data_dir))
    vertices = titles.select(F.col("title").alias("dst"), F.lit(True).alias("hit"))
    counted = links.groupBy("dst", "ending").agg(F.count(F.lit(1)).alias("n"))  # a hub joins as three rows at most
    resolved = counted.join(vertices, "dst", "left").withColumn("resolved", F.coalesce("hit", F.lit(False)))
    return resolved.groupBy("ending", "resolved").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_targets")
    )


def title_entity_decoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escaped titles whose decoded form differs, with the number of lines carrying each."""
    facts = extract.line_facts(_dump(spark, data_dir)).where(F.col("titled"))
    changed = facts.where(F.col("raw_title") != F.col("title"))
    return changed.groupBy("raw_title", "title").agg(F.count(F.lit(1)).alias("n_lines"))


__all__ = [name for name in dir() if not name.startswith("_")]
