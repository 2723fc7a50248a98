"""Approximate answers over the dump, the feed and the final ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators import sketches
from surfrank.operators.extract import extract_titles, titled_pages
from surfrank.plans.common import dump_graph
from surfrank.plans.ranking_job import rank_dump
from surfrank.sources.tables import read_dump_lines, read_page_updates

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct titles (about 1% relative error)."""
    titles = extract_titles(read_dump_lines(spark, data_dir))
    return titles.agg(F.approx_count_distinct("title", 0.01).cast("double").alias("approx_vertices"))


def approx_daily_edited_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct titles edited per UTC day of event time."""
    feed = read_page_updates(spark, data_dir).where(F.col("event_ts").isNotNull())
    day = F.timestamp_seconds(F.floor(F.unix_seconds("event_ts") / 86400) * 86400)
    return feed.groupBy(day.alias("day_start")).agg(
        F.approx_count_distinct("page_title", 0.01).cast("double").alias("approx_titles")
    )


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the final ranks, without sorting all of them."""
    ranks = rank_dump(spark, read_dump_lines(spark, data_dir)).ranks
    q = ranks.agg(F.percentile_approx("rank", F.array(*[F.lit(p) for p in QUANTILES]), 10_000).alias("q"))
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    return q.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("rank"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.rank").alias("rank")
    )


def approx_in_degree_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex, a count-min estimate of incoming edges; never below the true in-degree."""
    graph = dump_graph(spark, data_dir)
    sketch = sketches.count_min_sketch(graph.edges, "dst", "occurrences")
    est = sketches.estimate_counts(graph.vertices.select("title"), "title", sketch)
    return est.select("title", F.col("estimate").alias("approx_in_degree"))


def approx_top_link_targets(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most linked targets, dead or not, from per-partition Misra-Gries summaries."""
    pages = titled_pages(read_dump_lines(spark, data_dir))
    targets = pages.select(F.explode("targets").alias("dst"))
    hh = sketches.heavy_hitters(targets, "dst")
    return hh.orderBy(F.col("count").desc(), F.col("item")).limit(k).select(
        F.col("item").alias("target"), F.col("count").alias("approx_occurrences")
    )
