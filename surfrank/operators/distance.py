"""Clicks from a start page to every other page, level by level.

The pages reached with one more click are the targets of the last level's links that no earlier
level holds. Each level is a small table of its own, so a lost executor repeats one level at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.session import Workspace, bucket_count


def click_distances(ws: Workspace, edges: DataFrame, start: DataFrame) -> DataFrame:
    """Returns (v, clicks) for every vertex that a path from ``start`` (v) reaches over ``edges`` (src, dst).

    The vertices of ``start`` have 0. Paths may have any length; repeated and self-links change nothing.
    """
    spark = edges.sparkSession
    links = ws.materialize_bucketed(edges.where("src <> dst").select("src", "dst").distinct(), "links", ["src"], bucket_count(spark))
    level = ws.materialize(start.select("v").distinct(), "reached/clicks=0")
    clicks = 0
    while not level.isEmpty():
        clicks += 1
        # the folder holds all levels so far; reading it anew keeps the plan short on long paths
        reached = spark.read.schema("v long, clicks int").parquet(f"{ws.root}/reached")
        found = links.join(level.select(F.col("v").alias("src")), "src").select(F.col("dst").alias("v")).distinct()
        level = ws.materialize(found.join(reached, "v", "left_anti"), f"reached/clicks={clicks}")
    return spark.read.schema("v long, clicks int").parquet(f"{ws.root}/reached")
