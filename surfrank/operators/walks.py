"""Monte Carlo ranking: damped random-surfer walks over the id graph.

Every page starts ``walkers`` surfers. At each step a surfer stops with probability 1 - d;
otherwise it follows one of its page's links (repeats weigh more), or jumps to any page when its
page is dangling. A page's estimated rank is its share of all visits, which converges to the
ranking's fixed point with N = V as the number of walkers grows.

Surfers are counted, not listed: a step holds one row for each page, whose surfers are split over its
links in proportion. What does not divide evenly is drawn at random, so each link gets its share on
average, and a hub with most of the surfers costs no more than any other page. Draws are hashes of page
and step, so a repeated task repeats them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surfrank.operators.order import assign_positions
from surfrank.operators.rankgraph import RankGraph
from surfrank.session import Workspace, bucket_count

VISITS = "v long, n long, step int"


def _draw(below: F.Column, *key) -> F.Column:
    """A random whole number from 0 up to, but not, ``below``; fixed by ``key``."""
    return F.pmod(F.xxhash64(*[k if isinstance(k, F.Column) else F.lit(k) for k in key]), below)


def _split(n: str, first: str, size: str, total: str) -> F.Column:
    """How many of ``n`` go to the part from ``first`` on, ``size`` of ``total`` long; all parts together get ``n``."""
    return F.expr(f"({n} * ({first} + {size}) + draw) div {total} - ({n} * {first} + draw) div {total}")


def random_walk_ranks(ws: Workspace, graph: RankGraph, walkers: int = 16, damping: float = 0.85, seed: int = 17) -> tuple[DataFrame, int]:
    """(v, visits, rank) estimated from walks, and the number of steps taken.

    The loop ends when no surfer is left; each step stops one in ``1 / (1 - damping)`` of them.
    """
    spark = graph.vertices.sparkSession
    buckets = bucket_count(spark)
    # Links of a page, side by side: ``first`` of its link occurrences come before this target's.
    earlier = Window.partitionBy("src").orderBy("dst").rowsBetween(Window.unboundedPreceding, 0)
    links = graph.edges.select("src", "dst", "occ", (F.sum("occ").over(earlier) - F.col("occ")).alias("first"))
    links = ws.materialize_bucketed(links, "walk_links", ["src"], buckets)
    places = assign_positions(ws, graph.start.select("v", "out_degree"), [F.col("v").asc()], name="walk_places")
    pages = ws.materialize_bucketed(places.select("v", "out_degree", (F.col("position") - 1).alias("place")), "walk_pages", ["v"], buckets)

    surfers = ws.materialize(graph.vertices.select("v", F.lit(walkers).cast("long").alias("n")), "visits/step=0")
    step = 0
    while not surfers.isEmpty():
        step += 1
        going = F.floor(F.col("n") * damping + _draw(F.lit(1 << 30), seed, step, F.col("v")) / (1 << 30)).cast("long")
        moving = surfers.join(pages, "v").select("v", "out_degree", going.alias("going")).where("going > 0")
        followed = moving.where("out_degree > 0").withColumn("draw", _draw(F.col("out_degree"), seed + 1, step, F.col("v")))
        followed = followed.join(links, F.col("v") == F.col("src")).select(F.col("dst").alias("v"), _split("going", "first", "occ", "out_degree").alias("n"))
        # Surfers of dangling pages are spread over all pages.
        stranded = F.coalesce(moving.where("out_degree = 0").agg(F.sum("going")).scalar(), F.lit(0))
        jumped = pages.select("v", "place", stranded.alias("going"), _draw(F.lit(graph.n_vertices), seed + 2, step).alias("draw"))
        jumped = jumped.select("v", _split("going", "place", "1", str(graph.n_vertices)).alias("n"))
        arrived = followed.unionByName(jumped).where("n > 0").groupBy("v").agg(F.sum("n").alias("n"))
        surfers = ws.materialize(arrived, f"visits/step={step}")
    visits = spark.read.schema(VISITS).parquet(f"{ws.root}/visits").groupBy("v").agg(F.sum("n").alias("visits"))
    total = visits.agg(F.sum("visits")).first()[0] or 1
    ranks = graph.vertices.select("v").join(visits, "v", "left").select("v", F.coalesce("visits", F.lit(0)).alias("visits"))
    return ranks.withColumn("rank", F.col("visits") / F.lit(float(total))), step
