"""Connected components of a large graph of pairs, by alternating star contraction.

Each round hangs every vertex's larger neighbours, then its smaller ones, under its smallest
neighbour, until all components are stars. Rounds grow with the logarithm of a component's
size. Every round is written to shared storage; nothing but a row count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.session import Workspace


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links neighbours on one side of each vertex ``a`` to the smallest vertex around it."""
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = around.join(least, "a")
    if larger:
        pairs = linked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        own = least.select("a", F.col("m").alias("b"))
        pairs = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own)
    return pairs.filter("a != b").distinct()


def connected_components(edges: DataFrame, work: Workspace, name: str = "components") -> DataFrame:
    """Returns (id, component) for every vertex of ``edges`` (a, b); component is its smallest id.

    Pairs in any order, repeated pairs and loops are fine; pairs with a null are left out.
    A vertex that has no link to another one gets no row.
    """
    edges = edges.select("a", "b").dropna().filter("a != b").distinct()
    size = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, step = None, 0
    current = work.materialize(edges, f"{name}_0")
    while True:
        after = current.agg(size.alias("s")).first()["s"]
        if after == before:
            break
        before, step = after, step + 1
        current = work.materialize(_star(_star(current, larger=True), larger=False), f"{name}_{step}")
        work.forget(f"{name}_{step - 1}")
    roots = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
