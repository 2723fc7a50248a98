"""Small-memory summaries: distinct counts, quantiles, count-min and heavy hitters.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with 1% relative error.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna style summaries merged per task).
* ``count_min_sketch`` builds a count-min sketch as a table of ``depth * width`` cells with
  one map-side-combined aggregation; its size is fixed, so it is safe to broadcast when
  estimating a count for every key. Estimates never fall below the true count.
* ``heavy_hitters`` keeps a Misra-Gries summary of at most ``k`` counters per partition
  (vectorized over Arrow batches) and adds the summaries up by key. Each partition
  undercounts a key by at most its rows / (k + 1), so the sum is at most M / (k + 1) low.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CMS_DEPTH = 8
CMS_WIDTH = 16_384


def _cells(key: str, depth: int, width: int) -> F.Column:
    return F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("row"),
                    F.pmod(F.xxhash64(F.lit(7919 * (i + 1)), F.col(key)), F.lit(width)).alias("cell"),
                )
                for i in range(depth)
            ]
        )
    )


def count_min_sketch(df: DataFrame, key: str, weight: str, depth: int = CMS_DEPTH, width: int = CMS_WIDTH) -> DataFrame:
    """Sketch cells (row, cell, total) of ``weight`` summed per hashed ``key``."""
    return (
        df.select(_cells(key, depth, width).alias("c"), F.col(weight).alias("w"))
        .groupBy(F.col("c.row").alias("row"), F.col("c.cell").alias("cell"))
        .agg(F.sum("w").alias("total"))
    )


def estimate_counts(keys: DataFrame, key: str, sketch: DataFrame, depth: int = CMS_DEPTH,
                    width: int = CMS_WIDTH) -> DataFrame:
    """(key, estimate): the smallest cell over the sketch rows, 0 for keys never counted."""
    probes = keys.select(F.col(key), _cells(key, depth, width).alias("c")).select(
        key, F.col("c.row").alias("row"), F.col("c.cell").alias("cell")
    )
    # the sketch has at most depth * width rows by construction
    hits = probes.join(F.broadcast(sketch), ["row", "cell"], "left")
    return hits.groupBy(key).agg(F.min(F.coalesce("total", F.lit(0))).cast("bigint").alias("estimate"))


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            vc = batch["item"].value_counts()
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        yield pd.DataFrame({"item": counts.index.astype(str), "count": counts.values.astype("int64")})

    return summarize


def heavy_hitters(df: DataFrame, item: str, k: int = 2_000) -> DataFrame:
    """(item, count) lower bounds: true count minus at most total rows / (k + 1)."""
    partial = df.select(F.col(item).alias("item")).mapInPandas(_misra_gries(k), "item string, count long")
    return partial.groupBy("item").agg(F.sum("count").alias("count"))
