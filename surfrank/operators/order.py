"""Ordering: dense 1-based positions over a total order, without a single-task window.

A global ``row_number()`` puts every row into one task. Here rows are range-partitioned
on the sort key (sampled bounds, like ``orderBy``), sorted within each partition and
numbered there; a table of per-partition counts (one row per partition and group, so its
size is bounded by the partition count plus the group count) supplies each partition's
offset. The numbered rows are written once to the job's workspace, because the row ids
depend on the partition layout and must not be recomputed differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surfrank.functions import utf16_key
from surfrank.session import Workspace, bucket_count

_LOCAL_BITS = 33


def assign_positions(
    ws: Workspace,
    df: DataFrame,
    order: list[Column],
    group_cols: list[str] | None = None,
    name: str = "positions",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1-based, per group when ``group_cols`` is given) in ``order``.

    ``order`` must be a total order on the rows (ties broken by a unique key), so the
    positions are deterministic.
    """
    group_cols = list(group_cols or [])
    n = bucket_count(df.sparkSession, partitions)
    keys = [F.col(c) for c in group_cols] + list(order)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    numbered = ws.materialize(numbered, name)
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = numbered.groupBy(part.alias("_part"), *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min(local).alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *group_cols, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    out = numbered.withColumn("_part", part).withColumn("_local", local).join(offsets, ["_part", *group_cols])
    return out.withColumn(
        "position", (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("bigint")
    ).drop("_part", "_local", "_first", "_offset", "_row_id")


def rank_order(rank: str = "rank", title: str = "title") -> list[Column]:
    """Rank descending, then title ascending by UTF-16 code units."""
    return [F.col(rank).desc(), utf16_key(F.col(title)).asc()]


def top_rows(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k (a per-partition top-k, then merged)."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn("position", F.row_number().over(w).cast("bigint"))
