"""Puts records into weighted shards by rendezvous hashing.

Every shard bids for a record with a score that depends on the record's key and the shard
alone; the highest bid wins. A further shard takes records only into itself, and a removed
one gives up only its own. Shards receive records in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surfrank.session import Workspace

PARTS = 1024


def _bid(key: Column, shard: int, weight: float) -> Column:
    """struct(score, shard): weight / -ln(u), with u drawn from (0, 1) by the hash of key and shard."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + 0.5) / float(1 << 52)
    return F.struct((F.lit(float(weight)) / -F.log(u)).alias("score"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of each key. All null keys share one shard."""
    bids = [_bid(key, shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    if not bids:
        raise ValueError("at least one shard needs a positive weight")
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def with_shard(records: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """Adds ``shard``. The key's text form is hashed, so its integer type doesn't matter."""
    return records.withColumn("shard", rendezvous_shard(F.col(key).cast("string"), weights))


def with_slots(sharded: DataFrame) -> DataFrame:
    """Adds ``slot``, which numbers the records of each shard without gaps from 0.

    Shards are numbered in 1,024 parts each, drawn at random, so that neither a large shard
    nor a key with many records meets in one task. Slots may differ between runs.
    """
    work = Workspace(sharded.sparkSession, "sharding")
    # Written once, as the draw below must not change between counting and numbering.
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(PARTS))
    rows = work.materialize(sharded.withColumn("_part", part), "parts")
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "_part").count()
    starts = counts.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(F.lit(0))) - 1
    numbered = rows.withColumn("_place", place)
    # At most 1,024 rows for each shard.
    return numbered.join(F.broadcast(starts), ["shard", "_part"]).withColumn("slot", F.col("_start") + F.col("_place")).select(*sharded.columns, "slot")
