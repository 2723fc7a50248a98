"""A page table that takes upserts by title and rewrites only what they touch.

Titles are dealt to buckets. A new version writes the buckets that changed and then a list of
where every bucket's current rows lie; once that list is complete, it is the table. A writer that
stops earlier leaves files that no list names, and its work can be repeated.

    <root>/data/version=V/bucket=B/   rows written by version V
    <root>/commits/version=V/         bucket, version: the whole table after V

Deleted titles keep one row with their revision, so that an older revision landing later is known as such.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.functions import decode_entities, raw_title

COLUMNS = "title string, shard string, byte_offset long, line string, event_ts timestamp, rev_id long, action string"
BUCKETS = 64  # one task rewrites one bucket: for large dumps, choose about a bucket for each GB of text


def _bucket(title: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(title), F.lit(buckets)).cast("int")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions whose list is complete, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/commits/version=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(status.getPath().getParent().getName().removeprefix("version=")) for status in found)


def _places(spark: SparkSession, root: str) -> dict[int, int]:
    """The version that holds each bucket's current rows; one entry for each bucket."""
    versions = committed_versions(spark, root)
    return dict(spark.read.parquet(f"{root}/commits/version={versions[-1]}").collect()) if versions else {}


def _read(spark: SparkSession, root: str, places: dict[int, int]) -> DataFrame:
    if not places:
        return spark.createDataFrame([], COLUMNS)
    folders = [f"{root}/data/version={version}/bucket={bucket}" for bucket, version in sorted(places.items())]
    return spark.read.schema(COLUMNS).parquet(*folders)


def _write(rows: DataFrame, root: str, version: int, buckets: int, places: dict[int, int]) -> None:
    spark = rows.sparkSession
    dealt = rows.withColumn("bucket", _bucket(F.col("title"), buckets)).repartition("bucket")
    dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/data/version={version}")
    new = spark.read.schema(f"{COLUMNS}, bucket int").parquet(f"{root}/data/version={version}").select("bucket").distinct().collect()
    places = {**places, **{row["bucket"]: version for row in new}}
    spark.createDataFrame(sorted(places.items()), "bucket int, version int").coalesce(1).write.mode("overwrite").parquet(f"{root}/commits/version={version}")


def create_page_table(dump: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Writes the titled lines of a dump (shard, byte_offset, line) as version 0; reloaded positions count once."""
    pages = dump.select(decode_entities(raw_title(F.col("line"))).alias("title"), "shard", "byte_offset", "line").where("title <> ''")
    # Copies of a position share their bucket, so finding them moves no text a second time.
    pages = pages.withColumn("bucket", _bucket(F.col("title"), buckets)).repartition("bucket")
    pages = pages.dropDuplicates(["bucket", "shard", "byte_offset"]).drop("bucket")
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("event_ts", "timestamp"), ("rev_id", "long"), ("action", "string"))]
    _write(pages.select("*", *nothing), root, 0, buckets, {})


def upsert_pages(feed: DataFrame, root: str, version: int, buckets: int = BUCKETS) -> None:
    """Applies revisions (page_title, event_ts, rev_id, action, line) as ``version``, unless it is committed already.

    The revision with the latest event time wins its title, then the larger id, whatever landed
    first. Revisions without an event time are ignored. ``buckets`` must be that of the table.
    """
    spark = feed.sparkSession
    if version in committed_versions(spark, root):
        return
    best = feed.where("event_ts is not null").groupBy(F.col("page_title").alias("title"))
    best = best.agg(F.max(F.struct("event_ts", "rev_id", "action", "line")).alias("new"))
    best = best.withColumn("bucket", _bucket(F.col("title"), buckets)).persist()
    try:
        places = _places(spark, root)
        touched = {row["bucket"] for row in best.select("bucket").distinct().collect()}
        current = _read(spark, root, {b: v for b, v in places.items() if b in touched})
        known = current.where("rev_id is not null").select("title", F.struct("event_ts", "rev_id").alias("old"))
        wins = F.col("old").isNull() | (F.struct("new.event_ts", "new.rev_id") > F.col("old"))
        won = best.join(known, "title", "left").where(wins)
        added = won.select(
            "title", F.lit("feed").alias("shard"), F.col("new.rev_id").alias("byte_offset"), "new.line", "new.event_ts", "new.rev_id", "new.action"
        )
        _write(current.join(won.select("title"), "title", "left_anti").unionByName(added), root, version, buckets, places)
    finally:
        best.unpersist()


def read_page_table(spark: SparkSession, root: str) -> DataFrame:
    """The pages now: title, shard, byte_offset, line, rev_id (null for lines of the dump) and source (dump or feed)."""
    pages = _read(spark, root, _places(spark, root)).where("action is null or action <> 'delete'")
    source = F.when(F.col("rev_id").isNull(), "dump").otherwise("feed")
    return pages.select("title", "shard", "byte_offset", "line", "rev_id", source.alias("source"))
