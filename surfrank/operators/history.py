"""Every version of every page, with the time in which it was valid.

A revision ends the version before it. The next revision of a title is looked up within its day
first and then in the title's next day with a revision, so a page that a bot edits all the time
is spread over as many tasks as it has days. Only keys take part in this; page text moves once,
to the row of its version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surfrank.operators.extract import extract_titles


def revision_spans(feed: DataFrame) -> DataFrame:
    """page_title, rev_id, action, valid_from, valid_to of every dated revision, in order of time and then rev_id."""
    keys = feed.where("event_ts is not null").select("page_title", "rev_id", "action", "event_ts").distinct()
    keys = keys.withColumn("day", F.to_date("event_ts"))
    days = keys.groupBy("page_title", "day").agg(F.min("event_ts").alias("first_ts"))
    days = days.select("page_title", "day", F.lead("first_ts").over(Window.partitionBy("page_title").orderBy("day")).alias("next_day_ts"))
    in_day = Window.partitionBy("page_title", "day").orderBy("event_ts", "rev_id")
    following = keys.withColumn("next_ts", F.lead("event_ts").over(in_day)).join(days, ["page_title", "day"])
    return following.select(
        "page_title", "rev_id", "action", F.col("event_ts").alias("valid_from"), F.coalesce("next_ts", "next_day_ts").alias("valid_to"))


def page_versions(dump: DataFrame, feed: DataFrame) -> DataFrame:
    """title, rev_id, line, valid_from, valid_to of every version; null ends are open.

    Titled dump lines are versions from the beginning on, without a rev_id. A delete begins no
    version. Revisions without a time are left out; repeated and late rows change nothing.
    """
    spans = revision_spans(feed).where("action <> 'delete'").select("rev_id", F.col("page_title").alias("title"), "valid_from", "valid_to")
    edited = feed.select("rev_id", "line").dropDuplicates(["rev_id"]).join(spans, "rev_id")
    first = feed.groupBy(F.col("page_title").alias("title")).agg(F.min("event_ts").alias("valid_to"))
    places = extract_titles(dump).join(first, "title", "left")
    lines = dump.select("shard", "byte_offset", "line").dropDuplicates(["shard", "byte_offset"]).join(places, ["shard", "byte_offset"])
    original = lines.withColumns({"rev_id": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast("timestamp")})
    columns = ["title", "rev_id", "line", "valid_from", "valid_to"]
    return original.select(*columns).unionByName(edited.select(*columns))


def pages_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that were valid at ``moment``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
