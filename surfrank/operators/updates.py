"""The revision feed: distinct revisions, winning revisions per title and the upsert.

Rows sharing a rev_id are copies of one revision. Among revisions with an event time, a
title's winner has the latest event time, ties broken by the larger rev_id. Winners are
found on keys only (title, time, id, action) with map-side partial maxima, so a title
edited by a bot in bursts costs one partial row per task, and page text is fetched only
for the winning revisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surfrank.functions import decode_entities, link_target_keys, raw_link_targets, raw_title
from surfrank.operators.extract import extract_titles

WEEK = 7 * 86_400
FIRST_MONDAY = 4 * 86_400  # 5 January 1970, in seconds since the epoch


def revisions(feed: DataFrame) -> DataFrame:
    """One row per rev_id, all columns (copies are identical rows, so a distinct drops them)."""
    return feed.distinct()


def winning_revisions(feed: DataFrame) -> DataFrame:
    """page_title, rev_id, action, event_ts of the winner, revisions (distinct rev_ids, null times included)."""
    keys = feed.select("rev_id", "page_title", "action", "event_ts").distinct()
    best = keys.groupBy("page_title").agg(
        F.max(F.when(F.col("event_ts").isNotNull(), F.struct("event_ts", "rev_id", "action"))).alias("w"),
        F.count(F.lit(1)).alias("revisions"),
    )
    return best.where(F.col("w").isNotNull()).select(
        "page_title",
        F.col("w.rev_id").alias("rev_id"),
        F.col("w.action").alias("action"),
        F.col("w.event_ts").alias("event_ts"),
        "revisions",
    )


def undated_revisions(feed: DataFrame) -> DataFrame:
    """Revisions without an event time; they take no part in the upsert and are set aside."""
    return revisions(feed).where(F.col("event_ts").isNull())


def surviving_lines(dump: DataFrame, edited: DataFrame) -> DataFrame:
    """Dump lines whose title is not in ``edited`` (title): shard, byte_offset, title, line, rev_id, source.

    Which positions survive is settled on narrow keys; the text then moves once, to its position.
    """
    survivors = extract_titles(dump).join(edited, "title", "left_anti")
    lines = dump.select("shard", "byte_offset", "line").join(survivors, ["shard", "byte_offset"])
    return lines.groupBy("shard", "byte_offset").agg(F.first("title").alias("title"), F.first("line").alias("line")).select(
        "shard", "byte_offset", "title", "line", F.lit(None).cast("bigint").alias("rev_id"), F.lit("dump").alias("source")
    )


def apply_updates(dump: DataFrame, feed: DataFrame) -> DataFrame:
    """Merged page lines: shard, byte_offset, title, line, rev_id, source.

    A winning delete removes every dump line of its title; a winning edit or create
    replaces them with one row holding the winner's line, also when the title was not in
    the dump. Feed rows are keyed ``("feed", rev_id)`` so every result row has a distinct
    position. Applying the same feed again gives the same rows.
    """
    winners = winning_revisions(feed)
    kept = surviving_lines(dump, winners.select(F.col("page_title").alias("title")))
    upserts = winners.where(F.col("action") != "delete").select("rev_id", F.col("page_title").alias("title"))
    texts = feed.select("rev_id", "line").join(upserts.select("rev_id"), "rev_id", "left_semi").dropDuplicates(["rev_id"])
    added = upserts.join(texts, "rev_id").select(
        F.lit("feed").alias("shard"), F.col("rev_id").alias("byte_offset"), "title", "line", "rev_id",
        F.lit("feed").alias("source"),
    )
    return kept.unionByName(added)


def arrival_week(feed: DataFrame) -> F.Column:
    """Number of the week, Monday to Sunday in UTC, in which a revision landed."""
    return F.floor((F.unix_micros("arrival_ts") / 1_000_000 - FIRST_MONDAY) / WEEK)


def weekly_changes(feed: DataFrame) -> DataFrame:
    """Titles whose winning revision changed in a week, as the feed landed: week, owner, action, title, targets.

    ``owner`` is the title edited; ``title`` and ``targets`` are read from the winner's line, and are
    null after a delete or where the line has no title.
    """
    keys = feed.where(F.col("event_ts").isNotNull()).select(arrival_week(feed).alias("week"), "page_title", "event_ts", "rev_id", "action")
    best = keys.groupBy("page_title", "week").agg(F.max(F.struct("event_ts", "rev_id", "action")).alias("best"))
    weeks = Window.partitionBy("page_title").orderBy("week")  # one row for each week
    won = best.withColumn("w", F.max("best").over(weeks.rowsBetween(Window.unboundedPreceding, 0)))
    won = won.withColumn("previous", F.lag("w").over(weeks)).where(~F.col("w").eqNullSafe(F.col("previous")))
    won = won.select("week", F.col("page_title").alias("owner"), "w.rev_id", "w.action")
    texts = feed.select("rev_id", "line").where("line is not null").join(won.select("rev_id"), "rev_id", "left_semi")
    title = decode_entities(raw_title(F.col("line")))
    parsed = texts.select("rev_id", F.when(title != "", title).alias("title"), link_target_keys(raw_link_targets(F.col("line"))).alias("targets"))
    parsed = parsed.dropDuplicates(["rev_id"])
    is_page = F.col("action") != "delete"
    return won.join(parsed, "rev_id", "left").select("week", "owner", "action", F.when(is_page, F.col("title")).alias("title"), "targets")
