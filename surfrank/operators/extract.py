"""Extraction: key dump lines by title and list their wiki links.

A dump line is one (shard, byte_offset) position; reloaded copies of a position are
identical rows, so every operator here works on distinct positions. Per-row work is a
narrow projection of built-in regular-expression functions; positions are deduplicated
after projecting, so the shuffle carries titles and link targets, never the page text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surfrank.functions import (
    LINK_MATCH_PATTERN,
    decode_entities,
    is_blank_line,
    link_labels,
    link_target_keys,
    raw_link_targets,
    raw_title,
)


def line_facts(dump: DataFrame) -> DataFrame:
    """One row per distinct position with what the jobs read from the line.

    Columns: shard, byte_offset, n_copies, raw_title ('' when untitled), title, titled,
    blank, n_bytes (UTF-8 length plus the newline), raw_targets (array, in line order).
    Columns a caller does not use are pruned before the line is parsed.
    """
    rows = dump.select(
        "shard",
        "byte_offset",
        raw_title(F.col("line")).alias("raw_title"),
        is_blank_line(F.col("line")).alias("blank"),
        (F.octet_length("line") + 1).cast("bigint").alias("n_bytes"),
        raw_link_targets(F.col("line")).alias("raw_targets"),
    )
    facts = rows.groupBy("shard", "byte_offset").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.first("raw_title").alias("raw_title"),
        F.first("blank").alias("blank"),
        F.first("n_bytes").alias("n_bytes"),
        F.first("raw_targets").alias("raw_targets"),
    )
    return facts.select(
        "shard",
        "byte_offset",
        "n_copies",
        "raw_title",
        decode_entities(F.col("raw_title")).alias("title"),
        (F.col("raw_title") != "").alias("titled"),
        "blank",
        "n_bytes",
        "raw_targets",
    )


def titled_pages(dump: DataFrame) -> DataFrame:
    """Distinct titled lines with their link keys: shard, byte_offset, title, targets.

    ``targets`` holds every link of the line turned into a title key (entities decoded,
    leading ASCII letter capitalized), repeats kept, in line order.
    """
    rows = dump.select(
        "shard",
        "byte_offset",
        decode_entities(raw_title(F.col("line"))).alias("title"),
        link_target_keys(raw_link_targets(F.col("line"))).alias("targets"),
    ).where(F.col("title") != "")
    # copies of a position are identical rows, so a hash-based distinct drops them
    return rows.distinct()


def extract_titles(dump: DataFrame) -> DataFrame:
    """shard, byte_offset, title for every distinct line that has a title."""
    return (
        dump.select("shard", "byte_offset", decode_entities(raw_title(F.col("line"))).alias("title"))
        .where(F.col("title") != "")
        .distinct()
    )


def untitled_lines(dump: DataFrame) -> DataFrame:
    """Lines the ranking cannot key: shard, byte_offset, reason (blank or no_title), n_copies."""
    facts = line_facts(dump)
    return facts.where(~F.col("titled")).select(
        "shard",
        "byte_offset",
        F.when(F.col("blank"), F.lit("blank")).otherwise(F.lit("no_title")).alias("reason"),
        "n_copies",
    )


def link_occurrences(dump: DataFrame) -> DataFrame:
    """Every raw link of every titled line: shard, byte_offset, ordinal, src, raw_target."""
    facts = line_facts(dump).where(F.col("titled"))
    return facts.select(
        "shard",
        "byte_offset",
        decode_entities(F.col("raw_title")).alias("src"),
        F.posexplode("raw_targets").alias("pos", "raw_target"),
    ).select(
        "shard",
        "byte_offset",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        "src",
        "raw_target",
    )


def normalized_links(dump: DataFrame) -> DataFrame:
    """Link occurrences with title keys: shard, byte_offset, ordinal, src, dst."""
    pages = titled_pages(dump)
    return pages.select(
        "shard", "byte_offset", F.col("title").alias("src"), F.posexplode("targets").alias("pos", "dst")
    ).select("shard", "byte_offset", (F.col("pos") + 1).cast("int").alias("ordinal"), "src", "dst")


def link_matches(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link occurrences with how each match closed, and the titles, from one parse.

    Returns (links, titles): links has src, dst, ending (pipe, section or close); titles
    holds the distinct titles of the same lines, so callers need not parse the dump again.
    """
    from surfrank.functions import capitalize_leading_ascii

    rows = dump.select(
        "shard",
        "byte_offset",
        decode_entities(raw_title(F.col("line"))).alias("src"),
        F.regexp_extract_all(F.col("line"), F.lit(LINK_MATCH_PATTERN), F.lit(0)).alias("matches"),
    ).where(F.col("src") != "").distinct()
    m = rows.select("src", F.explode("matches").alias("m"))
    closing = F.when(F.col("m").endswith("]]"), F.lit("close")).when(
        F.col("m").endswith("|"), F.lit("pipe")
    ).otherwise(F.lit("section"))
    cut = F.when(F.col("m").endswith("]]"), F.lit(2)).otherwise(F.lit(1))
    target = F.col("m").substr(F.lit(3), F.length("m") - 2 - cut)
    links = m.select("src", capitalize_leading_ascii(decode_entities(target)).alias("dst"), closing.alias("ending"))
    return links, rows.select(F.col("src").alias("title")).distinct()


def label_meanings(dump: DataFrame) -> DataFrame:
    """label, title, occurrences, share: the pages that each text shown by links leads to.

    Only links to existing pages count. ``share`` is a page's part of all such links with the label.
    """
    rows = dump.select(
        "shard",
        "byte_offset",
        decode_entities(raw_title(F.col("line"))).alias("src"),
        F.arrays_zip(link_target_keys(raw_link_targets(F.col("line"))).alias("title"), link_labels(F.col("line")).alias("label")).alias("links"),
    ).where(F.col("src") != "").distinct()
    counts = rows.select(F.inline("links")).where("label is not null").groupBy("label", "title").agg(F.count(F.lit(1)).alias("occurrences"))
    known = counts.join(extract_titles(dump).select("title").distinct(), "title", "left_semi")
    total = F.sum("occurrences").over(Window.partitionBy("label"))
    return known.select("label", "title", "occurrences", (F.col("occurrences") / total).alias("share"))
