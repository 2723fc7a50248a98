"""Rank state as text: ``title TAB rank`` followed by ``|target`` per out-link.

A dangling page has only its rank. Ranks are written in Java's double text form, which
reads back as exactly the same double. Titles may not hold a tab and targets may hold
neither a tab nor a pipe, since either would shift the fields; writing such a row fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.functions import with_java_double_text


def parse_state_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add title, rank and links parsed from a state line (other columns kept).

    title is the text before the first tab; the rest split on ``|`` gives the rank (first
    piece) and the targets in file order, repeats kept.
    """
    line = F.col(line_col)
    rest = F.when(F.instr(line, "\t") > 0, line.substr(F.instr(line, "\t") + 1, F.length(line))).otherwise(F.lit(""))
    pieces = F.split(rest, r"\|", -1)
    others = [c for c in lines.columns if c != line_col]
    return lines.select(
        *others,
        F.substring_index(line, "\t", 1).alias("title"),
        F.element_at(pieces, 1).cast("double").alias("rank"),
        F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))).alias("links"),
    )


def _check_state_fields(state: DataFrame) -> DataFrame:
    bad_title = F.instr(F.col("title"), "\t") > 0
    bad_link = F.exists(F.col("links"), lambda x: (F.instr(x, "\t") > 0) | (F.instr(x, "|") > 0))
    return state.withColumn(
        "_ok",
        F.when(bad_title, F.raise_error(F.concat(F.lit("tab in title: "), F.col("title"))))
        .when(bad_link, F.raise_error(F.concat(F.lit("tab or pipe in a link of: "), F.col("title"))))
        .otherwise(F.lit(True)),
    )


def format_state_lines(state: DataFrame) -> DataFrame:
    """Add ``line`` to rows with title, rank, links; reject tabs and pipes that would break it."""
    checked = with_java_double_text(_check_state_fields(state), "rank", "_rank_text")
    link_text = F.array_join(F.transform(F.col("links"), lambda x: F.concat(F.lit("|"), x)), "")
    line = F.concat(F.col("title"), F.lit("\t"), F.col("_rank_text"), link_text)
    keep = [c for c in state.columns if c not in ("title", "rank", "links")]
    return checked.where(F.col("_ok")).select(*keep, "title", "rank", "links", line.alias("line"))


def write_state(state: DataFrame, path: str, partition_cols: list[str] | None = None, mode: str = "error") -> None:
    """Write state rows as text; with ``partition_cols`` one folder per value combination."""
    lines = format_state_lines(state)
    cols = list(partition_cols or [])
    writer = lines.select(*cols, "line").write.mode(mode)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.text(path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """Read a state folder written by ``write_state`` into title, rank, links."""
    return parse_state_lines(spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line"))
