"""Final ranking as text: ``title TAB rank`` lines in position order, no header or quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.functions import with_java_double_text


def format_ranking_lines(ranking: DataFrame) -> DataFrame:
    """Add ``line``; a tab inside a title fails the job instead of shifting the field."""
    texts = with_java_double_text(ranking, "rank", "_rank_text")
    line = F.when(
        F.instr(F.col("title"), "\t") > 0, F.raise_error(F.concat(F.lit("tab in title: "), F.col("title")))
    ).otherwise(F.concat(F.col("title"), F.lit("\t"), F.col("_rank_text")))
    return texts.withColumn("line", line).drop("_rank_text")


def write_ranking(
    ranking: DataFrame,
    path: str,
    single_file: bool = True,
    mode: str = "error",
    group_cols: list[str] | None = None,
) -> None:
    """Write lines ordered by ``position``.

    ``single_file`` writes one file (per group when ``group_cols`` is given): every row of
    a group goes to one task, as an ordered ranking file requires. Without it, rows are
    range-partitioned by position and written as ordered part files whose names sort in
    position order, which scales to rankings of any size.
    """
    cols = list(group_cols or [])
    lines = format_ranking_lines(ranking)
    if single_file:
        parts = lines.repartition(1) if not cols else lines.repartition(*[F.col(c) for c in cols])
    else:
        parts = lines.repartitionByRange(*[F.col(c) for c in cols], F.col("position"))
    ordered = parts.sortWithinPartitions(*cols, "position").select(*cols, "line")
    writer = ordered.write.mode(mode)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.text(path)
