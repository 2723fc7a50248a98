"""Loads dump text files as lines with their file and byte offset.

Spark cuts large files into splits and reads them side by side, so no task knows how many bytes
come before its split. Each task therefore counts from the start of its split, the lines are
written once with that count, and the sizes of the earlier splits are added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surfrank.session import Workspace

BYTE_ORDER_MARK = "\ufeff"
COUNTED = "file string, split long, file_bytes long, start long, next long, line binary"


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Splits the text between line feeds at carriage returns and counts bytes from the split's start."""
    place, at = None, 0
    for batch in batches:
        rows = {name: [] for name in ("row", "start", "next", "line")}
        files, splits = batch["file"].to_pylist(), batch["split"].to_pylist()
        for row, here in enumerate(zip(files, splits, strict=True)):
            if here != place:
                place, at = here, 0
            data = batch["line"][row].as_py()
            end = at + len(data) + 1
            if data.endswith(b"\r"):  # it ends the line together with the line feed
                data = data[:-1]
            for line in data.split(b"\r"):
                rows["row"].append(row)
                rows["start"].append(at)
                rows["line"].append(line)
                at += len(line) + 1
                rows["next"].append(at)
            rows["next"][-1] = at = end
        kept = batch.select(["file", "split", "file_bytes"]).take(pa.array(rows["row"], pa.int64()))
        counted = [pa.array(rows["start"], pa.int64()), pa.array(rows["next"], pa.int64()), pa.array(rows["line"], pa.binary())]
        yield pa.RecordBatch.from_arrays([*kept.columns, *counted], ["file", "split", "file_bytes", "start", "next", "line"])


def _plain(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def folder_value(file: Column, name: str) -> Column:
    """The value of the folder ``name=<value>`` in a file's path, or null. It is escaped twice there."""
    value = F.regexp_extract(file, f"/{name}=([^/]+)/", 1)
    return F.when(value != "", _plain(_plain(value)))


def _shard(file: Column) -> Column:
    return F.coalesce(folder_value(file, "shard"), _plain(F.regexp_extract(file, r"([^/]+)$", 1)))


def read_placed_lines(spark: SparkSession, path: str, work: Workspace | None = None) -> DataFrame:
    """Returns (file, byte_offset, line) for every line of the UTF-8 text files at ``path``.

    ``file`` is the file's full path, escaped as in an address. ``byte_offset`` is the number of bytes
    in the file before the line. A line ends at a line feed, a carriage return, or both together, and
    holds everything else unchanged; blank lines are kept. A file without any line feed is read by one task.
    """
    work = work or Workspace(spark, "dump_text")
    # With the line feed as the only separator, every byte between two of them arrives.
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    where = F.col("_metadata")
    rows = text.select(
        where["file_path"].alias("file"),
        where["file_block_start"].alias("split"),
        where["file_size"].alias("file_bytes"),
        F.col("value").cast("binary").alias("line"),
    )
    lines = work.materialize(rows.mapInArrow(_count_bytes, COUNTED), "counted_lines")

    splits = lines.groupBy("file", "split").agg(F.max("next").alias("bytes"), F.max("file_bytes").alias("file_bytes"))
    in_file = Window.partitionBy("file")
    before = F.sum("bytes").over(in_file.orderBy("split").rowsBetween(Window.unboundedPreceding, 0)) - F.col("bytes")
    # Spark drops a byte order mark, three bytes that are then missing from the sum.
    marked = F.sum("bytes").over(in_file) < F.col("file_bytes")
    splits = splits.select("file", "split", before.alias("before"), marked.alias("marked"))
    # One row for each split, usually 128 MB of text.
    found = lines.join(F.broadcast(splits), ["file", "split"])
    offset, line = F.col("before") + F.col("start"), F.col("line").cast("string")
    is_first = F.col("marked") & (offset == 0)
    return found.select(
        "file",
        F.when(F.col("marked") & ~is_first, offset + 3).otherwise(offset).alias("byte_offset"),
        F.when(is_first, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line).alias("line"),
    )


def read_dump_text(spark: SparkSession, path: str, work: Workspace | None = None) -> DataFrame:
    """Returns (shard, byte_offset, line) for every line of the dump files at ``path``, see ``read_placed_lines``.

    ``shard`` is the file's name; if files lie in folders named ``shard=<name>``, it is that name.
    """
    return read_placed_lines(spark, path, work).select(_shard(F.col("file")).alias("shard"), "byte_offset", "line")
