"""Shared pieces of the streaming jobs: sources, batch folders and draining a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def schema_of(*fields: tuple[str, str | DataType]) -> StructType:
    """A schema from (name, type) pairs; types are DataTypes or simple names like 'bigint'."""
    return StructType([StructField(n, _TYPES[t] if isinstance(t, str) else t, True) for n, t in fields])

from surfrank.session import path_exists


def table_stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stream source for a table: its folder, or a glob matching it when it is one file."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return path[:-1] + "[t]"


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Landed Parquet files as a stream, oldest first: all that wait in one batch, or ``files_per_batch``."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def batch_writer(out: str):
    """A foreachBatch target writing each batch to ``out/batch=<id>``; a replay overwrites it."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """All batch folders written by ``batch_writer`` as one table (without the batch column)."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
