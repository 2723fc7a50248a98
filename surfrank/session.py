"""Session helpers: the shared scratch folder and materialization.

Iterative jobs cut their lineage by writing tables into a fresh folder below the
cluster's checkpoint directory (``spark.checkpoint.dir`` or the directory set on the
SparkContext). Nothing is written to a machine-local temporary folder, so a lost
executor never loses a step: its inputs are files on shared storage.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the directory set on the SparkContext, else ``spark.checkpoint.dir``. A session in
    local mode with neither gets a fresh scratch folder (there every task runs on this
    machine); on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="surfrank-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint directory: set spark.checkpoint.dir to a folder on shared storage "
        "(for example an HDFS or object-store path) before running iterative jobs."
    )


def bucket_count(spark: SparkSession, buckets: int | None = None) -> int:
    """Number of hash buckets used for co-partitioned tables: explicit, else shuffle partitions."""
    if buckets:
        return int(buckets)
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows held by the driver as a table that is part of the plan, so reading it starts no Python worker."""
    if not rows:
        return spark.createDataFrame([], schema)
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(pa.table(dict(zip(fields.names, map(list, zip(*rows)), strict=True))), fields)


class Workspace:
    """A folder of intermediate tables owned by one job run.

    Tables are written as Parquet below ``<checkpoint root>/surfrank-<id>``. Bucketed tables
    are registered in the session catalog under unique names so that later joins on the
    bucket keys need no exchange. ``close`` drops the catalog entries and deletes only the
    folders this workspace wrote.
    """

    def __init__(self, spark: SparkSession, name: str = "job"):
        self.spark = spark
        self.id = f"{name}_{uuid.uuid4().hex[:12]}"
        self.root = checkpoint_root(spark).rstrip("/") + f"/surfrank-{self.id}"
        self._tables: list[str] = []
        self._paths: list[str] = []

    def _path(self, name: str) -> str:
        path = f"{self.root}/{name}"
        self._paths.append(path)
        return path

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return a frame that reads the written files."""
        path = self._path(name)
        df.write.mode("error").parquet(path)
        return self.spark.read.parquet(path)

    def materialize_bucketed(
        self, df: DataFrame, name: str, keys: list[str], buckets: int, shuffle: bool = True
    ) -> DataFrame:
        """Write ``df`` hash-bucketed on ``keys`` so joins on those keys reuse the layout.

        Pass ``shuffle=False`` when ``df`` is already hash-partitioned on ``keys`` into
        ``buckets`` partitions (for example the output of a join with a bucketed table);
        each task then writes exactly one bucket and no exchange is added.
        """
        table = f"surfrank_{self.id}_{name}"
        path = self._path(name)
        laid_out = df.repartition(buckets, *keys) if shuffle else df
        (
            laid_out.write.mode("error")
            .bucketBy(buckets, *keys)
            .option("path", path)
            .saveAsTable(table)
        )
        self._tables.append(table)
        return self.spark.table(table)

    def forget(self, name: str) -> None:
        """Drop one table of this workspace and delete its files."""
        table = f"surfrank_{self.id}_{name}"
        if table in self._tables:
            self.spark.sql(f"DROP TABLE IF EXISTS `{table}`")
            self._tables.remove(table)
        path = f"{self.root}/{name}"
        if path in self._paths:
            _delete_path(self.spark, path)
            self._paths.remove(path)

    def close(self, delete_files: bool = True) -> None:
        for table in self._tables:
            self.spark.sql(f"DROP TABLE IF EXISTS `{table}`")
        self._tables = []
        if delete_files:
            for path in self._paths:
                _delete_path(self.spark, path)
            self._paths = []


def _delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder written by this process, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
