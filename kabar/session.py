"""Session helpers: a local session for development and shared scratch space.

Intermediate tables that must survive executor loss (or that cut a long
lineage) are written below the folder the cluster names in
``spark.checkpoint.dir``.  The folder is read from the session; only when it is
unset and Spark runs in local mode does :func:`scratch_root` pick a private
folder, so a cluster job never falls back to machine-local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "kabar", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A local-mode session configured like the cluster jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir).  In local
    mode with neither set, a private folder is created and registered, as tests
    do; on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="kabar-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below :func:`scratch_root` for one intermediate result."""
    return f"{scratch_root(spark)}/kabar/{name}-{uuid.uuid4().hex[:12]}"


class Rewritten:
    """A table that every step of an iteration writes anew; the step before is removed once the next is complete.

    Only folders that this object has made itself are ever removed.
    """

    def __init__(self, name: str):
        self.name = name
        self._path: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        spark, before = df.sparkSession, self._path
        path = scratch_path(spark, self.name)
        df.write.mode("errorifexists").parquet(path)
        self._path = path
        if before:
            folder = spark._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.parquet(path)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet in shared scratch space and read it back.

    This cuts the lineage (a lost executor re-reads the file instead of
    recomputing the plan) and freezes values that are only stable per plan
    execution, such as ``monotonically_increasing_id``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``{base}/{name}.parquet``."""
    return os.path.join(base, f"{name}.parquet")
