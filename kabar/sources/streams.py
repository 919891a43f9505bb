"""Streaming sources and exactly-once sinks.

A stored table read as a stream is a file source over its folder; new files
become new micro-batches.  File sinks keep a metadata log next to the data, so
a restarted query neither loses nor repeats output, and batch readers of the
sink folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from kabar.session import table_path


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file (any Hadoop-supported file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (any Hadoop-supported file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of ``path`` with a declared schema.

    A single-file table is streamed from its folder, filtered to that file name.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)


def table_stream(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored table ``name`` below ``base`` read as a stream, with its stored schema."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    return read_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)


def read_post_stream(spark: SparkSession, fmt: str = "json", path: str | None = None, **options) -> DataFrame:
    """Raw post messages from any Spark streaming source, as ``payload`` text.

    JSON-lines files are read as whole lines (the payload is parsed later with
    the declared message schema); other sources pass through their ``value``.
    """
    if fmt == "json":
        reader = spark.readStream.format("text").options(**options)
        return (reader.load(path) if path else reader.load()).withColumnRenamed("value", "payload")
    reader = spark.readStream.format(fmt).options(**options)
    df = reader.load(path) if path else reader.load()
    return df.selectExpr("CAST(value AS STRING) AS payload", *[c for c in df.columns if c != "value"])


def read_line_stream(spark: SparkSession, path: str, fmt: str = "text", **options) -> DataFrame:
    """One clean text per line: ``value string``."""
    return spark.readStream.format(fmt).options(**options).load(path)


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or 'available' processes what is there and stops; otherwise a processing-time interval."""
    if trigger in (None, "available"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
              partition_by: list[str] | None = None, trigger: str | None = None,
              name: str | None = None) -> StreamingQuery:
    """Start an exactly-once file sink query with its own checkpoint."""
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish (raises if it failed)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
