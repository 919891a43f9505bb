"""The live monitor: all-time word and class counts of a post stream.

Counting is a streaming aggregation with checkpointed state (RocksDB can be
chosen for large vocabularies); queries run in update mode, so each
micro-batch hands only the keys that changed to ``foreachBatch``.  Because
all-time counts only grow:

* the current count of a key is the maximum over the per-batch updates, and
* the new top-k is the top-k of (previous top-k plus the changed keys),

which keeps every batch's work proportional to what changed, not to the whole
state.  Outputs are folders of partitions that a batch replaces as a whole, so a
batch replayed after a failure overwrites its own output and never doubles it,
and each batch reads a fixed number of earlier files:

* the top-k table has two partitions, written in turn; the newer one counts,
* changed counts and the history go to one of ``UPDATE_PARTS`` partitions in
  turn, and once in each turn all of them are merged into one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kabar.operators.counts import SENTIMENT_CLASSES, explode_words, top_words
from kabar.sources.streams import path_exists, with_trigger

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


#: Batches whose rows are kept in partitions of their own before they are merged.
UPDATE_PARTS = 64


def _replace_part(df: DataFrame, path: str, column: str, part: int) -> None:
    """Write ``df`` as partition ``column=part`` of ``path``, in place of what that partition held."""
    (df.withColumn(column, F.lit(part).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def _read_part(spark: SparkSession, path: str, column: str, part: int, schema: str) -> DataFrame:
    """One partition of ``path``; empty if it was never written."""
    folder = f"{path}/{column}={part}"
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


def _place(batch_id: int) -> int:
    """The partition of a batch. The first batch of a turn also takes over all rows before it, and a later turn doesn't replace them at once."""
    turn, part = divmod(batch_id, UPDATE_PARTS)
    return part if part or not turn else -1 - turn % 2


def start_running_counts(keys: DataFrame, key_cols: Sequence[str], out_dir: str, checkpoint: str,
                         trigger: str | None = None, count_col: str = "n") -> StreamingQuery:
    """All-time row count per key of a stream; :func:`current_counts` reads them from ``out_dir``."""
    spark = keys.sparkSession
    counts = keys.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(count_col))

    def sink(batch: DataFrame, batch_id: int) -> None:
        part = _place(batch_id)
        if part >= 0:
            return _replace_part(batch, out_dir, "part", part)
        # The merged counts of the turn before stay until this batch has written its own.
        known = spark.read.schema(batch.schema).parquet(out_dir).select(*batch.columns).unionByName(batch)
        merged = known.groupBy(*key_cols).agg(F.max(count_col).alias(count_col))
        return _replace_part(merged, out_dir, "part", part)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return with_trigger(writer, trigger).start()


def current_counts(spark: SparkSession, out_dir: str, key_cols: Sequence[str], count_col: str = "n") -> DataFrame:
    """Latest all-time count per key: the largest count ever published for it."""
    updates = spark.read.parquet(out_dir)
    return updates.groupBy(*key_cols).agg(F.max(count_col).alias(count_col))


def running_word_counts(stream: DataFrame, out_dir: str, checkpoint: str, col: str = "clean_text",
                        trigger: str | None = None) -> StreamingQuery:
    """Word counts since the start of the stream (words split on single spaces)."""
    return start_running_counts(explode_words(stream, col), ["word"], out_dir, checkpoint, trigger, "word_count")


def running_sentiment_counts(stream: DataFrame, out_dir: str, checkpoint: str, col: str = "sentiment",
                             trigger: str | None = None) -> StreamingQuery:
    """Posts per class since the start of the stream (null classes ignored)."""
    keys = stream.select(F.col(col).alias("sentiment")).filter(F.col("sentiment").isNotNull())
    return start_running_counts(keys, ["sentiment"], out_dir, checkpoint, trigger, "posts")


def start_sentiment_timeline(posts: DataFrame, out_dir: str, checkpoint: str, every: str = "1 hour",
                             trigger: str | None = None) -> StreamingQuery:
    """Posts per class and time of writing; :func:`sentiment_timeline` reads them from ``out_dir``.

    ``posts`` has ``created_at`` and ``sentiment``. There is no watermark: a post
    counts however late it arrives, and corrects what was published for its time.
    So state holds one number for each class and ``every`` of the whole stream.
    """
    keys = posts.select(F.window("created_at", every).start.alias("start"), "sentiment")
    return start_running_counts(keys, ["start", "sentiment"], out_dir, checkpoint, trigger)


def sentiment_timeline(spark: SparkSession, out_dir: str, classes: Sequence[str] = SENTIMENT_CLASSES) -> DataFrame:
    """The published timeline: ``start``, its ``posts`` and one count per class."""
    counts = current_counts(spark, out_dir, ["start", "sentiment"])
    of_class = [F.coalesce(F.sum(F.when(F.col("sentiment") == c, F.col("n"))), F.lit(0)).alias(c) for c in classes]
    return counts.groupBy("start").agg(F.sum("n").alias("posts"), *of_class)


def start_top_words(stream: DataFrame, out_dir: str, checkpoint: str, k: int = 10, col: str = "clean_text",
                    trigger: str | None = "5 seconds") -> StreamingQuery:
    """Replace the table of all-time top-k words after every micro-batch.

    :func:`published_top_words` reads the table (``rank, word, word_count``).
    """
    spark = stream.sparkSession
    counts = explode_words(stream, col).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))

    def publish(changed: DataFrame, batch_id: int) -> None:
        before = _read_part(spark, out_dir, "part", 1 - batch_id % 2, "word string, word_count long")
        merged = before.unionByName(changed.select("word", "word_count")) \
                       .groupBy("word").agg(F.max("word_count").alias("word_count"))
        _replace_part(top_words(merged, k).withColumn("batch_id", F.lit(batch_id).cast("long")), out_dir, "part", batch_id % 2)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, trigger).start()


def published_top_words(spark: SparkSession, out_dir: str) -> DataFrame:
    """The top-k table published by the latest micro-batch."""
    published = spark.read.parquet(out_dir)
    latest = published.agg(F.max("batch_id")).first()[0]
    return published.filter(F.col("batch_id") == latest).select("rank", "word", "word_count")


def start_sentiment_history(stream: DataFrame, out_dir: str, checkpoint: str, col: str = "sentiment",
                            classes: Sequence[str] = SENTIMENT_CLASSES,
                            trigger: str | None = "5 seconds") -> StreamingQuery:
    """After every micro-batch append ``batch_id, ts`` and the all-time class totals."""
    spark = stream.sparkSession
    counts = stream.select(F.col(col).alias("sentiment")).filter(F.col("sentiment").isin(*classes)) \
                   .groupBy("sentiment").agg(F.count(F.lit(1)).alias("posts"))
    schema = "batch_id long, ts timestamp, " + ", ".join(f"{c} long" for c in classes)

    def append(changed: DataFrame, batch_id: int) -> None:
        before = _read_part(spark, out_dir, "part", _place(batch_id - 1), schema).filter(F.col("batch_id") == batch_id - 1).first()
        updates = {r.sentiment: r.posts for r in changed.collect()}
        totals = [max(before[c] if before else 0, updates.get(c, 0)) for c in classes]
        row = spark.createDataFrame([(batch_id, datetime.now(timezone.utc), *totals)], schema)
        if _place(batch_id) < 0:
            row = sentiment_history(spark, out_dir, classes).filter(F.col("batch_id") < batch_id).unionByName(row).coalesce(1)
        _replace_part(row, out_dir, "part", _place(batch_id))

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    return with_trigger(writer, trigger).start()


def sentiment_history(spark: SparkSession, out_dir: str, classes: Sequence[str] = SENTIMENT_CLASSES) -> DataFrame:
    """The appended history: ``batch_id, ts`` and one total per class."""
    # A merged row also stays in its first place until a later batch takes that.
    return spark.read.parquet(out_dir).select("batch_id", "ts", *classes).dropDuplicates(["batch_id"])
