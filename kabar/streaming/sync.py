"""A posts table kept up to date from a feed: new posts once each, deleted posts gone for good.

The table is dealt into parts by post id. Each micro-batch writes a new version
of the parts that it touches, ``part=7/version=12``, and leaves the others alone;
the newest version of a part counts. A batch builds on the versions before its
own number only, so one that is replayed after a failure writes the same again.
Ids of deleted posts stay in their part, since a post may come after its notice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kabar.operators import feed
from kabar.operators import sentiment as st
from kabar.schemas import POSTS, POSTS_DDL
from kabar.sources.streams import path_exists, with_trigger

#: Where a row comes from: ``feed_offset`` is null for posts that the table held at first.
TABLE_DDL = f"{POSTS_DDL}, feed_offset BIGINT, deleted BOOLEAN"
VERSION = "part int, version long"


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("post_id"), F.lit(parts)).cast("int")


def _write_version(rows: DataFrame, path: str, parts: int, version: int) -> None:
    """Write all rows of some parts as their new version; a version left unfinished is replaced."""
    (rows.withColumns({"part": _part(parts), "version": F.lit(version).cast("long")}).repartition("part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "version").parquet(path))


def _versions(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """The newest version of each part, or the newest below ``before``; read from the names of folders alone."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    newest: dict[int, int] = {}
    for folder in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(root, "part=*/version=*")) or []:
        place = folder.getPath()
        part, version = (int(p.getName().split("=")[1]) for p in (place.getParent(), place))
        if before is None or version < before:
            newest[part] = max(version, newest.get(part, version))
    return newest


def _read_versions(spark: SparkSession, path: str, versions: dict[int, int]) -> DataFrame:
    folders = [f"{path}/part={part}/version={version}" for part, version in versions.items()]
    return spark.read.schema(TABLE_DDL).parquet(*folders) if folders else spark.createDataFrame([], TABLE_DDL)


def create_table(posts: DataFrame, path: str, parts: int) -> None:
    """Lay down the posts that the table holds at first, repeated rows included, unless it exists."""
    if not path_exists(posts.sparkSession, f"{path}/_SUCCESS"):
        rows = posts.select(*POSTS.fieldNames(), F.lit(None).cast("long").alias("feed_offset"), F.lit(False).alias("deleted"))
        _write_version(rows, path, parts, -1)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's posts as the last batch left them."""
    return _read_versions(spark, path, _versions(spark, path)).filter(~F.col("deleted")).select(*POSTS.fieldNames())


def deletions(messages: DataFrame) -> DataFrame:
    """``post_id`` of every post whose deletion a message announces."""
    decoded = feed.decode_messages(messages, keep=["payload"]).filter(~F.col("bad_json"))
    return decoded.select(F.get_json_object("payload", "$.delete.status.id_str").alias("post_id")).filter("post_id is not null")


def merge(table: DataFrame, added: DataFrame, deleted: DataFrame) -> DataFrame:
    """The rows of ``table`` once ``added`` posts and ``deleted`` ids are applied.

    ``table`` and ``added`` have the columns of :data:`TABLE_DDL`. A post is added
    unless the table held its id at first; of several with one id that of the
    lowest ``feed_offset`` stays. A deleted id leaves one row that marks it.
    """
    gone = deleted.select("post_id").union(table.filter("deleted").select("post_id")).distinct()
    first = table.filter("feed_offset is null and not deleted")
    later = table.filter("feed_offset is not null").unionByName(added)
    once = later.groupBy("post_id").agg(F.min_by(F.struct(*later.columns), "feed_offset").alias("post")).select("post.*")
    kept = first.unionByName(once.join(first.select("post_id").distinct(), "post_id", "left_anti"))
    marks = gone.select("post_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema if f.name not in ("post_id", "deleted")],
                        F.lit(True).alias("deleted"))
    return kept.join(gone, "post_id", "left_anti").unionByName(marks)


def start_sync(messages: DataFrame, model: PipelineModel, stop_words: Sequence[str], path: str, checkpoint: str,
               parts: int, trigger: str | None = None) -> StreamingQuery:
    """Apply a stream of ``feed_offset, payload`` messages to the table at ``path``, see :func:`create_table`.

    Messages that are neither a valid post nor a deletion change nothing. ``parts``
    must be the number that the table was created with, and ``checkpoint`` belongs
    to this table alone, since its batches number the versions. A batch reads and
    rewrites the parts whose posts it touches. The last two versions of a part
    stay, for readers that began before; older ones are removed if this query wrote them.
    """
    spark = messages.sparkSession
    written: set[tuple[int, int]] = set()

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted, _ = feed.split_invalid_posts(batch)
        scored = st.predict(model, accepted, text="text")
        added = feed.enrich_posts(scored, stop_words, keep=["feed_offset"]).withColumn("deleted", F.lit(False)).persist()
        deleted = deletions(batch).persist()
        touched = {r[0] for r in added.select("post_id").union(deleted).select(_part(parts)).distinct().collect()}
        before = _versions(spark, path, batch_id)
        table = _read_versions(spark, path, {part: before[part] for part in touched & before.keys()})
        _write_version(merge(table, added, deleted), path, parts, batch_id)
        for frame in (batch, added, deleted):
            frame.unpersist()
        for part, version in [w for w in written if w[0] in touched and w[1] < before[w[0]]]:
            _remove(spark, f"{path}/part={part}/version={version}")
            written.discard((part, version))
        written.update((part, batch_id) for part in touched)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return with_trigger(writer, trigger).start()


def _remove(spark: SparkSession, folder: str) -> None:
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
