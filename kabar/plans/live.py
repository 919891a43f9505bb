"""Streaming jobs run to the end of the available data, returning their results.

Each job starts real streaming queries (stored tables read as file streams,
checkpointed state, exactly-once sinks) in a fresh folder below scratch space,
processes everything available, stops, and reads back what the queries wrote.
Passing the same ``out_dir`` again resumes from the checkpoints.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from kabar.operators.sentiment import predict
from kabar.plans.sentiment import sentiment_model
from kabar.session import scratch_path
from kabar.sources.streams import file_sink, path_exists, read_line_stream, read_stream, run_to_end, table_stream
from kabar.sources.tables import read_table, stop_word_list
from kabar.streaming import ingest, monitor, sync

MONITOR_TRIGGER = "5 seconds"


def _dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or scratch_path(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoints")


def _finish(query) -> None:
    query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def running_word_counts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """All-time word counts of the stored posts read as a stream."""
    out, ck = _dirs(spark, "running_word_counts", out_dir)
    stream = table_stream(spark, base, "post_archive")
    run_to_end(monitor.running_word_counts(stream, out, ck))
    return monitor.current_counts(spark, out, ["word"], "word_count")


def running_sentiment_counts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """All-time posts per class of the stored posts read as a stream."""
    out, ck = _dirs(spark, "running_sentiment_counts", out_dir)
    stream = table_stream(spark, base, "post_archive")
    run_to_end(monitor.running_sentiment_counts(stream, out, ck))
    return monitor.current_counts(spark, out, ["sentiment"], "posts")


def live_monitor(spark: SparkSession, base: str, out_dir: str | None = None,
                 trigger: str = MONITOR_TRIGGER) -> DataFrame:
    """The live monitor over the stored posts: top ten words published after every
    five-second batch, with the sentiment history appended alongside."""
    root = out_dir or scratch_path(spark, "live_monitor")
    stream = table_stream(spark, base, "post_archive")
    top = monitor.start_top_words(stream, os.path.join(root, "top_words"),
                                  os.path.join(root, "checkpoints", "top_words"), 10, trigger=trigger)
    history = monitor.start_sentiment_history(stream, os.path.join(root, "history"),
                                              os.path.join(root, "checkpoints", "history"), trigger=trigger)
    _finish(top)
    _finish(history)
    return monitor.published_top_words(spark, os.path.join(root, "top_words"))


def sentiment_history(spark: SparkSession, base: str, out_dir: str | None = None,
                      trigger: str = MONITOR_TRIGGER) -> DataFrame:
    """Class totals appended after every micro-batch of the stored-post stream."""
    root = out_dir or scratch_path(spark, "sentiment_history")
    stream = table_stream(spark, base, "post_archive")
    q = monitor.start_sentiment_history(stream, os.path.join(root, "history"),
                                        os.path.join(root, "checkpoints", "history"), trigger=trigger)
    _finish(q)
    return monitor.sentiment_history(spark, os.path.join(root, "history"))


def ingest_post_feed(spark: SparkSession, base: str, out_dir: str | None = None,
                     model_path: str | None = None, table: str | None = None) -> DataFrame:
    """Whole live ingest of the raw feed into stored posts (plus quarantine and lines).

    Posts are appended to the catalog ``table``, which is created over a folder
    below ``out_dir`` if the catalog lacks it; without a name, each feed folder
    has a table of its own. Outputs and checkpoints stay beside the posts of the
    table, so a later run over the same feed folder takes only what is new in it. Returns all posts of
    the table, read through the sink's commit log.
    """
    table = table or f"stored_posts_{hashlib.sha256(base.encode()).hexdigest()[:12]}"
    posts = ingest.posts_table_folder(spark, table)
    root = posts.removesuffix("/out/posts") if posts else out_dir or scratch_path(spark, "ingest_post_feed")
    ingest.ensure_posts_table(spark, table, os.path.join(root, "out", "posts"))
    model = sentiment_model(spark, base, model_path)
    words = stop_word_list(spark, base, "id")
    messages = table_stream(spark, base, "post_feed")
    queries = ingest.start_ingest(messages, model, words, os.path.join(root, "out"),
                                  os.path.join(root, "checkpoints"), trigger=None)
    for q in queries.values():
        run_to_end(q)
    spark.catalog.refreshTable(table)
    return ingest.read_posts_output(spark, os.path.join(root, "out"))


def score_post_stream(spark: SparkSession, base: str, out_dir: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Sentiment of every accepted feed message as it streams in."""
    root = out_dir or scratch_path(spark, "score_post_stream")
    model = sentiment_model(spark, base, model_path)
    scored = ingest.score_stream(table_stream(spark, base, "post_feed"), model)
    run_to_end(file_sink(scored, os.path.join(root, "scores"), os.path.join(root, "checkpoint")))
    return spark.read.parquet(os.path.join(root, "scores")).select("feed_offset", "sentiment")


def live_sentiment_timeline(spark: SparkSession, base: str, out_dir: str | None = None,
                            model_path: str | None = None) -> DataFrame:
    """Accepted feed posts per class and UTC hour in which they were written.

    Hours are published after every batch and corrected by posts that arrive late.
    """
    root = out_dir or scratch_path(spark, "live_sentiment_timeline")
    model = sentiment_model(spark, base, model_path)
    posts = ingest.score_stream(table_stream(spark, base, "post_feed"), model, keep=["created_at"])
    run_to_end(monitor.start_sentiment_timeline(posts, os.path.join(root, "hours"), os.path.join(root, "checkpoint")))
    return monitor.sentiment_timeline(spark, os.path.join(root, "hours")).withColumnRenamed("start", "hour_start")


def export_clean_lines(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean text of every accepted feed post written as text lines, exactly once."""
    root = out_dir or scratch_path(spark, "export_clean_lines")
    words = stop_word_list(spark, base, "id")
    lines = ingest.clean_lines(table_stream(spark, base, "post_feed"), words)
    run_to_end(file_sink(lines, os.path.join(root, "lines"), os.path.join(root, "checkpoint"), fmt="text"))
    return spark.read.text(os.path.join(root, "lines"))


def sync_posts_table(spark: SparkSession, base: str, out_dir: str | None = None, model_path: str | None = None,
                     parts: int | None = None) -> DataFrame:
    """The stored posts brought up to date from the feed's messages as JSON-lines files.

    Posts that the table lacks are added, once each, and posts whose deletion the
    feed announces are removed. With the same ``out_dir`` a later run takes only new files.
    ``parts`` (default: the number of shuffle partitions) is fixed when the table is made.
    """
    root = out_dir or scratch_path(spark, "sync_posts_table")
    files, table = os.path.join(root, "feed"), os.path.join(root, "table")
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    messages = read_table(spark, base, "post_feed").select("feed_offset", "payload")
    if not path_exists(spark, os.path.join(files, "_SUCCESS")):
        messages.write.mode("overwrite").json(files)
    sync.create_table(read_table(spark, base, "post_archive"), table, parts)
    run_to_end(sync.start_sync(read_stream(spark, files, messages.schema, "json"), sentiment_model(spark, base, model_path),
                               stop_word_list(spark, base, "id"), table, os.path.join(root, "checkpoint"), parts))
    return sync.read_table(spark, table)


def relay_monitor(spark: SparkSession, base: str, out_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Two live jobs in a row: one relays accepted feed messages as clean text lines,
    the other reads only these lines and publishes their all-time top ten words.

    The second job also gives each line a class and keeps all-time totals per
    class, in ``classes`` below ``out_dir``.
    """
    root = out_dir or scratch_path(spark, "relay_monitor")
    folder = {name: os.path.join(root, name) for name in ("lines", "top_words", "classes")}
    checkpoint = {name: os.path.join(root, "checkpoints", name) for name in folder}
    model = sentiment_model(spark, base, model_path)

    relayed = ingest.clean_lines(table_stream(spark, base, "post_feed"), stop_word_list(spark, base, "id"))
    run_to_end(file_sink(relayed, folder["lines"], checkpoint["lines"], fmt="text"))

    lines = read_line_stream(spark, folder["lines"])
    run_to_end(monitor.start_top_words(lines, folder["top_words"], checkpoint["top_words"], 10, "value", trigger=None))
    run_to_end(monitor.running_sentiment_counts(predict(model, lines, text="value"), folder["classes"], checkpoint["classes"]))
    return monitor.published_top_words(spark, folder["top_words"])
