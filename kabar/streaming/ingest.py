"""The live ingest: raw feed messages to stored posts, quarantine and clean lines.

One projection parses each message with the declared schema and names the
first failed check.  Three file-sink queries, each with its own checkpoint,
consume it exactly once: accepted posts (cleaned, classified once by the
sentiment model, partitioned by class), rejected messages with their reason,
and the clean text of every accepted post as text lines for word counting.
A bad message never stops the stream; it lands in the quarantine.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kabar.operators import feed
from kabar.operators import sentiment as st
from kabar.schemas import POSTS, POSTS_DDL
from kabar.sources.streams import file_sink


def classified_posts(messages: DataFrame, model: PipelineModel, stop_words: Sequence[str]) -> DataFrame:
    """Accepted messages as stored posts, each scored once on its chosen text."""
    accepted, _ = feed.split_invalid_posts(messages)
    scored = st.predict(model, accepted, text="text")
    return feed.enrich_posts(scored, stop_words).select(*POSTS.fieldNames())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """``feed_offset, reason`` of every message that cannot become a post."""
    _, rejected = feed.split_invalid_posts(messages)
    return rejected


def clean_lines(messages: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Clean text of every accepted message as ``value`` lines."""
    accepted, _ = feed.split_invalid_posts(messages)
    return accepted.select(feed.clean_text("text", stop_words).alias("value"))


def ensure_posts_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the posts catalog table over ``location`` unless the catalog has it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({POSTS_DDL}) USING parquet "
              f"PARTITIONED BY (sentiment) LOCATION '{location}'")


def posts_table_folder(spark: SparkSession, name: str) -> str | None:
    """Where the posts of an existing catalog table lie, or null without such a table."""
    if not spark.catalog.tableExists(name):
        return None
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Location").first()
    return about["data_type"]


def start_ingest(messages: DataFrame, model: PipelineModel, stop_words: Sequence[str], out_dir: str,
                 checkpoint_dir: str, trigger: str | None = "5 seconds") -> dict[str, StreamingQuery]:
    """Start the posts, quarantine and clean-line queries over one message stream."""
    return {
        "posts": file_sink(classified_posts(messages, model, stop_words), os.path.join(out_dir, "posts"),
                           os.path.join(checkpoint_dir, "posts"), partition_by=["sentiment"], trigger=trigger),
        "quarantine": file_sink(rejected_messages(messages), os.path.join(out_dir, "quarantine"),
                                os.path.join(checkpoint_dir, "quarantine"), trigger=trigger),
        "lines": file_sink(clean_lines(messages, stop_words), os.path.join(out_dir, "lines"),
                           os.path.join(checkpoint_dir, "lines"), fmt="text", trigger=trigger),
    }


def read_posts_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed stored posts written by :func:`start_ingest`, in table column order."""
    return spark.read.parquet(os.path.join(out_dir, "posts")).select(*POSTS.fieldNames())


def score_stream(messages: DataFrame, model: PipelineModel, keep: Sequence[str] = ("feed_offset",)) -> DataFrame:
    """``*keep, sentiment`` of every accepted message, scored once."""
    accepted, _ = feed.split_invalid_posts(messages)
    return st.predict(model, accepted, text="text", keep=keep).select(*keep, "sentiment")


