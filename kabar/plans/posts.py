"""Jobs over the stored posts table: word and class counts, rankings, time series.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabar.operators import counts
from kabar.sources.tables import read_table

DEFAULT_KEYWORDS = ("kopi", "banjir", "kereta")


def _archive(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return read_table(spark, base, "post_archive").select(*cols)


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every word in the clean text of all stored posts."""
    return counts.word_counts(_archive(spark, base, "clean_text"))


def top_words_by_sentiment(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most frequent clean-text words of each sentiment class."""
    posts = _archive(spark, base, "sentiment", "clean_text").filter(F.col("sentiment").isNotNull())
    per_class = counts.word_counts(posts, by=["sentiment"])
    return counts.top_words(per_class, k, by=["sentiment"])


def sentiment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of stored posts per sentiment class."""
    return counts.sentiment_counts(_archive(spark, base, "sentiment"))


def sentiment_totals_wide(spark: SparkSession, base: str) -> DataFrame:
    """The three class totals as one row; an absent class counts zero."""
    return counts.sentiment_totals_wide(_archive(spark, base, "sentiment"))


def sentiment_timeline(spark: SparkSession, base: str, every: str = "1 hour") -> DataFrame:
    """Cumulative posts per class at the end of every time bucket that has posts."""
    return counts.sentiment_timeline(_archive(spark, base, "created_at", "sentiment"), every)


def dashboard_snapshot(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """One row of aligned arrays: recent cumulative class points and the top ten words."""
    timeline = sentiment_timeline(spark, base)
    top = counts.top_words(counts.word_counts(_archive(spark, base, "clean_text")), 10)
    return counts.dashboard_snapshot(timeline, top, n)


def keyword_sentiment_counts(spark: SparkSession, base: str,
                             words: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Stored posts mentioning each tracked keyword, per sentiment class."""
    return counts.keyword_sentiment_counts(_archive(spark, base, "raw_text", "sentiment"), words)
