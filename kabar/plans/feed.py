"""Jobs over the raw post feed: parsing, validation, cleaning and tracking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kabar.functions import text as tx
from kabar.operators import feed
from kabar.plans.posts import DEFAULT_KEYWORDS
from kabar.sources.tables import read_table, stop_word_list


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "post_feed").select("feed_offset", "payload")


def parse_feed_posts(spark: SparkSession, base: str) -> DataFrame:
    """Post id, UTC times, chosen text and profile fields of every feed message with an id."""
    return feed.parse_posts(_feed(spark, base))


def quarantine_invalid_posts(spark: SparkSession, base: str) -> DataFrame:
    """Feed messages that cannot become stored posts, with the first failed check."""
    _, rejected = feed.split_invalid_posts(_feed(spark, base))
    return rejected


def accepted_posts(spark: SparkSession, base: str) -> DataFrame:
    accepted, _ = feed.split_invalid_posts(_feed(spark, base))
    return accepted


def track_keyword_posts(spark: SparkSession, base: str,
                        words: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Accepted posts mentioning a tracked keyword as a whole word, one row per keyword."""
    return feed.track_keywords(accepted_posts(spark, base), words)


def strip_non_ascii_text(spark: SparkSession, base: str) -> DataFrame:
    """Text, location and description of parsed posts with non-ASCII characters deleted."""
    parsed = parse_feed_posts(spark, base)
    return feed.strip_profile_text(parsed).select("feed_offset", "text", "user_location", "user_description")


def clean_post_text(spark: SparkSession, base: str) -> DataFrame:
    """Ingest cleaning of parsed post text (RT, mentions, links, punctuation removed)."""
    parsed = parse_feed_posts(spark, base)
    return parsed.select("feed_offset", tx.clean_post(tx.strip_non_ascii("text")).alias("clean_text"))


def remove_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned post text with the Indonesian stop words removed, word by word."""
    words = stop_word_list(spark, base, "id")
    parsed = parse_feed_posts(spark, base)
    return parsed.select("feed_offset", feed.clean_text("text", words).alias("clean_text"))


def fold_raw_text_ascii(spark: SparkSession, base: str) -> DataFrame:
    """Parsed post text transliterated to ASCII."""
    parsed = parse_feed_posts(spark, base)
    return parsed.select("feed_offset", tx.fold_to_ascii("text").alias("raw_text"))


def clean_lines(spark: SparkSession, base: str) -> DataFrame:
    """Clean text of every accepted post, as the lines handed to word counting."""
    words = stop_word_list(spark, base, "id")
    return accepted_posts(spark, base).select(feed.clean_text("text", words).alias("value"))


def trending_hashtags(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The hashtags of each day that gained most posts over the day before."""
    return feed.trending_hashtags(accepted_posts(spark, base), top)
