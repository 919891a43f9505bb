"""Word and sentiment counts over posts, top-k rankings and time series.

All counts are hash aggregates with a map-side partial phase, so a hot word or
class is combined inside each task before the shuffle.  Rankings use a total
order (count descending, then the word by code point) so ties are settled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabar.functions.text import split_words, text_words
from kabar.functions.time import format_time

SENTIMENT_CLASSES = ("negatif", "netral", "positif")
SENTIMENT_CODES = {-1: "negatif", 0: "netral", 1: "positif"}


def explode_words(df: DataFrame, col: str = "clean_text", by: Sequence[str] = ()) -> DataFrame:
    """One row per word: the text split on single spaces, empty words dropped."""
    return df.select(*by, F.explode(split_words(col)).alias("word"))


def word_counts(df: DataFrame, col: str = "clean_text", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per word (and per ``by`` group): ``*by, word, word_count``."""
    return (explode_words(df, col, by)
            .groupBy(*by, "word")
            .agg(F.count(F.lit(1)).alias("word_count")))


def top_words(counts: DataFrame, k: int = 10, by: Sequence[str] = (),
              count_col: str = "word_count", word_col: str = "word") -> DataFrame:
    """Top ``k`` words by count, then word; with ``rank`` 1..k per ``by`` group.

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a partial
    group limit before the shuffle, so each task forwards at most k rows per group.
    """
    order = [F.col(count_col).desc(), F.col(word_col).asc()]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(*by, "rank", word_col, count_col))


def sentiment_counts(df: DataFrame, col: str = "sentiment") -> DataFrame:
    """Posts per non-null class: ``sentiment, posts``."""
    return (df.filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("sentiment"))
            .agg(F.count(F.lit(1)).alias("posts")))


def class_count_columns(col: str = "sentiment",
                        classes: Sequence[str] = SENTIMENT_CLASSES) -> list[Column]:
    """One ``count_if`` aggregate per class, named after the class."""
    return [F.count_if(F.col(col) == c).alias(c) for c in classes]


def sentiment_totals_wide(df: DataFrame, col: str = "sentiment",
                          classes: Sequence[str] = SENTIMENT_CLASSES) -> DataFrame:
    """Exactly one row with the count of each class; an absent class is 0."""
    return df.agg(*class_count_columns(col, classes))


def label_names(code: Column | str, names: dict[int, str] = SENTIMENT_CODES) -> Column:
    """Class code to name (-1 negatif, 0 netral, 1 positif); other codes give null."""
    code = F.col(code) if isinstance(code, str) else code
    out = None
    for value, name in names.items():
        out = F.when(code == value, name) if out is None else out.when(code == value, name)
    return out


def keyword_mentions(df: DataFrame, words: Sequence[str], col: str, keep: Sequence[str]) -> DataFrame:
    """One row per row of ``df`` and tracked word it mentions (whole words, any case)."""
    tracked = sorted({w.lower() for w in words})
    found = F.array_intersect(F.array_distinct(text_words(col)),
                              F.array(*[F.lit(w) for w in tracked]))
    return df.select(*keep, F.explode(found).alias("keyword"))


def keyword_sentiment_counts(df: DataFrame, words: Sequence[str], col: str = "raw_text") -> DataFrame:
    """Posts mentioning each tracked word, per class: ``keyword, sentiment, posts``."""
    return (keyword_mentions(df, words, col, ["sentiment"])
            .groupBy("keyword", "sentiment")
            .agg(F.count(F.lit(1)).alias("posts")))


def sentiment_timeline(df: DataFrame, every: str = "1 hour", ts: str = "created_at",
                       col: str = "sentiment",
                       classes: Sequence[str] = SENTIMENT_CLASSES) -> DataFrame:
    """Cumulative class totals at the end of each tumbling time bucket that has posts.

    Buckets are aggregated in parallel (one row per bucket and class counts);
    the running sum then runs over the bucket series, whose length grows with
    the time span, not with the number of posts.
    """
    buckets = (df.filter(F.col(ts).isNotNull())
               .groupBy(F.window(ts, every).start.alias("bucket_start"))
               .agg(*class_count_columns(col, classes)))
    running = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    return buckets.select(
        "bucket_start",
        *[F.sum(c).over(running).cast("bigint").alias(c) for c in classes],
    )


def _field(name: str):
    return lambda x: x[name]


def dashboard_snapshot(timeline: DataFrame, top: DataFrame, n: int = 20,
                       classes: Sequence[str] = SENTIMENT_CLASSES) -> DataFrame:
    """One row of aligned arrays: the last ``n`` timeline points and the top words.

    ``timeline`` has ``bucket_start`` and one column per class; ``top`` has
    ``rank, word, word_count``.  Both sides are bounded (``n`` points, k words);
    they are tagged, unioned and folded by one global aggregate.
    """
    point_t = F.struct("bucket_start", *classes)
    word_t = F.struct("rank", "word", "word_count")
    last = timeline.orderBy(F.col("bucket_start").desc()).limit(n)
    points = last.select(point_t.alias("point"), F.lit(None).cast(top.select(word_t).schema[0].dataType).alias("w"))
    words = top.select(F.lit(None).cast(timeline.select(point_t).schema[0].dataType).alias("point"),
                       word_t.alias("w"))
    both = points.unionByName(words).agg(
        F.array_sort(F.collect_list("point")).alias("p"), F.array_sort(F.collect_list("w")).alias("w"))
    return both.select(
        F.transform("p", lambda x: format_time(x["bucket_start"], "chart")).alias("labels"),
        *[F.transform("p", _field(c)).alias(c) for c in classes],
        F.transform("w", lambda x: x["word"]).alias("words"),
        F.transform("w", lambda x: x["word_count"]).alias("counts"),
    )
