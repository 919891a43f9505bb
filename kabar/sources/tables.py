"""Readers of the stored tables and of small parameter tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabar.session import table_path

# Extra words dropped from English paper tokens besides the stop list.
PAPER_EXTRA_STOP_WORDS = ["from", "subject", "re", "edu", "use"]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` stored as parquet below the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def clean_stop_words(stop_words: DataFrame, lang: str | None) -> DataFrame:
    """Distinct stop words of one language: trimmed of spaces and carriage returns,
    header lines starting with '#' and empty entries skipped."""
    df = stop_words
    if lang is not None:
        df = df.filter(F.col("lang") == lang)
    word = F.regexp_replace(F.col("word"), r"^[ \r\n\t]+|[ \r\n\t]+$", "")
    return (df.select(word.alias("word"))
            .filter((F.col("word") != "") & ~F.col("word").startswith("#"))
            .distinct())


def collect_words(words: DataFrame) -> list[str]:
    """A one-column word list in order; stop lists are bounded by a language's function words."""
    return sorted(r[0] for r in words.collect())


def stop_word_list(spark: SparkSession, base: str, lang: str,
                   extra: Iterable[str] = (), lower: bool = False) -> list[str]:
    """Stop words of ``lang`` from the ``stop_words`` table, plus ``extra`` words."""
    df = clean_stop_words(read_table(spark, base, "stop_words"), lang)
    if lower:
        df = df.select(F.lower("word").alias("word")).distinct()
    return sorted(set(collect_words(df)) | set(extra))


def read_labelled_csv(spark: SparkSession, path: str, text_col: str = "Isi_Tweet",
                      label_col: str = "Sentimen") -> DataFrame:
    """A Latin-1 CSV of labelled texts with a header, as ``tweet_text, sentiment_code``."""
    df = spark.read.csv(path, header=True, encoding="ISO-8859-1", escape='"', multiLine=True)
    return df.select(F.col(text_col).alias("tweet_text"),
                     F.col(label_col).cast("int").alias("sentiment_code"))


def read_corpus_csv(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """A CSV of long documents with quoted multi-line fields.

    Multi-line CSV is not splittable, so the rows are spread over
    ``partitions`` tasks after the read.
    """
    df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    n = partitions or spark.sparkContext.defaultParallelism
    return df.repartition(n)


def read_posts(spark: SparkSession, source: str, sentiment: str | None = None,
               jdbc_options: dict | None = None) -> DataFrame:
    """Stored posts from a catalog table, a parquet folder or a JDBC table.

    ``sentiment`` filters one class; with a table partitioned by sentiment the
    filter prunes partitions, and over JDBC it is pushed into the query.
    """
    if jdbc_options is not None:
        df = spark.read.format("jdbc").options(dbtable=source, **jdbc_options).load()
    elif "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.read.table(source)
    if sentiment is not None:
        df = df.filter(F.col("sentiment") == sentiment)
    return df
