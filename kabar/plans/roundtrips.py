"""Loading jobs: tables in the file forms and the catalog table in which they are handed over."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabar.schemas import POSTS
from kabar.session import scratch_path
from kabar.sources.files import read_csv, write_csv
from kabar.sources.tables import read_table
from kabar.streaming.ingest import ensure_posts_table


def labelled_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Labelled posts as loaded from a Latin-1 CSV file."""
    posts = read_table(spark, base, "labelled_posts").select("sample_id", "tweet_text", "sentiment_code")
    path = scratch_path(spark, "labelled-csv")
    write_csv(posts, path, "ISO-8859-1")
    return read_csv(spark, path, posts.schema, "ISO-8859-1")


def papers_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Long papers as loaded from CSV files whose texts run over many lines."""
    papers = read_table(spark, base, "papers").select("paper_id", "year", "title", "event_type", "pdf_name", "abstract", "paper_text")
    path = scratch_path(spark, "papers-csv")
    write_csv(papers, path)
    return read_csv(spark, path, papers.schema)


def tuning_results_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Grid scores as loaded from one CSV file for each segment, priors as they are spelled."""
    scores = read_table(spark, base, "grid_scores").select(
        F.col("validation_set").alias("Validation_Set"), F.col("topics").alias("Topics"), F.col("alpha").alias("Alpha"),
        F.col("beta").alias("Beta"), F.col("coherence").alias("Coherence"))
    path = scratch_path(spark, "tuning-csv")
    # Folders are named by digest, since a segment's name may hold any character.
    named = scores.withColumn("file", F.sha2(F.coalesce("Validation_Set", F.lit("")), 256))
    write_csv(named.repartition("file"), path, partition_by="file")
    return read_csv(spark, f"{path}/*", scores.schema).toDF("validation_set", "topics", "alpha", "beta", "coherence")


def posts_table_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Posts of the three classes, read from a posts table to which two runs appended."""
    posts = read_table(spark, base, "post_archive").select(*POSTS.fieldNames())
    table = f"posts_{uuid.uuid4().hex}"
    ensure_posts_table(spark, table, scratch_path(spark, "posts-table"))
    half = F.pmod(F.xxhash64("post_id", "raw_text"), F.lit(2))
    for run in (0, 1):
        posts.filter(half == run).write.mode("append").format("parquet").partitionBy("sentiment").saveAsTable(table)
    return spark.table(table).filter(F.col("sentiment").isin("positif", "netral", "negatif")).select(*POSTS.fieldNames())
