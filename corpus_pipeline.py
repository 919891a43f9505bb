"""Prepare the documents table for training: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the stage before it kept and returns those
that it keeps; the last one returns the packed pieces. Stages hand over through
Parquet files in shared scratch space, so a lost executor costs one stage's
tasks and not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kabar.llm.decontaminate import drop_contaminated
from kabar.llm.exact_dedup import drop_exact_copies
from kabar.llm.packing import pack_documents
from kabar.llm.quality import drop_low_quality
from kabar.llm.simhash import drop_near_copies
from kabar.session import materialize
from kabar.sources.tables import read_table


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds bad."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs, shingle=4, radius=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality filter", quality_filter),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
