"""The corpus operators applied to the stored tables, one function for each result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kabar.llm.decontaminate import find_benchmark_items
from kabar.llm.exact_dedup import find_exact_copies
from kabar.llm.filter_audit import audit_filters, find_later_copies
from kabar.llm.licenses import find_licenses
from kabar.llm.line_dedup import find_repeated_lines
from kabar.llm.main_text import extract_main_text
from kabar.llm.metric_tree import best_partners
from kabar.llm.packing import pack_documents
from kabar.llm.quality import fit_quality, fold, score_quality
from kabar.llm.repeated_passages import remove_repeated_passages
from kabar.llm.secret_scan import FORMS, find_secrets, span_list
from kabar.llm.simhash import find_near_copies
from kabar.sources.tables import read_table


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near copies."""
    found = find_near_copies(read_table(spark, base, "documents"), shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the id that stays of all documents with the same text."""
    found = find_exact_copies(read_table(spark, base, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_benchmark_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def _count_of_kind(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its counts of known credential forms and the places of all suspicious spans."""
    found = find_secrets(read_table(spark, base, "documents"))
    counts = [_count_of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(FORMS)]
    known = F.filter("spans", lambda s: s["kind"] < len(FORMS))
    return found.select("doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every document that is or holds a known licence text or notice, with the licence."""
    return find_licenses(read_table(spark, base, "documents"))


def main_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence."""
    return pack_documents(read_table(spark, base, "documents"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score; one fold of the documents is never trained on."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, base, "labels")))
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
                         F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document with what is left once passages of earlier documents are removed."""
    found = remove_repeated_passages(read_table(spark, base, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the numbers of its lines that repeat a line kept elsewhere."""
    return find_repeated_lines(read_table(spark, base, "documents")).drop("row")


def filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """What five quality filters remove from each source, alone and in every order of application.

    A: fewer than 200 words. B: under half of the words distinct. C: over 2 % of the characters are A to Z.
    D: a character of ``#$%&*|``. E: the text of an earlier document.
    """
    text, words = F.coalesce("text", F.lit("")), F.col("words")
    docs = read_table(spark, base, "documents").select("doc_id", "source", text.alias("text"))
    checked = docs.withColumn("words", F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != "")).select(
        "doc_id", "source", F.unhex(F.md5("text")).alias("digest"), (F.size(words) < 200).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 50 * F.size(words)).alias("B"),
        (100 * (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))) > 2 * F.length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"))
    labels = read_table(spark, base, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = find_later_copies(checked, "E").join(labels, "doc_id", "left")
    return audit_filters(marked, F.col("source"), {f: F.col(f) for f in "ABCDE"}, F.col("good"), F.col("toxic"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """For every twentieth embedding the 20 others of the highest inner product, in 64ths per component."""
    vectors = read_table(spark, base, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"), "embedding")
    usable = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    return best_partners(vectors.filter(usable), F.col("vec_id") % 20 == 0, k=20)
