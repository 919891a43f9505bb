"""Topic-modelling corpora of stored posts: tokens, phrases, segments, dictionaries.

Posts are tokenised once and given a frozen ``doc_id``; phrases are learnt and
merged per sentiment class at two levels (pairs, then pairs of merged tokens),
and the six segments are a class crossed with a level.  Each level is written
to scratch space, so the next one starts from files, not from the whole plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kabar.operators import corpus as cp
from kabar.operators import phrases as ph
from kabar.session import materialize
from kabar.sources.tables import read_table

# Segment name parts for the three sentiment classes.
CLASS_ABBREVIATIONS = {"positif": "pos", "netral": "net", "negatif": "neg"}
PHRASE_MIN_COUNT = 5
PHRASE_THRESHOLD = 100.0


def archive_tokens(spark: SparkSession, base: str, keep: Sequence[str] = ("post_id", "sentiment")) -> DataFrame:
    """``*keep, tokens`` for every stored post, repeated rows included."""
    return cp.tokenize_documents(read_table(spark, base, "post_archive"), "clean_text", keep)


def tokenize_posts(spark: SparkSession, base: str) -> DataFrame:
    """Lower-case, accent-free word tokens of each stored post's clean text."""
    return archive_tokens(spark, base)


def archive_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Tokenised posts with a frozen unique ``doc_id``."""
    return cp.add_doc_ids(archive_tokens(spark, base, ["post_id", "created_at", "sentiment"]))


def phrase_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word and adjacent-pair counts of the post tokens, per sentiment class."""
    return ph.phrase_counts(archive_tokens(spark, base), by=["sentiment"])


def fit_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Adjacent pairs of the post tokens that qualify as phrases, per sentiment class."""
    counts = materialize(ph.phrase_counts(archive_tokens(spark, base), by=["sentiment"]), "phrase_counts")
    return ph.fit_phrases(counts, ["sentiment"], PHRASE_MIN_COUNT, PHRASE_THRESHOLD)


def _merge_level(docs: DataFrame, by: str = "sentiment",
                 keep: Sequence[str] = ("post_id", "created_at")) -> tuple[DataFrame, DataFrame]:
    """Learn phrases on ``docs`` for each value of ``by`` and merge them; returns (merged docs, phrases)."""
    counts = materialize(ph.phrase_counts(docs, by=[by]), "phrase_counts")
    phrases = materialize(ph.fit_phrases(counts, [by], PHRASE_MIN_COUNT, PHRASE_THRESHOLD), "phrases")
    merged = ph.apply_phrases(docs, phrases, by=[by], keep=keep)
    return materialize(merged, "merged"), phrases


def whole_corpus(spark: SparkSession, base: str) -> DataFrame:
    """``segment, doc_id, sentiment, tokens`` of every stored post as one segment, with phrases learnt over all of them."""
    docs = archive_corpus(spark, base).withColumn("segment", F.lit("all"))
    return _merge_level(docs, "segment", ["sentiment"])[0]


def phrase_levels(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Bigram and trigram documents of every post, with their phrase tables."""
    docs = archive_corpus(spark, base)
    bi, bi_phrases = _merge_level(docs)
    tri, tri_phrases = _merge_level(bi)
    return {"bi": bi, "tri": tri, "bi_phrases": bi_phrases, "tri_phrases": tri_phrases}


def apply_bigrams(spark: SparkSession, base: str) -> DataFrame:
    """Each post's tokens with its class's phrase pairs merged into 'a_b' tokens."""
    bi, _ = _merge_level(archive_corpus(spark, base))
    return bi.select("post_id", "sentiment", "tokens")


def apply_trigrams(spark: SparkSession, base: str) -> DataFrame:
    """Second phrase level over the bigram-merged posts (tokens of up to four words)."""
    return phrase_levels(spark, base)["tri"].select("post_id", "sentiment", "tokens")


def _segment_name(level: str) -> F.Column:
    name = None
    for cls, abbr in CLASS_ABBREVIATIONS.items():
        cond = F.col("sentiment") == cls
        value = F.lit(f"sentimen_{level}_{abbr}")
        name = F.when(cond, value) if name is None else name.when(cond, value)
    return name


def segment_corpora(spark: SparkSession, base: str) -> DataFrame:
    """``segment, doc_id, post_id, created_at, tokens`` for the six class-by-level corpora, frozen."""
    levels = phrase_levels(spark, base)
    parts = []
    for level in ("bi", "tri"):
        df = levels[level].filter(F.col("sentiment").isin(list(CLASS_ABBREVIATIONS)))
        parts.append(df.select(_segment_name(level).alias("segment"), "doc_id", "post_id", "created_at", "tokens"))
    return materialize(parts[0].unionByName(parts[1]), "segments", partition_by=["segment"])


def segment_token_corpora(spark: SparkSession, base: str) -> DataFrame:
    """The six topic-modelling corpora: class by phrase level, one row per post."""
    return segment_corpora(spark, base).select("segment", "post_id", "tokens")


def build_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Dense term ids with document and collection frequencies, per segment."""
    return cp.build_dictionary(segment_corpora(spark, base), by=["segment"])


def bag_of_words(spark: SparkSession, base: str) -> DataFrame:
    """Sparse term counts of every document, per segment."""
    corpora = segment_corpora(spark, base)
    dictionary = cp.build_dictionary(corpora, by=["segment"])
    return cp.bag_of_words(corpora, dictionary, by=["segment"], keep=["post_id"]) \
             .select("segment", "post_id", "term_id", "n")


def corpus_preview(spark: SparkSession, base: str, n: int = 5, max_items: int = 30) -> DataFrame:
    """The first ``n`` documents of every segment (by post id, then document) with
    their first ``max_items`` tokens, for inspecting phrases and tokens."""
    corpora = segment_corpora(spark, base)
    w = Window.partitionBy("segment").orderBy("post_id", "doc_id")
    first = corpora.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return first.select("segment", "position", "post_id", F.size("tokens").alias("tokens_total"),
                        F.slice("tokens", 1, max_items).alias("tokens"))
