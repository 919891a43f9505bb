"""Topic-model jobs over the six sentiment segments of stored posts.

The segment corpora and dictionaries are written once; the models of all
segments are fitted together (:mod:`kabar.operators.topic_fits`).  Coherence of
all models is computed in one pass that shares the window counts of each segment.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kabar.functions.time import format_time
from kabar.operators import coherence as co
from kabar.operators import corpus as cp
from kabar.operators import lda
from kabar.operators import topic_fits as tf
from kabar.operators import topic_view as tv
from kabar.operators import tuning
from kabar.plans import grid, topics
from kabar.session import materialize, scratch_path
from kabar.sources.results import read_tuning_results, write_tuning_results

BASE_TOPICS = 10
TOP_TERMS_FOR_COHERENCE = 20
COHERENCE_WINDOW = 110
PASSES = 10
SEED = 100
MODEL_KEYS = ("segment", "topics", "alpha", "beta")


def segment_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(segment corpora, segment dictionaries), both written to scratch space."""
    corpora = topics.segment_corpora(spark, base)
    dictionary = materialize(cp.build_dictionary(corpora, by=["segment"]), "dictionary",
                             partition_by=["segment"])
    return corpora, dictionary


class SegmentData:
    """One segment's dictionary, vocabulary and persisted count vectors."""

    def __init__(self, corpora: DataFrame, dictionary: DataFrame, segment: str):
        self.segment = segment
        self.dictionary = dictionary.filter(F.col("segment") == segment).drop("segment")
        self.terms = lda.vocabulary(self.dictionary)
        docs = corpora.filter(F.col("segment") == segment)
        self.vectors = lda.persist(lda.corpus_vectors(docs, self.terms).select("doc_id", "post_id", "features"))

    def release(self) -> None:
        self.vectors.unpersist()


def _segments(corpora: DataFrame) -> list[str]:
    return sorted(r[0] for r in corpora.select("segment").distinct().collect())


def _top_rows(model, n: int, key: tuple) -> list[tuple]:
    """The model's top-n (term_id, weight) per topic, tagged with ``key``."""
    rows = model.describeTopics(n).collect()
    out = []
    for r in rows:
        for rank, (term_id, weight) in enumerate(zip(r.termIndices, r.termWeights), start=1):
            out.append((*key, int(r.topic), rank, int(term_id), float(weight)))
    return out


def fit_settings(spark: SparkSession, corpora: DataFrame, dictionary: DataFrame,
             settings: Iterable[tuple[str, int, str, str]], n: int, workers: int | None = None,
             on_model=None) -> DataFrame:
    """Fit every (segment, topics, alpha, beta) setting; return their top-n term tables."""
    # A segment without terms has nothing to fit and takes no part.
    known = {r[0] for r in dictionary.select("segment").distinct().collect()}
    settings = [s for s in settings if s[0] in known]
    workers = workers or max(1, min(8, spark.sparkContext.defaultParallelism))
    data = {seg: SegmentData(corpora, dictionary, seg) for seg in sorted({s[0] for s in settings})}

    def fit_one(setting):
        segment, k, alpha, beta = setting
        model = lda.fit_lda(data[segment].vectors, k, alpha, beta, PASSES, SEED)
        if on_model is not None:
            on_model(setting, model, data[segment])
        return _top_rows(model, n, setting)

    rows: list[tuple] = []
    try:
        # Independent fits share the persisted vectors; several run at once.
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for part in pool.map(fit_one, settings):
                rows.extend(part)
    finally:
        for d in data.values():
            d.release()
    schema = "segment string, topics int, alpha string, beta string, topic int, rank int, term_id int, weight double"
    top = spark.createDataFrame(rows, schema)
    return top.join(dictionary.select("segment", "term_id", "term"), on=["segment", "term_id"]).drop("term_id")


def mixtures(models: tf.TopicModels, documents: DataFrame, dictionary: DataFrame, corpora: DataFrame,
             min_prob: float = 0.01) -> DataFrame:
    """``segment, doc_id, post_id, topic, prob``: every document's mixture under its segment's model, without tiny shares."""
    theta = tv.document_topics(tf.document_topics(models, documents, dictionary), min_prob)
    return theta.join(corpora.select("segment", "doc_id", "post_id"), ["segment", "doc_id"]).select("segment", "doc_id", "post_id", "topic", "prob")


def topics_by_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per segment: documents, distinct terms and mean C_v of a ten-topic model.

    Also writes, per segment, the bag of words, the topic-term table (ten
    terms per topic) and the document-topic table below scratch space.
    """
    corpora, dictionary = segment_inputs(spark, base)
    out_dir = scratch_path(spark, "topics_by_sentiment")

    documents = tf.split_documents(corpora, dictionary)
    settings = [tf.Setting(s, BASE_TOPICS, "symmetric", "symmetric") for s in _segments(corpora)]
    models = tf.fit_topic_models(documents, dictionary, settings, PASSES, SEED)
    mixtures(models, documents, dictionary, corpora).write.partitionBy("segment").parquet(os.path.join(out_dir, "document_topics"))
    top = materialize(tf.top_terms(models, dictionary, TOP_TERMS_FOR_COHERENCE), "segment_topic_terms")
    top.filter(F.col("rank") <= 10).write.partitionBy("segment").parquet(os.path.join(out_dir, "topic_terms"))
    cp.bag_of_words(corpora, dictionary, keep=["post_id"]).write.partitionBy("segment") \
        .parquet(os.path.join(out_dir, "bag_of_words"))
    cv = co.coherence_cv(top.select("segment", "topic", "rank", "term"), corpora, COHERENCE_WINDOW,
                         model_cols=("segment",), group=("segment",))
    scores = cv.groupBy("segment").agg(F.first("model").alias("coherence"))
    docs = corpora.groupBy("segment").agg(F.count(F.lit(1)).alias("docs"))
    terms = dictionary.groupBy("segment").agg(F.count(F.lit(1)).alias("terms"))
    return docs.join(terms, "segment", "left").join(scores, "segment", "left") \
               .select("segment", "docs", F.coalesce("terms", F.lit(0)).alias("terms"), "coherence")


def fit_lda(spark: SparkSession, base: str, k: int = BASE_TOPICS, alpha: str = "asymmetric",
            beta: str = "symmetric") -> DataFrame:
    """One topic model per segment with the given priors; its ten top terms per topic."""
    corpora, dictionary = segment_inputs(spark, base)
    settings = [tf.Setting(s, k, alpha, beta) for s in _segments(corpora)]
    models = tf.fit_topic_models(tf.split_documents(corpora, dictionary), dictionary, settings, PASSES, SEED)
    return tf.top_terms(models, dictionary, 10)


def score_grid(documents: DataFrame, dictionary: DataFrame, settings: Sequence[tf.Setting], corpora: DataFrame,
               group: tuple[str, ...] = ("segment",)) -> DataFrame:
    """Fit a model for every setting and score it by C_v on ``corpora``: ``segment, topics, alpha, beta, coherence``.

    ``group`` names the columns that say which of the corpora score which models;
    without any, all of them score every model. The coherence of a segment
    without terms is null.
    """
    models = tf.fit_topic_models(documents, dictionary, settings, PASSES, SEED)
    top = materialize(tf.top_terms(models, dictionary, TOP_TERMS_FOR_COHERENCE), "grid_top_terms")
    cv = co.coherence_cv(top.select(*MODEL_KEYS, "topic", "rank", "term"), corpora, COHERENCE_WINDOW,
                         model_cols=MODEL_KEYS, group=group)
    scores = cv.groupBy(*MODEL_KEYS).agg(F.first("model").alias("coherence"))
    asked = dictionary.sparkSession.createDataFrame(list(settings), "segment string, topics int, alpha string, beta string")
    return materialize(asked.join(scores, list(MODEL_KEYS), "left"), "grid_scores")


def _tune(spark: SparkSession, corpora: DataFrame, dictionary: DataFrame, documents: DataFrame, ks: Sequence[int],
          alphas: Sequence[str], betas: Sequence[str], out_dir: str) -> None:
    """Score the grid of every segment and write one CSV file for each."""
    settings = [tf.Setting(s, k, a, b) for s in _segments(corpora) for k in ks for a in alphas for b in betas]
    write_tuning_results(score_grid(documents, dictionary, settings, corpora), out_dir)


def tune_topic_grid(spark: SparkSession, base: str, ks: Sequence[int] = tuning.TOPIC_COUNTS,
                    alphas: Sequence[str] = tuning.ALPHAS, betas: Sequence[str] = tuning.BETAS,
                    out_dir: str | None = None) -> DataFrame:
    """C_v of a topic model for every grid setting of every segment; one CSV per segment."""
    corpora, dictionary = segment_inputs(spark, base)
    out_dir = out_dir or scratch_path(spark, "tune_topic_grid")
    _tune(spark, corpora, dictionary, tf.split_documents(corpora, dictionary), ks, alphas, betas, out_dir)
    return read_tuning_results(spark, out_dir).select(*MODEL_KEYS, "coherence")


def tuned_topic_models(spark: SparkSession, base: str, ks: Sequence[int] = tuning.TOPIC_COUNTS,
                       alphas: Sequence[str] = tuning.ALPHAS, betas: Sequence[str] = tuning.BETAS,
                       out_dir: str | None = None) -> DataFrame:
    """From stored posts to final models: each segment's best grid setting and its gain over the untuned model.

    The untuned model has ten topics and symmetric priors. Equal coherence goes
    to the fewest topics, then the first alpha and beta as text. Written below
    ``out_dir`` (default: scratch space): the ``grid`` as CSV, and for the best
    setting of each segment the ``models`` (topic weights of every term),
    ten ``topic_terms`` for each topic, and ``document_topics``. A segment
    without terms keeps a row of nulls.
    """
    corpora, dictionary = segment_inputs(spark, base)
    documents = tf.split_documents(corpora, dictionary)
    out_dir = out_dir or scratch_path(spark, "tuned_topic_models")
    _tune(spark, corpora, dictionary, documents, ks, alphas, betas, os.path.join(out_dir, "grid"))
    grid_rows = read_tuning_results(spark, os.path.join(out_dir, "grid"))
    best = tuning.best_params(grid_rows.withColumn("run_id", F.lit(0))).drop("run_id")
    untuned = (grid_rows.filter((F.col("topics") == BASE_TOPICS) & (F.col("alpha") == "symmetric") & (F.col("beta") == "symmetric"))
               .select("segment", F.col("coherence").alias("base_coherence")))
    chosen = best.join(untuned, "segment", "left").withColumn("gain", F.col("coherence") - F.col("base_coherence"))
    rows = materialize(corpora.select("segment").distinct().join(chosen, "segment", "left"), "tuned_settings")
    settings = [tf.Setting(r.segment, r.topics, r.alpha, r.beta) for r in rows.filter("topics is not null").collect()]
    models = tf.fit_topic_models(documents, dictionary, settings, PASSES, SEED)
    for name, table in (("models", models.weights), ("topic_terms", tf.top_terms(models, dictionary, 10)),
                        ("document_topics", tf.document_topics(models, documents, dictionary))):
        table.write.partitionBy("segment").parquet(os.path.join(out_dir, name))
    return rows.select(*MODEL_KEYS, "coherence", "base_coherence", "gain")


def topics_across_sentiments(spark: SparkSession, base: str, k: int = BASE_TOPICS, out_dir: str | None = None) -> DataFrame:
    """One topic model over all stored posts: each topic's posts per sentiment class, with their share of the topic.

    A post's topic is the largest of its mixture, the lowest number on a tie, and
    null for a post without tokens. The ten top terms of each topic, to read the
    numbers by, are written to ``topic_terms`` below ``out_dir`` (default: scratch space).
    """
    corpus = topics.whole_corpus(spark, base)
    dictionary = materialize(cp.build_dictionary(corpus), "dictionary")
    documents = tf.split_documents(corpus, dictionary)
    settings = [tf.Setting(s, k, "symmetric", "symmetric") for s in _segments(dictionary)]
    models = tf.fit_topic_models(documents, dictionary, settings, PASSES, SEED)
    tf.top_terms(models, dictionary, 10).select("topic", "rank", "term", "weight").write.parquet(
        os.path.join(out_dir or scratch_path(spark, "topics_across_sentiments"), "topic_terms"))
    main = tv.main_topics(tf.document_topics(models, documents, dictionary), ("doc_id",))
    posts = corpus.join(main, "doc_id", "left").groupBy("topic", "sentiment").agg(F.count("*").alias("posts"))
    return posts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("topic")))


def refit_best_topics(spark: SparkSession, base: str) -> DataFrame:
    """Refit each segment's model with its best saved grid setting; ten top terms per topic.

    Also writes the final models (topic weights of every term) and their document-topic tables below scratch space.
    """
    best = grid.best_params(spark, base).collect()
    corpora, dictionary = segment_inputs(spark, base)
    present = set(_segments(corpora))
    chosen = {r.segment: r for r in best if r.segment in present}
    out_dir = scratch_path(spark, "refit_best_topics")

    documents = tf.split_documents(corpora, dictionary)
    settings = [tf.Setting(s, r.topics, r.alpha, r.beta) for s, r in sorted(chosen.items())]
    models = tf.fit_topic_models(documents, dictionary, settings, PASSES, SEED)
    top = materialize(tf.top_terms(models, dictionary, 10), "final_topic_terms")
    for name, table in (("models", models.weights), ("document_topics", mixtures(models, documents, dictionary, corpora))):
        table.write.partitionBy("segment").parquet(os.path.join(out_dir, name))
    picked = spark.createDataFrame([(s, r.coherence) for s, r in chosen.items()],
                                   "segment string, grid_coherence double")
    return top.join(picked, "segment").select(
        "segment", "topics", "alpha", "beta", "grid_coherence", "topic", "rank", "term", "weight")


def held_out_perplexity(spark: SparkSession, base: str, test_fraction: float = 0.3, seed: int = 7,
                        k: int = BASE_TOPICS) -> DataFrame:
    """Per segment: a ten-topic model fitted on a seeded share of documents,
    and its perplexity bound on the held-out rest; null for a segment without terms."""
    corpora, dictionary = segment_inputs(spark, base)
    known = {r[0] for r in dictionary.select("segment").distinct().collect()}
    bucket = F.abs(F.xxhash64(F.lit(seed), "doc_id")) % 10_000
    is_test = bucket < int(test_fraction * 10_000)
    rows = []
    for segment in _segments(corpora):
        if segment not in known:
            docs = corpora.filter(F.col("segment") == segment)
            rows.append((segment, docs.filter(~is_test).count(), docs.filter(is_test).count(), None))
            continue
        data = SegmentData(corpora, dictionary, segment)
        try:
            train = data.vectors.filter(~is_test)
            test = data.vectors.filter(is_test)
            model = lda.fit_lda(train, k, "symmetric", "symmetric", PASSES, SEED)
            log_perplexity = model.logPerplexity(test)
            rows.append((segment, train.count(), test.count(), float(log_perplexity)))
        finally:
            data.release()
    df = spark.createDataFrame(rows, "segment string, train_docs long, test_docs long, log_perplexity double")
    return df.withColumn("perplexity", F.exp("log_perplexity"))


def segment_model_tables(spark: SparkSession, base: str, k: int = BASE_TOPICS) -> dict[str, DataFrame]:
    """Each segment's documents (``corpora``) and fitted ten-topic model as tables: ``phi`` (segment, topic,
    term, weight over the whole vocabulary), ``theta`` (segment, doc_id, topic,
    prob) and ``prevalence`` (segment, topic, prevalence); written to scratch space."""
    corpora, dictionary = segment_inputs(spark, base)
    documents = tf.split_documents(corpora, dictionary)
    settings = [tf.Setting(s, k, "symmetric", "symmetric") for s in _segments(corpora)]
    models = tf.fit_topic_models(documents, dictionary, settings, PASSES, SEED)
    phi = materialize(tf.term_shares(models, dictionary).select("segment", "topic", "term", "weight"), "segment_phi")
    theta = materialize(tf.document_topics(models, documents, dictionary).select("segment", "doc_id", "topic", "prob"), "segment_theta")
    lengths = corpora.select("segment", "doc_id", F.size("tokens").alias("length"))
    prevalence = tv.topic_prevalence(theta, lengths, model_cols=("segment",))
    return {"corpora": corpora, "phi": phi, "theta": theta, "prevalence": prevalence}


def segment_topic_summary(spark: SparkSession, base: str, k: int = BASE_TOPICS, lam: float = 0.6,
                          n: int = 30) -> DataFrame:
    """Topic-explorer table of each segment's fitted ten-topic model.

    Per segment and topic: the topic's prevalence (share of tokens it explains)
    and its ``n`` most relevant terms (weight blended with lift by ``lam``)
    with each term's share in the topic.
    """
    m = segment_model_tables(spark, base, k)
    relevant = tv.term_relevance(m["phi"], m["prevalence"], lam, n, model_cols=("segment",))
    return relevant.join(m["prevalence"], on=["segment", "topic"]).select(
        "segment", "topic", "prevalence", "rank", "term", "relevance", "share")


def segment_term_saliency(spark: SparkSession, base: str, k: int = BASE_TOPICS, n: int = 30) -> DataFrame:
    """The ``n`` most salient terms of each segment's fitted ten-topic model:
    terms whose use differs most between topics, weighted by their frequency."""
    m = segment_model_tables(spark, base, k)
    return tv.term_saliency(m["phi"], m["prevalence"], n, model_cols=("segment",))


def topic_timeline(spark: SparkSession, base: str, k: int = BASE_TOPICS, out_dir: str | None = None) -> DataFrame:
    """What posts talk about over time: documents per segment, UTC day and main topic, with their share of the day.

    A document's main topic is the largest of its mixture, the lowest number on a
    tie, and null for a document without tokens. The ten top terms of each topic,
    to read the numbers by, are written to ``topic_terms`` below ``out_dir``
    (default: scratch space).
    """
    m = segment_model_tables(spark, base, k)
    tv.rank_terms(m["phi"], 10, ("segment",)).write.partitionBy("segment").parquet(
        os.path.join(out_dir or scratch_path(spark, "topic_timeline"), "topic_terms"))
    main = tv.main_topics(m["theta"], ("segment", "doc_id")).withColumnRenamed("topic", "main")
    docs = m["corpora"].join(main, ["segment", "doc_id"], "left")
    posts = (docs.groupBy("segment", format_time("created_at", "yyyy-MM-dd").cast("date").alias("day"),
                          F.when(F.size("tokens") > 0, F.col("main")).cast("int").alias("topic"))
             .agg(F.count("*").alias("posts")))
    return posts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("segment", "day")))
