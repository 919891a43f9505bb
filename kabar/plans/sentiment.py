"""Sentiment jobs: the training normaliser, splits, TF-IDF, training, scoring, reports."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kabar.functions import text as tx
from kabar.operators import sentiment as st
from kabar.session import materialize, scratch_path
from kabar.sources.streams import path_exists
from kabar.sources.tables import read_table, stop_word_list

SPLIT_SEED = 42
TEST_FRACTION = 0.3
#: Penalties to choose from, and the one a classifier has untuned.
PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)
UNTUNED = 1.0


def labelled(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labelled_posts").select("sample_id", "tweet_text", "sentiment_code")


def normalize_training_text(spark: SparkSession, base: str) -> DataFrame:
    """Labelled texts after the training normaliser (stop words removed last)."""
    words = stop_word_list(spark, base, "id")
    return labelled(spark, base).select(
        "sample_id", tx.normalize_training_text("tweet_text", words).alias("normalized"))


def split_labelled_posts(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Sizes of the eligible labelled set and of its seeded 70/30 train and test parts."""
    rows = st.eligible_labelled(labelled(spark, base))
    return st.split_sizes(rows, st.test_membership("sample_id", seed, TEST_FRACTION))


def tfidf_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF weight of every term of every labelled post."""
    return st.tfidf_table(labelled(spark, base), "sample_id", "tweet_text")


def _split(spark: SparkSession, base: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """(train, test) parts of the eligible labelled posts."""
    rows = st.eligible_labelled(labelled(spark, base))
    is_test = st.test_membership("sample_id", seed, TEST_FRACTION)
    return rows.filter(~is_test), rows.filter(is_test)


def train_classifier(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> tuple[PipelineModel, DataFrame]:
    """(model fitted on the train part, held-out test rows)."""
    train, test = _split(spark, base, seed)
    model = st.fit_sentiment(train, stop_word_list(spark, base, "id"))
    return model, test


def train_sentiment_classifier(spark: SparkSession, base: str, model_dir: str | None = None,
                               seed: int = SPLIT_SEED) -> DataFrame:
    """Train on the 70% part, save the model, and report held-out quality per class.

    The model and the split sizes are written below ``model_dir`` (default:
    scratch space): ``model/`` and ``split_sizes/``.
    """
    out = model_dir or scratch_path(spark, "sentiment_model")
    model, test = train_classifier(spark, base, seed)
    st.save_model(model, os.path.join(out, "model"))
    split_labelled_posts(spark, base, seed).write.parquet(os.path.join(out, "split_sizes"))
    scored = st.predict(model, test, text="tweet_text", keep=["sentiment_code"])
    return st.classification_report(scored, "sentiment_code", "predicted_code")


def tune_sentiment_classifier(spark: SparkSession, base: str, model_dir: str | None = None, penalties: Sequence[float] = PENALTIES,
                              folds: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """Choose the classifier's penalty by cross-validation on the train part and refit with it.

    One row for each penalty ``c``: its ``cv_accuracy``, whether it was
    ``chosen`` (the best, the lowest on a tie), and for the chosen one and the
    untuned 1 the ``test_accuracy`` on the held-out part, which has no say in the
    choice. The chosen model is saved in ``model`` below ``model_dir`` (default: scratch space).
    """
    train, test = _split(spark, base, seed)
    words = stop_word_list(spark, base, "id")
    train = materialize(train, "train")
    fold = F.pmod(F.xxhash64(F.lit(seed), F.lit("fold"), "sample_id"), F.lit(folds))
    scores = st.cross_validate(train, fold, folds, penalties, words)
    chosen = min(penalties, key=lambda c: (-(scores[c] or 0), c))
    models = st.fit_penalties(train, sorted({chosen, UNTUNED}), words)
    st.save_model(models[chosen], os.path.join(model_dir or scratch_path(spark, "tuned_classifier"), "model"))
    accuracy = {}
    for c, model in models.items():
        scored = st.predict(model, test, "tweet_text", ["sentiment_code"])
        accuracy[c] = scored.agg(st.accuracy(scored, "sentiment_code", "predicted_code")).first()[0]
    rows = [(float(c), scores[c], c == chosen, accuracy.get(c)) for c in penalties]
    return spark.createDataFrame(rows, "c double, cv_accuracy double, chosen boolean, test_accuracy double")


def sentiment_model(spark: SparkSession, base: str, model_path: str | None = None) -> PipelineModel:
    """A saved model when ``model_path`` holds one, else one trained on the labelled posts."""
    if model_path and path_exists(spark, model_path):
        return st.load_model(model_path)
    model, _ = train_classifier(spark, base)
    if model_path:
        st.save_model(model, model_path)
    return model


def predict_sentiment(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Class name of every stored post's raw text under the trained classifier."""
    model = sentiment_model(spark, base, model_path)
    posts = read_table(spark, base, "post_archive").select("post_id", "raw_text")
    return st.predict(model, posts, text="raw_text", keep=["post_id", "raw_text"]).drop("predicted_code")


def sentiment_model_shift(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """How many stored posts a newly trained classifier moves from each class to each class."""
    posts = read_table(spark, base, "post_archive").select("raw_text", F.col("sentiment").alias("stored"))
    moved = st.predict(sentiment_model(spark, base, model_path), posts, text="raw_text", keep=["stored"])
    counts = moved.groupBy("stored", F.col("sentiment").alias("predicted")).agg(F.count("*").alias("posts"))
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("stored")))
