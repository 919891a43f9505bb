"""Topic models: Spark ML's online variational Bayes LDA over bag-of-words vectors.

Settings follow Hoffman, Blei and Bach (2010) as used for tuning grids:
priors stay fixed (``optimizeDocConcentration=False``), learning offset 1.0,
decay 0.5, and ``passes`` full passes over the corpus (``subsamplingRate``
1.0, one mini-batch per iteration; large corpora can lower the rate and the
iteration count grows to keep the number of passes).

Priors are text: a number for every topic, ``symmetric`` (1/k) or, for the
document prior only, ``asymmetric`` (1/(i + sqrt(k)) scaled to sum 1).

The k x V topic matrix lives on the driver in Spark ML, so driver memory bounds
the vocabulary of one model; :mod:`kabar.operators.topic_fits` has no such bound
and fits many settings at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabar.operators.coherence import asymmetric_prior


def doc_prior(alpha: str | float, k: int) -> list[float]:
    """Document-topic prior vector for ``k`` topics."""
    if isinstance(alpha, str):
        if alpha == "symmetric":
            return [1.0 / k] * k
        if alpha == "asymmetric":
            return asymmetric_prior(k)
        alpha = float(alpha)
    return [float(alpha)] * k


def term_prior(beta: str | float, k: int) -> float:
    """Topic-term prior for ``k`` topics."""
    if isinstance(beta, str):
        if beta == "symmetric":
            return 1.0 / k
        beta = float(beta)
    return float(beta)


def vocabulary(dictionary: DataFrame) -> list[str]:
    """Terms of one dictionary in ``term_id`` order (ids run 0..V-1)."""
    return [r[0] for r in dictionary.select("term", "term_id").orderBy("term_id").collect()]


def corpus_vectors(corpus: DataFrame, terms: Sequence[str], tokens: str = "tokens",
                   features: str = "features") -> DataFrame:
    """Sparse term-count vectors whose index is the dictionary ``term_id``."""
    model = CountVectorizerModel.from_vocabulary(list(terms), inputCol=tokens, outputCol=features)
    return model.transform(corpus)


def lda_estimator(k: int, alpha: str | float = "symmetric", beta: str | float = "symmetric",
                  passes: int = 10, seed: int = 100, subsampling_rate: float = 1.0,
                  features: str = "features") -> LDA:
    """An online-LDA estimator with fixed priors and the given number of passes."""
    return LDA(
        k=k,
        optimizer="online",
        maxIter=max(1, math.ceil(passes / subsampling_rate)),
        subsamplingRate=subsampling_rate,
        learningOffset=1.0,
        learningDecay=0.5,
        optimizeDocConcentration=False,
        docConcentration=doc_prior(alpha, k),
        topicConcentration=term_prior(beta, k),
        seed=seed,
        featuresCol=features,
        topicDistributionCol="topic_distribution",
    )


def fit_lda(vectors: DataFrame, k: int, alpha: str | float = "symmetric", beta: str | float = "symmetric",
            passes: int = 10, seed: int = 100, subsampling_rate: float = 1.0) -> LocalLDAModel:
    """Fit one topic model on a DataFrame of ``features`` vectors."""
    return lda_estimator(k, alpha, beta, passes, seed, subsampling_rate).fit(vectors)


def topic_terms(model: LocalLDAModel, dictionary: DataFrame, n: int = 10) -> DataFrame:
    """Each topic's ``n`` highest-weight terms: ``topic, rank, term, weight`` (weights are shares)."""
    described = model.describeTopics(n).select(
        "topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"))
    described = described.select(
        F.col("topic").cast("int").alias("topic"), (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("tw.termIndices").cast("int").alias("term_id"), F.col("tw.termWeights").alias("weight"))
    return described.join(dictionary.select("term_id", "term"), on="term_id") \
                    .select("topic", "rank", "term", "weight")


def document_topics(model: LocalLDAModel, vectors: DataFrame, keep: Sequence[str] = ("doc_id",),
                    min_prob: float = 0.01) -> DataFrame:
    """Topic mixture rows ``*keep, topic, prob`` with ``prob >= min_prob``.

    An empty document has an all-zero mixture and so gives no rows.
    """
    mixed = model.transform(vectors).select(
        *keep, F.posexplode(vector_to_array("topic_distribution")).alias("topic", "prob"))
    return mixed.filter(F.col("prob") >= min_prob).withColumn("topic", F.col("topic").cast("int"))


def persist(df: DataFrame) -> DataFrame:
    """Keep an iteratively scanned input in memory, spilling to disk when needed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
