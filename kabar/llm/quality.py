"""A text-quality classifier on document statistics, trained and applied as Spark jobs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kabar.session import materialize

TOKEN = re.compile(r"\S+")
STATISTICS = ["words", "word_length", "letters", "capitals", "digits", "marks", "stops", "line_words", "distinct", "top_word", "repeated",
              "worst_capitals", "worst_marks", "worst_repeated"]


def _line_statistics(line: str) -> tuple[int, int, int, int, int, int, int, list[str]]:
    words = TOKEN.findall(line)
    packed = "".join(words)
    letters = "".join(filter(str.isalpha, packed))
    capitals = len(letters) - len("".join(filter(str.islower, letters)))
    digits = sum(packed.count(d) for d in "0123456789")
    stops = sum(packed.count(d) for d in ".,;:?'-")
    return len(words), len(packed), len(letters), capitals, digits, stops, sum(a == b for a, b in zip(words, words[1:])), words


def statistics(text: str | None) -> list[float]:
    """The numbers of ``STATISTICS`` for one text; all zero if it has no words.

    Shares of characters and words over the whole text, and the worst shares of
    any line of at least five words, since a good text may hold one bad passage.
    """
    lines = [x for x in map(_line_statistics, (text or "").split("\n")) if x[0]]
    if not lines:
        return [0.0] * len(STATISTICS)
    words, chars, letters, capitals, digits, stops, repeated = (sum(x[k] for x in lines) for k in range(7))
    seen = Counter(w for x in lines for w in x[7])
    worst = [x for x in lines if x[0] >= 5] or lines
    return [np.log1p(words), np.log(chars / words), letters / chars, capitals / max(letters, 1), digits / chars,
            (chars - letters - digits - stops) / chars, stops / words, np.log(words / len(lines)), np.log(words / len(seen)),
            max(seen.values()) / words, repeated / words, max(x[3] / max(x[2], 1) for x in worst),
            max((x[1] - x[2] - x[4] - x[5]) / x[1] for x in worst), max(x[6] / x[0] for x in worst)]


@dataclass
class QualityModel:
    """Random Fourier features of scaled statistics, ridge weights and a calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, numbers: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel, and a constant."""
        scaled = np.clip((numbers - self.mean) / self.scale, -8, 8)
        cosines = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([cosines, np.ones((len(numbers), 1))])

    def score(self, numbers: np.ndarray) -> np.ndarray:
        return np.interp(self.features(numbers) @ self.weights, self.raw, self.calibrated)


def isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising means closest to ``sums / counts``: neighbours that fall are pooled."""
    blocks: list[list[float]] = []
    for total, n in zip(sums, counts):
        blocks.append([total, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + width]
    return np.repeat([total / n for total, n, _ in blocks], [int(width) for *_, width in blocks])


def fold(doc_id: Column) -> Column:
    """One of five folds, the same for every run: the CRC-32 of the id as text, modulo 5."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def _statistics_of(docs: DataFrame) -> DataFrame:
    @F.pandas_udf("array<double>")
    def numbers(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    return docs.select("doc_id", numbers(F.coalesce("text", F.lit(""))).alias("numbers"))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", held_out_fold: int = 0, calibration_fold: int = 1,
                features: int = 256, width: float = 0.03, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Train on all labelled documents outside the held-out fold.

    Each partition adds up its part of the normal equations, and Spark adds up
    the parts, so ``features**2 / 2`` sums reach the driver however many
    documents there are. The calibration fold takes no part in the ridge fit; a
    rising curve over its scores turns them into probabilities. ``width`` is the
    weight of a squared distance in the Gaussian kernel.

    Null labels are ignored. Without any label every score is 0.5.
    """
    known = labels.filter(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
    rows = materialize(_statistics_of(docs).join(known, "doc_id").withColumn("fold", fold(F.col("doc_id")))
                       .filter(F.col("fold") != held_out_fold).drop("doc_id"), "labelled-statistics")
    size = len(STATISTICS)
    moments = rows.agg(*[f(F.get("numbers", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    mean, scale = (np.array([x or 0.0 for x in part]) for part in (moments[:size], moments[size:]))
    random = np.random.default_rng(seed)
    model = QualityModel(mean, np.maximum(scale, 1e-3), random.normal(0, np.sqrt(2 * width), (size, features)),
                         random.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.full(1, 0.5))
    upper = np.triu_indices(features + 1)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["numbers"]))
                total = total + np.concatenate([(z.T @ z)[upper], z.T @ batch["label"].to_numpy()])
        if not np.isscalar(total):
            yield pd.DataFrame({"at": np.arange(len(total)), "part": total})

    fitted = rows.filter(F.col("fold") != calibration_fold)
    sums = fitted.mapInPandas(equations, "at int, part double").groupBy("at").agg(F.sum("part").alias("part")).toPandas()
    if sums.empty:
        return model
    sums = sums.sort_values("at")["part"].to_numpy()
    square = np.zeros((features + 1, features + 1))
    square[upper] = sums[:len(upper[0])]
    square = square + np.triu(square, 1).T
    model.weights = np.linalg.solve(square + ridge * np.eye(features + 1), sums[len(upper[0]):])

    @F.pandas_udf("double")
    def raw_score(numbers: pd.Series) -> pd.Series:
        return pd.Series(model.features(np.stack(numbers)) @ model.weights)

    held = rows.filter(F.col("fold") == calibration_fold).select(F.round(raw_score("numbers"), 3).alias("raw"), "label")
    curve = held.groupBy("raw").agg(F.sum("label").alias("good"), F.count("*").alias("n")).toPandas().sort_values("raw")
    if len(curve):
        rising = isotonic(curve["good"].to_numpy(float), curve["n"].to_numpy(float))
        # Between 0.5 % and 99.5 % the curve decides; the small slope keeps scores of one step in order.
        raw = curve["raw"].to_numpy()
        model.raw, model.calibrated = raw, 0.99 * rising + 0.01 * np.clip(raw, 0, 1)
    else:
        model.raw, model.calibrated = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def quality_of(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good, from 0 to 1. Null and blank texts are scored as texts without words."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(len(texts), -1)))

    return score(F.coalesce(text, F.lit("")))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with :func:`quality_of` each text as ``quality_score``, which replaces a column of that name."""
    return docs.withColumn("quality_score", quality_of(F.col("text"), model))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without texts that score below ``least`` by a classifier trained on ``labels``."""
    return docs.filter(quality_of(F.col("text"), fit_quality(docs, labels)) >= least)
