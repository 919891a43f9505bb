"""Jobs over saved topic-model grid scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kabar.operators import tuning
from kabar.schemas import GRID_SCORES
from kabar.sources.tables import read_table


def load_grid_scores(spark: SparkSession, base: str) -> DataFrame:
    """Saved grid rows with priors as normalised text and NaN coherence as null."""
    raw = read_table(spark, base, "grid_scores").select(*GRID_SCORES.fieldNames())
    return tuning.load_grid_scores(raw).select(
        "run_id", "segment", "topics", "alpha", "beta", "coherence", "scored_at")


def best_params(spark: SparkSession, base: str) -> DataFrame:
    """Highest-coherence setting of each segment over all saved runs."""
    return tuning.best_params(load_grid_scores(spark, base))


def coherence_curve(spark: SparkSession, base: str) -> DataFrame:
    """Topic-count and coherence points of each run and segment, by coherence ascending."""
    return tuning.coherence_curve(load_grid_scores(spark, base))


def coherence_by_k(spark: SparkSession, base: str, alpha: str = "0.01", beta: str = "0.91") -> DataFrame:
    """Coherence against topic count at fixed priors, with the gain per step."""
    return tuning.coherence_by_k(load_grid_scores(spark, base), alpha, beta)


def coherence_bands(spark: SparkSession, base: str) -> DataFrame:
    """Scored models per segment in each verbal coherence grade."""
    return tuning.coherence_bands(load_grid_scores(spark, base))
