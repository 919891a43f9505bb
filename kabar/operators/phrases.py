"""Phrase detection: count adjacent pairs, score them, merge accepted pairs.

score(a, b) = (n_ab - min_count) / (n_a * n_b) * V, where V is the number of
distinct words plus distinct pairs of the group; a pair is a phrase when the
score exceeds the threshold.

Merging is greedy left to right without overlap.  Expressed without a loop:
mark each position whose pair (token, next token) is a phrase; inside every
run of consecutive marks the 1st, 3rd, 5th ... mark starts a merge and the
token after a merge start is consumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def phrase_counts(corpus: DataFrame, by: Sequence[str] = ("sentiment",)) -> DataFrame:
    """Word rows (``w2`` null) and adjacent-pair rows with their counts ``n``.

    Tokens are exploded once as (token, next token); one grouping-sets
    aggregate counts words over all positions and pairs over positions that
    have a next token, so the corpus is read and shuffled once.
    """
    t = F.col("tokens")
    nxt = F.concat(F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))), F.array(F.lit(None).cast("string")))
    pos = corpus.select(*by, F.explode(F.arrays_zip(t.alias("w1"), nxt.alias("w2"))).alias("p")) \
                .select(*by, F.col("p.w1").alias("w1"), F.col("p.w2").alias("w2")) \
                .filter(F.col("w1").isNotNull())
    keys = [F.col(b) for b in by]
    counted = pos.groupingSets([[*keys, F.col("w1")], [*keys, F.col("w1"), F.col("w2")]], *keys, "w1", "w2") \
                 .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
    word_level = F.col("_g") == 1  # w2 aggregated away
    return counted.filter(word_level | F.col("w2").isNotNull()).select(
        *by, "w1", F.when(word_level, F.lit(None).cast("string")).otherwise(F.col("w2")).alias("w2"), "n")


def fit_phrases(counts: DataFrame, by: Sequence[str] = ("sentiment",), min_count: int = 5,
                threshold: float = 100.0) -> DataFrame:
    """Pairs scoring above ``threshold``: ``*by, w1, w2, n_pair, score``.

    Only pairs with ``n_ab > min_count`` can score above a non-negative
    threshold, so they are filtered before the joins to the word counts.
    """
    vocab = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("_v"))
    words = counts.filter(F.col("w2").isNull()).select(*by, F.col("w1").alias("_w"), F.col("n").alias("_nw"))
    pairs = counts.filter(F.col("w2").isNotNull())
    if threshold >= 0:
        pairs = pairs.filter(F.col("n") > min_count)
    scored = (pairs
              .join(words.withColumnsRenamed({"_w": "w1", "_nw": "_na"}), on=[*by, "w1"])
              .join(words.withColumnsRenamed({"_w": "w2", "_nw": "_nb"}), on=[*by, "w2"])
              .join(vocab, on=list(by)))
    score = F.try_divide((F.col("n") - F.lit(min_count)).cast("double"),
                         F.col("_na").cast("double") * F.col("_nb").cast("double")) * F.col("_v").cast("double")
    return (scored.select(*by, "w1", "w2", F.col("n").alias("n_pair"), score.alias("score"))
            .filter(F.col("score") > F.lit(float(threshold))))


def apply_phrases(corpus: DataFrame, phrases: DataFrame, by: Sequence[str] = ("sentiment",),
                  doc: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """Merge each document's phrase pairs into ``a_b`` tokens, greedily from the left.

    ``corpus`` has ``doc`` (unique), ``by``, ``keep`` and ``tokens``; ``phrases``
    has ``by, w1, w2``.  Documents without tokens stay, with an empty array.

    Pairs are looked up by a join, so the phrase table may have any size, and
    only positions where a phrase stands go on to the later steps.  The work on
    a document grows in line with its length.
    """
    starts = _merge_starts(corpus, phrases, by, doc).groupBy(doc).agg(F.sort_array(F.collect_list("at")).alias("_starts"))
    tokens = F.coalesce("tokens", F.array().cast("array<string>"))
    return (corpus.select(doc, *by, *keep, tokens.alias("tokens")).join(starts, doc, "left")
            .select(doc, *by, *keep, F.when(F.col("_starts").isNull(), F.col("tokens"))
                    .otherwise(_merge_at(F.col("tokens"), F.col("_starts"))).alias("tokens")))


def _merge_starts(corpus: DataFrame, phrases: DataFrame, by: Sequence[str], doc: str) -> DataFrame:
    """Positions, from 0, at which a merge starts: ``doc, at``."""
    t = F.col("tokens")
    pairs = F.arrays_zip(t.alias("w1"), F.slice(t, 2, F.size(t)).alias("w2"))
    marks = (corpus.filter(F.size(t) > 1).select(doc, *by, F.posexplode(pairs).alias("at", "pair"))
             .select(doc, *by, "at", "pair.w1", "pair.w2")
             .join(phrases.select(*by, "w1", "w2"), [*by, "w1", "w2"], "left_semi"))
    # Consecutive marks share the difference between their position and their number.
    numbered = marks.select(doc, "at", (F.col("at") - F.row_number().over(Window.partitionBy(doc).orderBy("at"))).alias("run"))
    place = F.row_number().over(Window.partitionBy(doc, "run").orderBy("at"))
    return numbered.withColumn("place", place).filter("place % 2 = 1").select(doc, "at")


def _merge_at(tokens: Column, starts: Column) -> Column:
    """``tokens`` with the pair at each of the ascending ``starts`` merged, put together from the slices between them."""
    def piece(start: Column, i: Column) -> Column:
        after = F.when(i == 0, F.lit(0)).otherwise(F.get(starts, i - 1) + 2)
        merged = F.concat_ws("_", F.get(tokens, start), F.get(tokens, start + 1))
        return F.concat(F.slice(tokens, after + 1, start - after), F.array(merged))

    rest = F.slice(tokens, F.element_at(starts, -1) + 3, F.size(tokens))
    return F.concat(F.flatten(F.transform(starts, piece)), rest)
