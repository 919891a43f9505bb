"""Topic-explorer tables: keyed by model they equal the single-model tables, and obey their laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kabar.operators import topic_view as tv


def _model(spark):
    phi = [(0, "a", 0.5), (0, "b", 0.3), (0, "c", 0.2), (1, "a", 0.1), (1, "b", 0.2), (1, "c", 0.7)]
    theta = [(1, 0, 0.9), (1, 1, 0.1), (2, 0, 0.2), (2, 1, 0.8), (3, 0, 0.5), (3, 1, 0.5)]
    lengths = [(1, 10), (2, 30), (3, 0)]
    return (spark.createDataFrame(phi, "topic int, term string, weight double"),
            spark.createDataFrame(theta, "doc_id long, topic int, prob double"),
            spark.createDataFrame(lengths, "doc_id long, length long"))


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_keyed_tables_equal_single_model(spark):
    phi, theta, lengths = _model(spark)
    prev = tv.topic_prevalence(theta, lengths)
    assert abs(sum(r.prevalence for r in prev.collect()) - 1.0) < 1e-12
    keyed = [df.withColumn("segment", F.lit(s)) for df in (phi, theta, lengths) for s in ("x", "y")]
    kphi, ktheta, klengths = keyed[0].unionByName(keyed[1]), keyed[2].unionByName(keyed[3]), \
        keyed[4].unionByName(keyed[5])
    kprev = tv.topic_prevalence(ktheta, klengths, model_cols=("segment",))
    for seg in ("x", "y"):
        assert _rows(kprev.filter(F.col("segment") == seg), ["topic", "prevalence"]) == \
            _rows(prev, ["topic", "prevalence"])
        sal = tv.term_saliency(kphi, kprev, 3, model_cols=("segment",)).filter(F.col("segment") == seg)
        assert _rows(sal, ["rank", "term", "saliency"]) == \
            _rows(tv.term_saliency(phi, prev, 3), ["rank", "term", "saliency"])
        rel = tv.term_relevance(kphi, kprev, 0.6, 3, model_cols=("segment",)).filter(F.col("segment") == seg)
        assert _rows(rel, ["topic", "rank", "term", "relevance", "share"]) == \
            _rows(tv.term_relevance(phi, prev, 0.6, 3), ["topic", "rank", "term", "relevance", "share"])


def test_distances_and_relevance_values(spark):
    phi, theta, lengths = _model(spark)
    js = tv.topic_distances(phi).first()
    p, q = [0.5, 0.3, 0.2], [0.1, 0.2, 0.7]
    m = [(a + b) / 2 for a, b in zip(p, q)]
    want = 0.5 * sum(a * math.log(a / c) for a, c in zip(p, m)) + 0.5 * sum(b * math.log(b / c) for b, c in zip(q, m))
    assert (js.topic_a, js.topic_b) == (0, 1) and abs(js.js - want) < 1e-12 and 0 <= js.js <= math.log(2)
    prev = {r.topic: r.prevalence for r in tv.topic_prevalence(theta, lengths).collect()}
    assert abs(prev[0] - (0.9 * 10 + 0.2 * 30) / 40) < 1e-12
