"""Exact search against comparing every query with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kabar.llm import metric_tree, queries


def plain(rows, k):
    good = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and np.isfinite(x) for x in v):
            good[i] = max(good.get(i, v), v)
    out = set()
    for q, v in good.items():
        if q % 3 == 0:
            scores = sorted((-sum(int(a) * int(b) for a, b in zip(v, w)), i) for i, w in good.items() if i != q)
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("node_rows, max_nodes", [(40, 5), (1 << 17, 1024)])
def test_equals_all_comparisons(spark, node_rows, max_nodes):
    pick = np.random.default_rng(2)
    centres = pick.integers(-60, 60, (5, 6))
    rows = [(i, [float(x) for x in centres[i % 5] + pick.integers(-4, 5, 6)]) for i in range(300)]
    rows += [(i, [1.0, 2.0, 3.0]) for i in range(300, 420)] + [(900, None), (903, []), (906, [1.0, None]), (909, [float("nan")]), (None, [1.0])]
    rows += [(3, rows[3][1]), (6, [-99.0, 5.0])]
    table = spark.createDataFrame([(i, v, 1, 0.5) for i, v in rows], "vec_id long, vector array<double>, node int, floor double").repartition(4)
    found = metric_tree.best_partners(table, F.col("vec_id") % 3 == 0, 7, node_rows, max_nodes, sample_rows=20).collect()
    assert {tuple(r) for r in found} == plain(rows, 7) and len(found) == len(plain(rows, 7))


def test_pages_that_cannot_hold_a_better_score_stay_closed(monkeypatch):
    pick = np.random.default_rng(3)
    vectors = np.repeat(pick.integers(-60, 60, (8, 16)), 100, 0) + pick.integers(-1, 2, (800, 16)).astype(float)
    opened, plain_open = [], metric_tree.MetricNode._open
    monkeypatch.setattr(metric_tree.MetricNode, "_open", staticmethod(lambda page, rows, *a: opened.append(len(rows)) or plain_open(page, rows, *a)))
    node = metric_tree.MetricNode(np.arange(800), vectors, page=50)
    node.search(np.arange(800), vectors, np.full(800, -np.inf), 5)
    assert sum(opened) < 0.4 * 800 * len(node.pages)


def test_few_or_no_vectors(spark, tmp_path):
    table = spark.createDataFrame([(20, [0.5, -0.01]), (1, [0.26, 1.0]), (40, [float("inf"), 0.1])], "vec_id long, embedding array<float>")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert [tuple(r) for r in queries.nearest_vectors(spark, str(tmp_path)).collect()] == [(20, 1, 1, 32 * 16 - 64)]
    none = table.select("vec_id", F.col("embedding").alias("vector")).limit(0)
    assert metric_tree.best_partners(none, F.lit(True)).count() == 0
