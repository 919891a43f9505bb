"""Many topic models fitted together: against a plain fit of one document at a time, Spark ML, and laws of the grid jobs."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from kabar.operators import corpus as cp
from kabar.operators import lda

THEMES = [["kopi", "susu", "gula", "teh"], ["bola", "gol", "liga", "wasit"], ["hujan", "banjir", "awan", "angin"]]


@pytest.fixture(scope="module")
def corpora(spark):
    # Made-up posts, each on one of three themes, in two segments of different size.
    pick = random.Random(1)
    rows = [(s, i, str(i), [pick.choice(THEMES[i % 3]) for _ in range(pick.randint(1, 12))]) for s, n in (("big", 120), ("small", 30)) for i in range(n)]
    rows += [("big", 900, "900", []), ("blank", 901, "901", [])]
    return spark.createDataFrame(rows, "segment string, doc_id long, post_id string, tokens array<string>").cache()


@pytest.fixture(scope="module")
def dictionary(corpora):
    return cp.build_dictionary(corpora, by=["segment"]).cache()


def digamma(x):
    return math.log(x + 40) - 0.5 / (x + 40) - 1 / (12 * (x + 40) ** 2) - sum(1 / (x + i) for i in range(40))


def test_only_the_last_weights_are_kept(spark):
    from kabar.session import Rewritten

    table = Rewritten("numbers")
    first = table.write(spark.range(3))
    folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
    assert os.path.exists(folder)
    assert table.write(first.selectExpr("id + 1 as id")).agg({"id": "sum"}).first()[0] == 6 and not os.path.exists(folder)


def test_explorer_tables_need_no_model_on_the_driver(spark, corpora, dictionary, monkeypatch):
    from kabar.plans import topic_models

    def refuse(*_):
        raise AssertionError("a model whose matrix is kept on the driver")

    monkeypatch.setattr(lda, "fit_lda", refuse)
    monkeypatch.setattr(topic_models, "PASSES", 2)
    monkeypatch.setattr(topic_models, "segment_inputs", lambda *_: (corpora, dictionary))
    m = topic_models.segment_model_tables(spark, "", 3)
    shares = {(r.segment, r.topic): r[2] for r in m["phi"].groupBy("segment", "topic").agg({"weight": "sum"}).collect()}
    assert shares == pytest.approx({(s, t): 1 for s in ("big", "small") for t in range(3)})
    assert sum(r.prob for r in m["theta"].collect()) == pytest.approx(150)
    assert len(topic_models.segment_topic_summary(spark, "", 3, n=5).collect()) == 2 * 3 * 5
