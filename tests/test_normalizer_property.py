"""The training normaliser: worked examples, and laws that hold for any text.

All texts are made up for the tests.
"""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kabar.functions import text as tx

PIECES = ["a", "A", "b", "x", "D", "p", ":", ";", "-", "'", '"', ",", "(", ")", "<3", " ", "\t", "@", "#", "www.", "http://", "é", "1", "_", "oo", "OO"]


def normalize(spark, texts, stop=()):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r[0] for r in df.orderBy("i").select(tx.normalize_training_text("t", list(stop))).collect()]


@pytest.mark.parametrize("text, words", [
    ("bagus :) sekali", ["bagus", "EMO", "POS", "sekali"]),
    ("aduh :( hujan", ["aduh", "EMO", "NEG", "hujan"]),
    ("lihat https://contoh.example/a?b=1 ya", ["lihat", "URL", "ya"]),
    ("@kawan halo #pagi", ["halo", "pagi"]),
    ("mantaaaaap", ["mantaap"]),
    ("harga 25.000, murah!", ["harga", "murah"]),
])
def test_worked_examples(spark, text, words):
    assert normalize(spark, [text])[0].split() == words


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=25).map("".join), min_size=20, max_size=20))
def test_laws(spark, texts):
    found = normalize(spark, texts, ["ab", "x"])
    assert all(re.fullmatch("[a-zA-Z ]*", t) for t in found)
    assert not any(re.search(r"([a-zA-Z])\1\1", t) for t in found)
    assert not any({"ab", "x"} & set(t.split()) for t in found)
