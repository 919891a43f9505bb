"""Phrase counting, scoring and greedy merging, against direct Python versions."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from kabar.operators import phrases as ph


def greedy_merge(tokens, phrases):
    out, i = [], 0
    while i < len(tokens):
        if i + 1 < len(tokens) and (tokens[i], tokens[i + 1]) in phrases:
            out.append(tokens[i] + "_" + tokens[i + 1])
            i += 2
        else:
            out.append(tokens[i])
            i += 1
    return out


def _corpus(spark, docs):
    rows = [(i, "c", f"p{i}", d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "doc_id long, sentiment string, post_id string, tokens array<string>")


def _phrases(spark, pairs):
    return spark.createDataFrame([("c", a, b) for a, b in pairs], "sentiment string, w1 string, w2 string")


def _merged(spark, docs, pairs):
    out = ph.apply_phrases(_corpus(spark, docs), _phrases(spark, pairs), keep=["post_id"])
    return [r.tokens for r in out.orderBy("doc_id").collect()]


def test_merge_examples(spark):
    docs = [["a", "b", "c"], ["x", "b", "c"], ["a", "a", "a"], ["a", "a", "a", "a", "b", "c"], [], ["a"]]
    got = _merged(spark, docs, [("a", "b"), ("b", "c"), ("a", "a")])
    assert got == [["a_b", "c"], ["x", "b_c"], ["a_a", "a"], ["a_a", "a_a", "b_c"], [], ["a"]]


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_merge_matches_greedy_scan(spark, seed):
    rnd = random.Random(seed)
    alphabet = ["a", "b", "c", "d"]
    docs = [[rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))] for _ in range(30)]
    pairs = {(rnd.choice(alphabet), rnd.choice(alphabet)) for _ in range(5)}
    want = [greedy_merge(d, pairs) for d in docs]
    assert _merged(spark, docs, sorted(pairs)) == want


def test_score_example(spark):
    docs = [["aa", "bb"]] * 3 + [["aa", "cc"]]
    counts = ph.phrase_counts(_corpus(spark, docs))
    scored = ph.fit_phrases(counts, min_count=1, threshold=-1.0)
    got = {(r.w1, r.w2): round(r.score, 6) for r in scored.collect()}
    assert got == {("aa", "bb"): 0.833333, ("aa", "cc"): 0.0}


def test_counts_do_not_span_documents(spark):
    counts = ph.phrase_counts(_corpus(spark, [["a", "b"], ["c"], []]))
    rows = {(r.w1, r.w2, r.n) for r in counts.collect()}
    assert rows == {("a", None, 1), ("b", None, 1), ("c", None, 1), ("a", "b", 1)}
