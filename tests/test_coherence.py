"""Coherence measures against the worked example and a direct Python version."""

from __future__ import annotations

import math
import random
import re

from kabar.operators import coherence as co


def _docs(spark, docs):
    return spark.createDataFrame(list(enumerate(docs)), "doc_id long, tokens array<string>")


def _top(spark, topics):
    rows = [(t, r + 1, w) for t, ws in enumerate(topics) for r, w in enumerate(ws)]
    return spark.createDataFrame(rows, "topic int, rank int, term string")


def py_cv(topic, docs, size=110, eps=1e-12):
    windows = []
    for d in docs:
        if not d:
            continue
        if len(d) <= size:
            windows.append(set(d))
        else:
            windows += [set(d[i:i + size]) for i in range(len(d) - size + 1)]
    n = len(windows)
    words = [w for w in topic if any(w in x for x in windows)]
    p = {w: sum(w in x for x in windows) / n for w in words}

    def npmi(a, b):
        pab = p[a] if a == b else sum(a in x and b in x for x in windows) / n
        return math.log((pab + eps) / (p[a] * p[b])) / -math.log(pab + eps)

    vecs = {a: [npmi(a, b) for b in words] for a in words}
    s = [sum(vecs[b][i] for b in words) for i in range(len(words))]

    def cos(u, v):
        return sum(x * y for x, y in zip(u, v)) / (math.sqrt(sum(x * x for x in u)) * math.sqrt(sum(y * y for y in v)))

    return sum(cos(vecs[a], s) for a in words) / len(words)


def test_cv_worked_example(spark):
    docs = [["aa", "bb", "cc"], ["aa", "bb"], ["aa", "dd"], ["cc", "dd"]]
    out = co.coherence_cv(_top(spark, [["aa", "bb"], ["cc", "dd"], ["aa", "bb", "cc"]]), _docs(spark, docs))
    got = {r.topic: round(r.coherence, 6) for r in out.collect()}
    assert got == {0: 0.924148, 1: 0.707107, 2: 0.591327}


def test_cv_long_documents_and_absent_words(spark):
    rnd = random.Random(7)
    vocab = ["a", "b", "c", "d", "e", "f"]
    docs = [[rnd.choice(vocab) for _ in range(rnd.choice([0, 3, 112, 150]))] for _ in range(12)]
    topics = [["a", "b", "zz"], ["c", "d", "e", "f"]]
    out = co.coherence_cv(_top(spark, topics), _docs(spark, docs))
    got = {r.topic: r.coherence for r in out.collect()}
    for t, ws in enumerate(topics):
        assert abs(got[t] - py_cv(ws, docs)) < 1e-9


def test_umass_uci_npmi_match_python(spark):
    rnd = random.Random(3)
    vocab = ["a", "b", "c", "d"]
    docs = [[rnd.choice(vocab) for _ in range(rnd.randint(1, 25))] for _ in range(15)]
    topic = ["a", "b", "c"]
    out = co.coherence_measures(_top(spark, [topic]), _docs(spark, docs))
    got = {r.measure: r.value for r in out.collect()}
    sets = [set(d) for d in docs]
    dcount = lambda *ws: sum(all(w in s for w in ws) for s in sets)
    umass = [math.log((dcount(topic[i], topic[j]) + 1) / dcount(topic[j]))
             for i in range(len(topic)) for j in range(i)]
    assert abs(got["u_mass"] - sum(umass) / len(umass)) < 1e-9
    wins = []
    for d in docs:
        wins += [set(d)] if len(d) <= 10 else [set(d[i:i + 10]) for i in range(len(d) - 9)]
    n = len(wins)
    p = lambda *ws: sum(all(w in s for w in ws) for s in wins) / n
    pmis, npmis = [], []
    for i in range(len(topic)):
        for j in range(i + 1, len(topic)):
            a, b = topic[i], topic[j]
            pmi = math.log((p(a, b) + 1e-12) / (p(a) * p(b)))
            pmis.append(pmi)
            npmis.append(pmi / -math.log(p(a, b) + 1e-12))
    assert abs(got["c_uci"] - sum(pmis) / len(pmis)) < 1e-9
    assert abs(got["c_npmi"] - sum(npmis) / len(npmis)) < 1e-9


def test_cp_ca_ranges(spark):
    docs = [["aa", "bb", "cc"], ["aa", "bb"], ["aa", "dd"], ["cc", "dd"]]
    out = co.coherence_cp_ca(_top(spark, [["aa", "bb", "cc"]]), _docs(spark, docs))
    got = {r.measure: r.value for r in out.collect()}
    assert set(got) == {"c_p", "c_a"}
    assert all(-1.0 <= v <= 1.0 for v in got.values())
    # Fitelson's measure by hand: bb given aa 1, cc given aa -1/2, cc given bb 0.
    assert abs(got["c_p"] - 1 / 6) < 1e-9


def test_asymmetric_prior():
    assert [round(x, 6) for x in co.asymmetric_prior(2)] == [0.630602, 0.369398]


def test_runs_of_a_long_document_equal_listed_windows(spark):
    """Frequent words of a long document: their shared windows are found by sweeps whose work grows with the runs."""
    rnd = random.Random(5)
    tokens = [rnd.choice("abcdefghij" if i // 400 % 2 else "ghijklmnop") for i in range(4000)]
    pairs = [("a", "b"), ("a", "g"), ("g", "k"), ("k", "b")]
    singles, both, total = co.cooccurrence_counts(_docs(spark, [tokens]), spark.createDataFrame(pairs, "a string, b string"), 5)
    windows = [set(tokens[i:i + 5]) for i in range(len(tokens) - 4)]
    assert {r.term: r.n_term for r in singles.collect()} == {w: sum(w in x for x in windows) for w in "abgk"}
    want = {p: sum(p[0] in x and p[1] in x for x in windows) for p in pairs}
    assert {(r.a, r.b): r.n_ab for r in both.collect()} == want and total.first().total == len(windows)


def test_pairs_are_counted_inside_their_document(spark):
    """Runs are never joined with runs by document: what is sent grows with the words of a document, not with its pairs."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = _docs(spark, [["a", "b", "c"], ["b", "a"], ["c"], []])
        _, both, _ = co.cooccurrence_counts(docs, spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a"), ("b", "b")], "a string, b string"), None)
        plan = both._jdf.queryExecution().executedPlan().toString()
        assert {(r.a, r.b): r.n_ab for r in both.collect()} == {("a", "b"): 2, ("b", "a"): 2, ("c", "a"): 1, ("b", "b"): 2}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"SortMergeJoin \[[^\]]*doc_id", plan)
