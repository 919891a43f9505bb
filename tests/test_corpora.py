"""Segment corpora, dictionaries and bags of words against a plain-Python pipeline."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter

import pandas as pd
import pytest

from kabar.operators import corpus as cp
from kabar.plans import topics


def py_tokens(text):
    if text is None:
        return []
    s = "".join(ch for ch in unicodedata.normalize("NFKD", text) if not unicodedata.combining(ch)).lower()
    out, cur = [], ""
    for ch in s + " ":
        if ch.isalpha() or ch == "_":
            cur += ch
        else:
            if cur:
                out.append(cur)
            cur = ""
    return [t for t in out if 2 <= len(t) <= 15 and not t.startswith("_")]


def py_fit(docs_by_class, min_count=5, threshold=100.0):
    phrases = {}
    for cls, docs in docs_by_class.items():
        words = Counter(t for d in docs for t in d)
        pairs = Counter((d[i], d[i + 1]) for d in docs for i in range(len(d) - 1))
        v = len(words) + len(pairs)
        phrases[cls] = {p for p, n in pairs.items()
                        if (n - min_count) / (words[p[0]] * words[p[1]]) * v > threshold}
    return phrases


def py_merge(tokens, phrases):
    out, i = [], 0
    while i < len(tokens):
        if i + 1 < len(tokens) and (tokens[i], tokens[i + 1]) in phrases:
            out.append(tokens[i] + "_" + tokens[i + 1])
            i += 2
        else:
            out.append(tokens[i])
            i += 1
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def expected(folder):
    posts = pd.read_parquet(os.path.join(folder, "post_archive.parquet"))
    rows = [(r.post_id, r.sentiment, py_tokens(r.clean_text)) for r in posts.itertuples()]
    by_class = {}
    for _, s, t in rows:
        by_class.setdefault(s, []).append(t)
    ph1 = py_fit(by_class)
    bi = [(p, s, py_merge(t, ph1[s])) for p, s, t in rows]
    by_class2 = {}
    for _, s, t in bi:
        by_class2.setdefault(s, []).append(t)
    ph2 = py_fit(by_class2)
    tri = [(p, s, py_merge(t, ph2[s])) for p, s, t in bi]
    abbr = topics.CLASS_ABBREVIATIONS
    segs = [(f"sentimen_bi_{abbr[s]}", p, t) for p, s, t in bi if s in abbr] + \
           [(f"sentimen_tri_{abbr[s]}", p, t) for p, s, t in tri if s in abbr]
    return {"bi": bi, "tri": tri, "segments": segs}


def _key(rows):
    return sorted((tuple(x if not isinstance(x, list) else tuple(x) for x in r) for r in rows),
                  key=lambda r: tuple(str(x) for x in r))


def test_tokenize_posts(spark, folder, expected):
    got = topics.tokenize_posts(spark, folder).collect()
    assert len(got) == len(expected["bi"])


def test_segments_match_python(spark, folder, expected):
    levels = topics.phrase_levels(spark, folder)
    got_bi = [(r.post_id, r.sentiment, r.tokens) for r in levels["bi"].collect()]
    got_tri = [(r.post_id, r.sentiment, r.tokens) for r in levels["tri"].collect()]
    assert _key(got_bi) == _key(expected["bi"])
    assert _key(got_tri) == _key(expected["tri"])


def test_dictionary_and_bow_match_python(spark, folder, expected):
    corpora = topics.segment_corpora(spark, folder)
    got_seg = [(r.segment, r.post_id, r.tokens) for r in corpora.collect()]
    assert _key(got_seg) == _key(expected["segments"])
    dictionary = cp.build_dictionary(corpora, by=["segment"])
    want = {}
    for seg, _, toks in expected["segments"]:
        d = want.setdefault(seg, {"cf": Counter(), "df": Counter()})
        d["cf"].update(toks)
        d["df"].update(set(toks))
    want_rows = []
    for seg, d in want.items():
        terms = sorted(d["cf"], key=lambda t: (-d["cf"][t], t))
        want_rows += [(seg, i, t, d["df"][t], d["cf"][t]) for i, t in enumerate(terms)]
    got_rows = [tuple(r) for r in dictionary.collect()]
    assert sorted(got_rows) == sorted(want_rows)
    bow = cp.bag_of_words(corpora, dictionary, keep=["post_id"])
    ids = {(s, t): i for s, i, t, _, _ in want_rows}
    want_bow = Counter()
    for seg, p, toks in expected["segments"]:
        for t, n in Counter(toks).items():
            want_bow[(seg, p, ids[(seg, t)], n)] += 1
    got_bow = Counter((r.segment, r.post_id, r.term_id, r.n) for r in bow.collect())
    assert got_bow == want_bow


def test_rank_within_spreads_over_partitions(spark):
    rows = [("a" if i % 3 else "b", f"t{i:04d}", i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, term string, cf long")
    from pyspark.sql import functions as F
    out = cp.rank_within(df, ["g"], [F.col("cf").desc(), F.col("term")], "rid", partitions=7)
    got = {(r.g, r.term): r.rid for r in out.collect()}
    for g in ("a", "b"):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        assert [got[(g, r[1])] for r in mine] == list(range(len(mine)))


def test_each_document_counts_its_own_terms(spark):
    rows = [("s", 1, ["b", "a", "b", None, "b"]), ("s", 2, []), ("s", 3, None), ("s", 4, ["a"]), ("t", 5, ["b", "c", "c"])]
    docs = spark.createDataFrame(rows, "segment string, doc_id long, tokens array<string>")
    ids = spark.createDataFrame([("s", "a", 0), ("s", "b", 1), ("t", "b", 0), ("t", "c", 1)], "segment string, term string, term_id int")
    bow = cp.bag_of_words(docs, ids)
    assert sorted(tuple(r) for r in bow.collect()) == [("s", 1, 0, 1), ("s", 1, 1, 3), ("s", 4, 0, 1), ("t", 5, 0, 1), ("t", 5, 1, 2)]
    assert "Aggregate" not in bow._jdf.queryExecution().toString()
