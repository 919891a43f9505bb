"""The filter audit against removing documents one order at a time. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from kabar.llm import filter_audit, queries

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def test_popcounts_of_each_bit():
    pick = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 7, 64, 1000):
        words = pick.integers(0, 2**32, n, np.uint32)
        assert (filter_audit.positional_popcount(words) == [(words >> b & 1).sum() for b in range(32)]).all()


def test_all_orders_equal_removing_one_by_one(spark, tmp_path):
    pick = random.Random(4)
    texts = [None, "", " \t ", "A b #", "word " * 250, " ".join(f"w{i}" for i in range(300)), " ".join(f"W{i}" for i in range(300)), "é漢 " * 90]
    docs = [(i, pick.choice(texts), pick.choice(["web", "books", "", None]), 7) for i in range(60)] + [(None, "A b #", "web", 1), (None, None, "web", 1)]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 60, 2)] + [(2, 1, 1), (999, 1, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, label int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    def failed(i, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in docs)
        checks = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  re.search(r"[#$%&*|]", text), earlier]
        return {f for f, bad in zip("ABCDE", checks) if bad}

    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, x in labels if x == 1}
    want, shapley = {}, {}
    for part in {s or "" for _, _, s, _ in docs}:
        rows = [(i, failed(i, t)) for i, t, s, _ in docs if (s or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                want[part, order, step] = [len(left), len(gone), sum(f in r[1] for r in rows) - len(gone), sum(r[1] == {f} for r in rows),
                                           sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone)]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
    found = queries.filter_audit(spark, str(tmp_path)).collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in found} == want and len(found) == len(want)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)


def test_no_documents(spark):
    none, true = spark.createDataFrame([], "doc_id long, text string"), filter_audit.F.lit(True)
    assert filter_audit.audit_filters(none, filter_audit.F.lit("a"), {"A": true}, true, true).count() == 0
