"""Topic-model invariants, feed validation and result files on small built inputs."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from kabar.operators import corpus as cp
from kabar.operators import feed
from kabar.operators import lda


def _planted(spark, seed=5):
    rnd = random.Random(seed)
    vocabs = [[f"{p}{i}" for i in range(10)] for p in ("aa", "bb", "cc")]
    docs = [(d, "s", [rnd.choice(vocabs[d % 3]) for _ in range(20)]) for d in range(60)]
    df = spark.createDataFrame(docs, "doc_id long, segment string, tokens array<string>")
    return df, vocabs


@pytest.mark.parametrize("seed", [100, 1])
def test_planted_topics_are_recovered(spark, seed):
    docs, vocabs = _planted(spark)
    dictionary = cp.build_dictionary(docs).drop("segment")
    vectors = lda.corpus_vectors(docs, lda.vocabulary(dictionary))
    model = lda.fit_lda(vectors, 3, "symmetric", "symmetric", passes=10, seed=seed)
    top = lda.topic_terms(model, dictionary, 10).groupBy("topic").agg(F.collect_set("term").alias("t"))
    found = sorted(sorted(r.t) for r in top.collect())
    assert found == sorted(sorted(v) for v in vocabs)
    mixes = lda.document_topics(model, vectors, min_prob=0.0).groupBy("doc_id").agg(F.sum("prob").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-6 for r in mixes.collect())


def test_priors():
    assert lda.doc_prior("symmetric", 4) == [0.25] * 4
    assert lda.doc_prior("0.31", 2) == [0.31, 0.31]
    assert [round(x, 6) for x in lda.doc_prior("asymmetric", 2)] == [0.630602, 0.369398]
    assert lda.term_prior("symmetric", 5) == 0.2


def test_quarantine_reasons(spark):
    # Made-up feed messages covering each check.
    good_user = {"created_at": "Mon Jan 05 10:00:00 +0000 2015", "location": None, "description": None}
    msgs = [
        (1, json.dumps({"id_str": "1", "created_at": "Fri Dec 27 15:00:21 +0700 2019", "text": "pendek",
                        "extended_tweet": {"full_text": "teks panjang"}, "user": good_user})),
        (2, "{bad"),
        (3, json.dumps({"limit": {"track": 3}})),
        (4, json.dumps({"id_str": "4", "created_at": "junk", "text": "x", "user": good_user})),
        (5, json.dumps({"id_str": "5", "created_at": "Fri Dec 27 08:00:21 +0000 2019", "text": "", "user": good_user})),
        (6, json.dumps({"id_str": "6", "created_at": "Fri Dec 27 08:00:21 +0000 2019", "text": "ok"})),
        (7, json.dumps({"id_str": "7", "created_at": "Fri Dec 27 08:00:21 +0000 2019", "text": "\U0001F600",
                        "user": good_user})),
        (8, "[1, 2]"),
    ]
    df = spark.createDataFrame(msgs, "feed_offset long, payload string")
    accepted, rejected = feed.split_invalid_posts(df)
    reasons = {r.feed_offset: r.reason for r in rejected.collect()}
    assert reasons == {2: "bad_json", 3: "not_a_post", 4: "bad_time", 5: "no_text", 6: "bad_user", 8: "bad_json"}
    ok = {r.feed_offset: r for r in accepted.collect()}
    assert set(ok) == {1, 7}
    assert ok[1].text == "teks panjang" and str(ok[1].created_at) == "2019-12-27 08:00:21"
    stored = {r.post_id: r for r in feed.enrich_posts(accepted, []).collect()}
    assert stored["7"].clean_text == "" and stored["1"].user_location is None


def test_topic_jobs_obey_their_laws(spark, small):
    from kabar.plans import topic_models as tm
    from kabar.plans import topics

    summary = {r.segment: r for r in tm.topics_by_sentiment(spark, small).collect()}
    corpora = topics.segment_corpora(spark, small)
    docs = {r.segment: r[1] for r in corpora.groupBy("segment").count().collect()}
    terms = {r.segment: r[1] for r in corpora.select("segment", F.explode("tokens").alias("t"))
             .distinct().groupBy("segment").count().collect()}
    assert set(summary) == set(docs)
    for seg, r in summary.items():
        assert r.docs == docs[seg] and r.terms == terms[seg]
        assert r.coherence is None or -1.0 <= r.coherence <= 1.0
    perplexity = tm.held_out_perplexity(spark, small).collect()
    for r in perplexity:
        assert r.train_docs + r.test_docs == docs[r.segment]
        assert r.perplexity > 1.0
    refit = tm.refit_best_topics(spark, small).collect()
    by_topic = {}
    for r in refit:
        assert 0.0 < r.weight <= 1.0
        by_topic.setdefault((r.segment, r.topic), []).append((r.rank, r.weight))
    for ranks in by_topic.values():
        weights = [w for _, w in sorted(ranks)]
        assert weights == sorted(weights, reverse=True)
