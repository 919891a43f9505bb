"""A segment whose posts have no tokens gets its row, and the others are fitted all the same."""

from __future__ import annotations

from kabar.operators import corpus
from kabar.plans import topic_models


def test_segment_without_terms(spark, monkeypatch):
    # Made-up posts.
    posts = [("full", i, str(i), ["kopi", "susu", "gula"][i % 2:] * 3) for i in range(12)] + [("blank", 50 + i, str(i), []) for i in range(3)]
    corpora = spark.createDataFrame(posts, "segment string, doc_id long, post_id string, tokens array<string>")
    dictionary = corpus.build_dictionary(corpora, by=["segment"])
    monkeypatch.setattr(topic_models, "segment_inputs", lambda *_: (corpora, dictionary))
    rows = {r.segment: r for r in topic_models.topics_by_sentiment(spark, "").collect()}
    assert (rows["blank"].docs, rows["blank"].terms, rows["blank"].coherence) == (3, 0, None)
    assert (rows["full"].docs, rows["full"].terms) == (12, 3) and rows["full"].coherence is not None
    held_out = {r.segment: r for r in topic_models.held_out_perplexity(spark, "").collect()}
    assert held_out["blank"].perplexity is None and held_out["blank"].train_docs + held_out["blank"].test_docs == 3
    assert held_out["full"].perplexity > 1
