"""The relay chain and the topic timeline agree with plain counts over the same tables."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from kabar.operators import counts
from kabar.plans import live, topic_models, topics
from kabar.streaming import monitor


def test_relay_counts_every_line_once_also_after_a_restart(spark, small, tmp_path):
    out, model = str(tmp_path / "relay"), str(tmp_path / "model")
    lines = live.export_clean_lines(spark, small)
    want = [tuple(r) for r in counts.top_words(counts.word_counts(lines, "value"), 10).orderBy("rank").collect()]
    for _ in range(2):
        got = live.relay_monitor(spark, small, out, model)
        assert [tuple(r) for r in got.orderBy("rank").collect()] == want
        classes = monitor.current_counts(spark, os.path.join(out, "classes"), ["sentiment"], "posts")
        assert classes.agg(F.sum("posts")).first()[0] == lines.count()


def test_timeline_holds_every_post_of_each_day(spark, small, tmp_path):
    rows = topic_models.topic_timeline(spark, small, out_dir=str(tmp_path)).collect()
    posts = spark.read.parquet(os.path.join(small, "post_archive.parquet"))
    want = {(r.sentiment[:3], str(r.day)): r["count"] for r in
            posts.groupBy("sentiment", F.to_date("created_at").alias("day")).count().collect()}
    days, shares = {}, {}
    for r in rows:
        key = (r.segment, str(r.day))
        days[key] = days.get(key, 0) + r.posts
        shares[key] = shares.get(key, 0) + r.share
        assert r.topic is None or 0 <= r.topic < 10
    for (segment, day), n in days.items():
        assert n == want[(segment[-3:], day)]
        assert abs(shares[(segment, day)] - 1) < 1e-9
    assert len(days) == 2 * len(want)
    terms = spark.read.parquet(str(tmp_path / "topic_terms"))
    assert terms.groupBy("segment", "topic").count().filter("count > 10").count() == 0


def test_topics_across_sentiments_count_every_post(spark, small, tmp_path):
    rows = topic_models.topics_across_sentiments(spark, small, out_dir=str(tmp_path)).collect()
    per_class, share = Counter(), Counter()
    for r in rows:
        per_class[r.sentiment] += r.posts
        share[r.topic] += r.share
    posts = spark.read.parquet(os.path.join(small, "post_archive.parquet"))
    assert per_class == {r.sentiment: r["count"] for r in posts.groupBy("sentiment").count().collect()}
    assert all(abs(s - 1) < 1e-9 for s in share.values())
    wordless = topics.archive_tokens(spark, small).filter(F.size("tokens") == 0).count()
    assert sum(r.posts for r in rows if r.topic is None) == wordless
    terms = spark.read.parquet(str(tmp_path / "topic_terms"))
    assert terms.groupBy("topic").count().filter("count != 10").count() == 0
