"""Tables come back from files and from the catalog as they went in."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from kabar.operators.feed import split_invalid_posts
from kabar.plans import live, roundtrips
from kabar.sources.tables import read_table

# Made-up texts with everything that CSV files can spoil.
HARD = ['café, "ok" 😀', ' "', "a\\", "\\\"x\\", "line\r\nbreak\rhere\n", "", None, " x ", "007", "#", '""', ",", "NaN", "null"]


def _rows(df):
    return Counter(map(repr, df.collect()))


@pytest.fixture
def hard(spark, tmp_path):
    rows = [(i, t, i) for i, t in enumerate(HARD)]
    spark.createDataFrame(rows, "sample_id long, tweet_text string, sentiment_code int").write.parquet(str(tmp_path / "labelled_posts.parquet"))
    papers = [(i, 2000, t, t, t, t, t) for i, t in enumerate(HARD)]
    spark.createDataFrame(papers, "paper_id long, year int, title string, event_type string, pdf_name string, abstract string, paper_text string") \
         .write.parquet(str(tmp_path / "papers.parquet"))
    scores = [(t, 2, "0.9099999999999999", "0.10", x) for t in HARD for x in (None, float("nan"), 0.1 + 0.2)]
    spark.createDataFrame(scores, "validation_set string, topics int, alpha string, beta string, coherence double") \
         .write.parquet(str(tmp_path / "grid_scores.parquet"))
    return str(tmp_path)


def test_latin1_csv(spark, hard):
    want = {i: t if t is None else t.encode("latin-1", "replace").decode("latin-1") for i, t in enumerate(HARD)}
    assert {r.sample_id: r.tweet_text for r in roundtrips.labelled_csv_roundtrip(spark, hard).collect()} == want


@pytest.mark.parametrize("job, table", [(roundtrips.papers_csv_roundtrip, "papers"), (roundtrips.tuning_results_roundtrip, "grid_scores")])
def test_csv(spark, hard, small, job, table):
    for base in (hard, small):
        back = job(spark, base)
        assert _rows(back) == _rows(read_table(spark, base, table).select(back.columns))


def test_posts_table(spark, small):
    back = roundtrips.posts_table_roundtrip(spark, small)
    want = read_table(spark, small, "post_archive").select(back.columns).filter("sentiment in ('positif', 'netral', 'negatif')")
    assert _rows(back) == _rows(want)


def test_ingest_appends_to_the_same_table(spark, small, tmp_path):
    feed = read_table(spark, small, "post_feed").orderBy("feed_offset").limit(120)
    base, counts = str(tmp_path / "base"), []
    for table in ("stop_words", "labelled_posts"):
        read_table(spark, small, table).write.parquet(os.path.join(base, f"{table}.parquet"))
    for part in ("feed_offset % 2 = 0", "feed_offset % 2 = 1"):
        feed.filter(part).write.mode("append").parquet(os.path.join(base, "post_feed.parquet"))
        live.ingest_post_feed(spark, base, str(tmp_path / "out"), str(tmp_path / "model"), "appended_posts")
        counts.append(spark.table("appended_posts").count())
    assert 0 < counts[0] < counts[1] == split_invalid_posts(feed)[0].count()
