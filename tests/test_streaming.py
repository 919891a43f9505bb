"""Streaming jobs equal their batch answers over several micro-batches and a restart."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from kabar.operators import counts
from kabar.operators import sentiment as st
from kabar.sources.streams import read_stream, run_to_end
from kabar.streaming import ingest, monitor


def _split_table(spark, src, folder, parts):
    """Write the table as ``parts`` parquet files; returns the stream schema."""
    pdf = pd.read_parquet(src)
    os.makedirs(folder, exist_ok=True)
    chunk = (len(pdf) + parts - 1) // parts
    for i in range(parts):
        pdf.iloc[i * chunk:(i + 1) * chunk].to_parquet(os.path.join(folder, f"part-{i}.parquet"))
    return spark.read.parquet(src).schema


@pytest.mark.parametrize("update_parts", [64, 2])
def test_running_counts_survive_restart(spark, small, tmp_path, monkeypatch, update_parts):
    monkeypatch.setattr(monitor, "UPDATE_PARTS", update_parts)
    src = os.path.join(small, "post_archive.parquet")
    first = tmp_path / "in1"
    schema = _split_table(spark, src, str(first), 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    files = sorted(os.listdir(first))
    live = tmp_path / "live"
    live.mkdir()
    for f in files[:2]:
        os.link(first / f, live / f)
    stream = read_stream(spark, str(live), schema, max_files_per_trigger=1)
    run_to_end(monitor.running_word_counts(stream, out, ck))
    for f in files[2:]:
        os.link(first / f, live / f)
    stream = read_stream(spark, str(live), schema, max_files_per_trigger=1)
    run_to_end(monitor.running_word_counts(stream, out, ck))
    got = sorted(tuple(r) for r in monitor.current_counts(spark, out, ["word"], "word_count").collect())
    want = sorted(tuple(r) for r in counts.word_counts(spark.read.parquet(src)).collect())
    assert got == want
    # With two parts, the third batch merges what the first two wrote.
    parts = {r.part for r in spark.read.parquet(out).select("part").distinct().collect()}
    assert parts == ({0, 1, 2, 3} if update_parts == 64 else {0, 1, -2})


def test_top_words_and_history_follow_batches(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(monitor, "UPDATE_PARTS", 2)
    src = os.path.join(small, "post_archive.parquet")
    schema = _split_table(spark, src, str(tmp_path / "in"), 6)
    stream = read_stream(spark, str(tmp_path / "in"), schema, max_files_per_trigger=1)
    top = monitor.start_top_words(stream, str(tmp_path / "top"), str(tmp_path / "ck1"), 10, trigger=None)
    hist = monitor.start_sentiment_history(stream, str(tmp_path / "hist"), str(tmp_path / "ck2"), trigger=None)
    run_to_end(top)
    run_to_end(hist)
    batch = spark.read.parquet(src)
    want = [tuple(r) for r in counts.top_words(counts.word_counts(batch), 10).orderBy("rank").collect()]
    got = [tuple(r) for r in monitor.published_top_words(spark, str(tmp_path / "top")).orderBy("rank").collect()]
    assert got == want
    assert sorted(p.name for p in (tmp_path / "top").glob("part=*")) == ["part=0", "part=1"]
    rows = monitor.sentiment_history(spark, str(tmp_path / "hist")).orderBy("batch_id").collect()
    assert [r.batch_id for r in rows] == [0, 1, 2, 3, 4, 5]
    assert {p.name for p in (tmp_path / "hist").glob("part=*")} == {"part=0", "part=1", "part=-1", "part=-2"}
    for a, b in zip(rows, rows[1:]):
        assert a.negatif <= b.negatif and a.netral <= b.netral and a.positif <= b.positif and a.ts <= b.ts
    totals = counts.sentiment_totals_wide(batch).first()
    assert (rows[-1].negatif, rows[-1].netral, rows[-1].positif) == tuple(totals)


def test_ingest_stream_equals_batch(spark, small, tmp_path):
    labelled = spark.read.parquet(os.path.join(small, "labelled_posts.parquet"))
    model = st.fit_sentiment(st.eligible_labelled(labelled), ["yang", "dan"])
    src = os.path.join(small, "post_feed.parquet")
    schema = _split_table(spark, src, str(tmp_path / "feed"), 3)
    stream = read_stream(spark, str(tmp_path / "feed"), schema, max_files_per_trigger=1)
    queries = ingest.start_ingest(stream, model, ["yang", "dan"], str(tmp_path / "out"), str(tmp_path / "ck"),
                                  trigger=None)
    for q in queries.values():
        run_to_end(q)
    batch_in = spark.read.parquet(src)
    want = sorted(tuple(r) for r in ingest.classified_posts(batch_in, model, ["yang", "dan"]).collect())
    got = sorted(tuple(r) for r in ingest.read_posts_output(spark, str(tmp_path / "out")).collect())
    assert got == want
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine")).count()
    lines = spark.read.text(str(tmp_path / "out" / "lines")).count()
    assert len(got) + rejected == batch_in.count() and lines == len(got)


def test_ingest_restart_neither_loses_nor_doubles(spark, small, tmp_path):
    labelled = spark.read.parquet(os.path.join(small, "labelled_posts.parquet"))
    model = st.fit_sentiment(st.eligible_labelled(labelled), [])
    src = os.path.join(small, "post_feed.parquet")
    staged = tmp_path / "staged"
    schema = _split_table(spark, src, str(staged), 3)
    live = tmp_path / "live"
    live.mkdir()
    files = sorted(os.listdir(staged))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for step in (files[:2], files[2:]):
        for f in step:
            os.link(staged / f, live / f)
        stream = read_stream(spark, str(live), schema, max_files_per_trigger=1)
        for q in ingest.start_ingest(stream, model, [], out, ck, trigger=None).values():
            run_to_end(q)
    want = sorted(tuple(r) for r in ingest.classified_posts(spark.read.parquet(src), model, []).collect())
    got = sorted(tuple(r) for r in ingest.read_posts_output(spark, out).collect())
    assert got == want
