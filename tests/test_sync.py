"""The posts table follows its feed whatever the batches, their order, restarts and replays; late posts correct the timeline."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest

from kabar.operators import sentiment as st
from kabar.sources.streams import read_stream, run_to_end
from kabar.streaming import ingest, monitor, sync

SCHEMA = "feed_offset long, payload string"
POST = "post_id string, created_at timestamp, raw_text string, clean_text string, sentiment string, " \
       "user_created_at timestamp, user_location string, user_description string"


@pytest.fixture(scope="module")
def model(spark):
    # Made-up labelled texts of two classes.
    rows = [(i, "buruk jelek", -1) for i in range(5)] + [(9 + i, "bagus hebat", 1) for i in range(5)]
    return st.fit_sentiment(spark.createDataFrame(rows, "sample_id long, tweet_text string, sentiment_code int"))


def _post(post_id: str, text: str, hour: int = 8) -> str:
    """A made-up feed message."""
    user = {"created_at": "Mon Jan 05 10:00:00 +0000 2015"}
    return json.dumps({"id_str": post_id, "created_at": f"Fri Dec 27 {hour:02}:30:00 +0000 2019", "text": text, "user": user}, indent=1)


def _delete(post_id: str) -> str:
    return json.dumps({"delete": {"status": {"id_str": post_id}}})


# Made-up messages: old and new posts, redeliveries in the wrong order, notices before and after their posts, junk.
MESSAGES = [
    (9, _post("new", "jelek kedua")), (2, _post("new", "bagus pertama")), (3, _post("old", "hebat lagi")),
    (4, _delete("late")), (5, "{bad"), (6, _post("late", "bagus")), (7, _post("gone", "bagus")), (8, _delete("gone")),
    (10, _delete("twice")), (11, json.dumps({"delete": {"status": {"id_str": None}}})), (12, None), (13, _post("last", "jelek", 3)),
    (14, _post("new", "bagus ketiga")), (15, _post("gone", "bagus")),
]


def _lay_down(folder, number, messages):
    lines = [json.dumps({k: v for k, v in zip(("feed_offset", "payload"), m) if v is not None}) for m in messages]
    (folder / f"{number:03}.json").write_text("\n".join(lines) + "\n")


@pytest.mark.parametrize("order", [1, -1])
def test_table_follows_feed(spark, model, tmp_path, order):
    first = spark.createDataFrame([(i, None, i, i, "netral", None, None, None) for i in ("old", "old", "twice", "twice", "still")], POST)
    table, feed, ck = str(tmp_path / "table"), tmp_path / "feed", tmp_path / "ck"
    feed.mkdir()
    sync.create_table(first, table, 3)

    def run():
        stream = read_stream(spark, str(feed), spark.createDataFrame([], SCHEMA).schema, "json", max_files_per_trigger=1)
        run_to_end(sync.start_sync(stream, model, [], table, str(ck), 3))
        sync.create_table(first, table, 3)
        return sorted((r.post_id, r.raw_text, r.sentiment) for r in sync.read_table(spark, table).collect())

    messages = MESSAGES[::order]
    _lay_down(feed, 0, messages[:4])
    _lay_down(feed, 1, messages[4:9])
    run()
    _lay_down(feed, 2, messages[9:])
    want = [("last", "jelek", "negatif"), ("new", "bagus pertama", "positif"), ("old", "old", "netral"), ("old", "old", "netral"),
            ("still", "still", "netral")]
    assert run() == want
    # The last batch is replayed, as after a failure between its write and its commit.
    last = max(int(p.name) for p in (ck / "commits").iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(ck / "commits" / name)
    assert run() == want
    # The same messages once more, in new files.
    _lay_down(feed, 99, messages)
    assert run() == want


def test_late_posts_correct_published_hours(spark, model, tmp_path):
    feed, out, ck = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ck")
    feed.mkdir()

    def run():
        stream = read_stream(spark, str(feed), spark.createDataFrame([], SCHEMA).schema, "json", max_files_per_trigger=1)
        run_to_end(monitor.start_sentiment_timeline(ingest.score_stream(stream, model, ["created_at"]), out, ck))
        rows = monitor.sentiment_timeline(spark, out).selectExpr("unix_timestamp(start) AS at", "posts", "negatif", "netral", "positif").collect()
        return {datetime.fromtimestamp(r.at, timezone.utc).hour: tuple(r)[1:] for r in rows}

    _lay_down(feed, 0, [(1, _post("a", "bagus", 20)), (2, _post("b", "jelek", 20)), (3, "{bad")])
    _lay_down(feed, 1, [(4, _post("c", "jelek", 21))])
    assert run() == {20: (2, 1, 0, 1), 21: (1, 1, 0, 0)}
    # Far behind the latest hour, one of them delivered twice.
    _lay_down(feed, 2, [(5, _post("d", "bagus", 2)), (6, _post("e", "bagus", 20)), (7, _post("e", "bagus", 20))])
    assert run() == {2: (1, 0, 0, 1), 20: (4, 1, 0, 3), 21: (1, 1, 0, 0)}
