"""Which feed messages are accepted, by made-up messages of every form."""

from __future__ import annotations

import json

import pytest

from kabar.operators import feed

TIME = "Mon Mar 02 08:00:21 +0000 2026"
POST = {"created_at": TIME, "id": 1, "id_str": "1", "text": "halo", "user": {"id_str": "2", "created_at": TIME}}


@pytest.mark.parametrize("payload, reason", [
    (json.dumps(POST), None),
    ("\n\t" + json.dumps(POST) + " \n", None),
    (json.dumps(POST | {"extended_tweet": ["x"]}), None),
    (json.dumps(POST | {"extended_tweet": "x"}), None),
    (json.dumps(POST | {"user": "x"}), "bad_user"),
    (json.dumps(POST) * 2, "bad_json"),
    (json.dumps(POST) + "," + json.dumps(POST), "bad_json"),
    (json.dumps(POST) + "}", "bad_json"),
    (json.dumps(POST) + "],[1", "bad_json"),
    (json.dumps(POST) + '},{"a":{}', "bad_json"),
    (json.dumps(POST) + ',"a":1', "bad_json"),
    (json.dumps(POST).replace('"', "'"), "bad_json"),
    (json.dumps(POST)[:-9], "bad_json"),
    ("[1]", "bad_json"), ("7", "bad_json"), ("null", "bad_json"), ("", "bad_json"), (None, "bad_json"),
    ('{"limit": {"track": 1}}', "not_a_post"),
])
def test_verdict(spark, payload, reason):
    messages = spark.createDataFrame([(1, payload)], "feed_offset long, payload string")
    row = feed.classify_messages(messages).first()
    assert row.reason == reason
    assert reason or (row.post_id, row.text) == ("1", "halo")


def test_a_message_is_parsed_once(spark):
    """The checks read the parsed message and don't parse the payload again."""
    messages = spark.createDataFrame([(1, json.dumps(POST))], "feed_offset long, payload string")
    accepted, rejected = feed.split_invalid_posts(messages)
    for side in (accepted, rejected):
        plan = side._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1 and plan.count("parseJson(") == 1
