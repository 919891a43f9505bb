"""Declared schemas: raw feed messages, the stored posts table, grid results."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

# The fields of a raw feed message that the ingest reads.  Unknown fields are
# ignored; a missing field reads as null.
FEED_USER = T.StructType([
    T.StructField("id_str", _S),
    T.StructField("screen_name", _S),
    T.StructField("location", _S),
    T.StructField("description", _S),
    T.StructField("created_at", _S),
])

FEED_MESSAGE = T.StructType([
    T.StructField("created_at", _S),
    T.StructField("id_str", _S),
    T.StructField("text", _S),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", _S)])),
    T.StructField("user", FEED_USER),
    T.StructField("lang", _S),
])

# Raw feed table: one delivered message per row.
FEED_TABLE = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", _S),
])

# Stored posts: append-only, no key, partitioned by sentiment on disk.
POSTS = T.StructType([
    T.StructField("post_id", _S),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("raw_text", _S),
    T.StructField("clean_text", _S),
    T.StructField("sentiment", _S),
    T.StructField("user_created_at", T.TimestampType()),
    T.StructField("user_location", _S),
    T.StructField("user_description", _S),
])

POSTS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in POSTS.fields)

# Saved topic-model grid results; priors are text ('0.31', 'symmetric').
GRID_SCORES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("validation_set", _S),
    T.StructField("topics", T.IntegerType()),
    T.StructField("alpha", _S),
    T.StructField("beta", _S),
    T.StructField("coherence", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

# Grid results as written by the tuning jobs, one CSV file per segment.
TUNING_RESULTS = T.StructType([
    T.StructField("segment", _S),
    T.StructField("topics", T.IntegerType()),
    T.StructField("alpha", _S),
    T.StructField("beta", _S),
    T.StructField("coherence", T.DoubleType()),
])

LABELLED_POSTS = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("tweet_text", _S),
    T.StructField("sentiment_code", T.IntegerType()),
])
