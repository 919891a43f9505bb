"""Raw feed messages: parsing, validation, cleaning and keyword tracking.

The same column plans serve batch tables and streaming DataFrames: every
function here is a projection or filter, so it adds no shuffle and can sit in
front of a streaming sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabar.functions import text as tx
from kabar.functions.time import parse_post_time
from kabar.operators.counts import keyword_mentions
from kabar.schemas import FEED_MESSAGE

# Reasons a message cannot become a stored post, checked in this order.
REJECT_REASONS = ("bad_json", "not_a_post", "bad_time", "no_text", "bad_user")


def decode_messages(df: DataFrame, col: str = "payload", keep: Sequence[str] = ("feed_offset",)) -> DataFrame:
    """Parse the JSON payload with the declared message schema into column ``m``.

    ``bad_json`` is true when the payload is not exactly one JSON object, or one
    that gives a key twice. A field whose value has another type than declared
    reads as null. The row is made by a generator, which filters don't move
    below, so a message is parsed once however many checks follow.
    """
    # Text after the object could close one of the two wrappings, but never both.
    field = F.try_parse_json(F.concat(F.lit('{"m":'), F.col(col), F.lit("}")))
    elements = F.json_array_length(F.concat(F.lit("["), F.col(col), F.lit("]")))
    one_object = F.schema_of_variant(F.try_variant_get(field, "$.m", "variant")).startswith("OBJECT") & (elements == 1)
    bad_json = ~F.coalesce(one_object, F.lit(False))
    return df.select(*keep, F.inline(F.array(F.struct(F.from_json(col, FEED_MESSAGE).alias("m"), bad_json.alias("bad_json")))))


def chosen_text(m: str = "m") -> Column:
    """Extended full text when present and not null, else the short text."""
    return F.coalesce(F.col(f"{m}.extended_tweet.full_text"), F.col(f"{m}.text"))


def parse_posts(df: DataFrame, col: str = "payload", keep: Sequence[str] = ("feed_offset",)) -> DataFrame:
    """Post id, UTC times, chosen text and profile fields of every message with an id.

    Messages that are not JSON objects or have no ``id_str`` (limit and delete
    notices) are left out; malformed times give null.
    """
    decoded = decode_messages(df, col, keep)
    return (decoded.filter(~F.col("bad_json") & F.col("m.id_str").isNotNull())
            .select(*keep, *_post_columns()))


def _post_columns() -> list[Column]:
    return [
        F.col("m.id_str").alias("post_id"),
        parse_post_time("m.created_at").alias("created_at"),
        chosen_text().alias("text"),
        F.col("m.user.id_str").alias("user_id"),
        parse_post_time("m.user.created_at").alias("user_created_at"),
        F.col("m.user.location").alias("user_location"),
        F.col("m.user.description").alias("user_description"),
    ]


def reject_reason() -> Column:
    """The first failed check of a decoded message, or null when it is accepted."""
    text = chosen_text()
    return (
        F.when(F.col("bad_json"), "bad_json")
        .when(F.col("m.id_str").isNull(), "not_a_post")
        .when(parse_post_time("m.created_at").isNull(), "bad_time")
        .when(text.isNull() | (text == ""), "no_text")
        .when(F.col("m.user").isNull() | parse_post_time("m.user.created_at").isNull(), "bad_user")
    )


def classify_messages(df: DataFrame, col: str = "payload",
                      keep: Sequence[str] = ("feed_offset",)) -> DataFrame:
    """Every message with its parsed post columns and ``reason`` (null = accepted)."""
    decoded = decode_messages(df, col, keep)
    return decoded.select(*keep, *_post_columns(), reject_reason().alias("reason"))


def split_invalid_posts(df: DataFrame, col: str = "payload",
                        keep: Sequence[str] = ("feed_offset",)) -> tuple[DataFrame, DataFrame]:
    """(accepted posts, rejected ``keep`` + ``reason``) of a message table or stream.

    Both sides come from one projection; in a streaming job each side can feed
    its own exactly-once sink, and a bad message only ever reaches the rejected side.
    """
    classified = classify_messages(df, col, keep)
    accepted = classified.filter(F.col("reason").isNull()).drop("reason")
    rejected = classified.filter(F.col("reason").isNotNull()).select(*keep, "reason")
    return accepted, rejected


def strip_profile_text(df: DataFrame, cols: Sequence[str] = ("text", "user_location", "user_description")) -> DataFrame:
    """Delete non-ASCII characters from the given columns (null or '' gives null)."""
    return df.withColumns({c: tx.strip_non_ascii(c) for c in cols})


def clean_text(text: Column | str, stop_words: Sequence[str] = ()) -> Column:
    """Stored clean text: non-ASCII stripped, ingest cleaning, stop words removed."""
    return tx.remove_words(tx.clean_post(tx.strip_non_ascii(text)), stop_words)


def track_keywords(df: DataFrame, words: Sequence[str], col: str = "text",
                   keep: Sequence[str] = ("feed_offset", "post_id")) -> DataFrame:
    """One row per post and tracked word it mentions, as a whole word, any case."""
    return keyword_mentions(df, words, col, keep)


def enrich_posts(accepted: DataFrame, stop_words: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The stored-post projection of accepted messages (see :data:`kabar.schemas.POSTS`).

    A ``sentiment`` column computed by a model (see
    :func:`kabar.operators.sentiment.predict`) is kept; without it the column is null.
    ``keep`` names further columns to carry along.
    """
    sentiment = F.col("sentiment") if "sentiment" in accepted.columns else None
    return accepted.select(
        "post_id",
        "created_at",
        tx.fold_to_ascii("text").alias("raw_text"),
        clean_text("text", stop_words).alias("clean_text"),
        (sentiment if sentiment is not None else F.lit(None).cast("string")).alias("sentiment"),
        "user_created_at",
        tx.strip_non_ascii("user_location").alias("user_location"),
        tx.strip_non_ascii("user_description").alias("user_description"),
        *keep,
    )


def trending_hashtags(posts: DataFrame, top: int) -> DataFrame:
    """Per UTC day, the ``top`` hashtags by the rise of their posts over the day before.

    A post that was delivered several times counts once, as first delivered.
    """
    once = posts.groupBy("post_id").agg(F.min_by(F.struct("created_at", "text"), "feed_offset").alias("post"))
    tags = F.array_distinct(F.regexp_extract_all(F.lower("post.text"), F.lit(r"#([\p{L}\p{Nd}_]+)"), F.lit(1)))
    daily = once.select(F.to_date("post.created_at").alias("day"), F.explode(tags).alias("tag")).groupBy("day", "tag").agg(F.count("*").alias("posts"))
    earlier = Window.partitionBy("tag").orderBy("day")
    before = F.when(F.lag("day").over(earlier) == F.date_sub("day", 1), F.lag("posts").over(earlier)).otherwise(0)
    risen = daily.withColumn("rise", F.col("posts") - before)
    order = Window.partitionBy("day").orderBy(F.desc("rise"), F.desc("posts"), "tag")
    return risen.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("day", "rank", "tag", "posts", "rise")
