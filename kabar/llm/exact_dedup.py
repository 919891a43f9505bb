"""Exact deduplication that takes very frequent texts out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabar.session import materialize


def find_exact_copies(docs: DataFrame, max_heavy: int = 1000, tracked: int = 10_000) -> DataFrame:
    """Group documents with identical texts and name the row of each group that stays.

    Returns one row per input row: ``doc_id``, ``digest`` (SHA-256 of the text,
    binary), ``keep_id`` (the largest ``doc_id`` of the group), ``group_size``
    and ``kept``.

    A Misra-Gries summary of at most ``tracked`` counters finds the digests that
    may be frequent; their exact counts decide which of them make up at least
    one row in ``max_heavy``. There can be no more than ``max_heavy`` of those,
    so they are broadcast and resolved where the rows are. All other digests are
    grouped by an ordinary shuffle, in which no group is large.

    A null text counts as empty. A null ``doc_id`` loses to any other; if a
    group has no other, ``keep_id`` is null. If rows of one text share the
    largest ``doc_id``, exactly one of them is kept. Other columns are ignored.
    """
    digests = materialize(docs.select(
        F.col("doc_id"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
    ).withColumn("row", F.monotonically_increasing_id()).withColumn("key", F.xxhash64("digest")), "digests")

    frequent = (digests.agg(F.expr(f"approx_top_k(key, {max_heavy}, {tracked})").alias("top"), F.count("*").alias("rows"))
                .select("rows", F.explode("top.item").alias("key")))
    last = F.max(F.struct("doc_id", "row"))
    heavy = materialize(
        digests.join(F.broadcast(frequent), "key").groupBy("digest")
        .agg(F.count("*").alias("group_size"), last.alias("last"), F.max("rows").alias("rows"))
        .filter(F.col("group_size") * max_heavy >= F.col("rows")).drop("rows"), "heavy-digests")

    group = Window.partitionBy("digest")
    rest = (digests.join(F.broadcast(heavy), "digest", "left_anti")
            .withColumn("group_size", F.count("*").over(group)).withColumn("last", last.over(group)))
    return (digests.join(F.broadcast(heavy), "digest").unionByName(rest)
            .select("doc_id", "digest", F.col("last.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("last.row")).alias("kept")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the largest ``doc_id``.

    Columns stay as they are. Nulls and ties are treated as in
    :func:`find_exact_copies`.
    """
    copies = find_exact_copies(docs).filter("not kept").select("doc_id", "keep_id", "digest")
    same = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    text = F.unhex(F.sha2(F.coalesce("docs.text", F.lit("")), 256))

    def matching(rows: DataFrame, how: str) -> DataFrame:
        on = F.col("docs.doc_id").eqNullSafe(F.col("copies.doc_id")) & (text == F.col("copies.digest"))
        return docs.alias("docs").join(rows.alias("copies"), on, how)

    once = matching(copies, "left_anti")
    return once.unionByName(matching(copies.filter(same), "left_semi").dropDuplicates(["doc_id", "text"]))
