"""Token documents, dictionaries and bags of words.

A corpus is a DataFrame with a unique ``doc_id`` (bigint), a ``tokens`` array
and any carried columns (``segment``, ``post_id`` ...).  Per-term statistics
are hash aggregates; the dense term ids come from a range-partitioned global
sort instead of a window over a whole segment, so no single task holds a
segment's vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabar.functions.text import tokenize
from kabar.session import materialize


def add_doc_ids(df: DataFrame, name: str = "doc_id", freeze: bool = True) -> DataFrame:
    """Give every row a unique id and (by default) write the result to scratch space.

    The id comes from ``monotonically_increasing_id`` right after the scan;
    writing the table freezes it so later stages and recomputations agree.
    """
    out = df.withColumn(name, F.monotonically_increasing_id())
    return materialize(out, "corpus") if freeze else out


def tokenize_documents(df: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``tokens``: lower-case, accent-free word tokens of ``text_col``."""
    return df.select(*keep, tokenize(text_col).alias("tokens"))


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0-based position of each row within its ``by`` group under ``order``.

    Rows are range-partitioned and sorted on ``by + order`` (which must be a
    total order), numbered inside each partition, and shifted by the sizes of
    the earlier partitions of the same group.  The offsets table has at most
    one row per partition and group, so broadcasting it is bounded.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b) for b in by] + list(order)
    ranked = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = materialize(ranked, "ranked").withColumn("_pid", F.shiftright("_mid", 33))
    stats = ranked.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = ranked.join(F.broadcast(stats.drop("_n")), on=["_pid", *by])
    return out.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("int")) \
              .drop("_pid", "_mid", "_first", "_offset")


def term_frequencies(corpus: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Per group and term: ``cf`` (occurrences) and ``df`` (documents containing it).

    Both are counted by one grouping, so that tasks combine a term's counts
    before they send them.
    """
    def counted(tokens: Column, cf: int, df: int) -> Column:
        return F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(cf).alias("cf"), F.lit(df).alias("df")))

    both = F.concat(counted(F.col("tokens"), 1, 0), counted(F.array_distinct("tokens"), 0, 1))
    return (corpus.select(*by, F.explode(both).alias("x")).groupBy(*by, F.col("x.term").alias("term"))
            .agg(F.sum("x.df").alias("df"), F.sum("x.cf").alias("cf")))


def build_dictionary(corpus: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Dense ``term_id`` per group, in order of cf descending then term; no pruning.

    Columns: ``*by, term_id, term, df, cf``.
    """
    stats = term_frequencies(corpus, by)
    ranked = rank_within(stats, by, [F.col("cf").desc(), F.col("term").asc()], "term_id")
    return ranked.select(*by, "term_id", "term", "df", "cf")


def bag_of_words(corpus: DataFrame, dictionary: DataFrame, by: Sequence[str] = ("segment",),
                 doc: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """One row per document and distinct term: ``*by, doc, *keep, term_id, n``.

    Each row counts its own tokens: equal ones are neighbours once sorted, and a
    count is the distance between the ends of two runs.
    """
    carried = [*by, doc, *keep]
    tokens = corpus.select(*carried, F.sort_array(F.filter("tokens", lambda t: t.isNotNull())).alias("_sorted"))
    ends = F.filter(F.transform("_sorted", lambda t, i: F.struct(t.alias("term"), (i + 1).alias("end"))),
                    lambda x: ~F.get("_sorted", x["end"]).eqNullSafe(x["term"]))
    runs = tokens.select(*carried, ends.alias("_ends"))
    counts = F.transform("_ends", lambda x, i: F.struct(
        x["term"].alias("term"), (x["end"] - F.coalesce(F.get("_ends", i - 1)["end"], F.lit(0))).cast("long").alias("n")))
    counted = runs.select(*carried, F.explode(counts).alias("_x")).select(*carried, "_x.term", "_x.n")
    return counted.join(dictionary.select(*by, "term", "term_id"), [*by, "term"]) \
        .select(*by, doc, *keep, "term_id", "n")
