"""Remove lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabar.llm.components import connected_components
from kabar.session import materialize

#: Lines share a run of three words with their near lines; lines of up to so many words may share only two.
SHORT = 12


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often and wherever it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with its normal form: lower case, letters and digits, single spaces."""
    lines = docs.withColumn("row", F.monotonically_increasing_id()).select(
        "doc_id", "row", F.posexplode_outer(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line", "text"))
    return lines.withColumn("normal", F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))).drop("text")


def _runs(distinct: DataFrame, width: int) -> DataFrame:
    """Every different run of ``width`` words of each line, hashed, and ``lost``, how many of them a near line may lack."""
    def runs(hashes: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(hashes) - width)
        return F.array_distinct(F.transform(at, lambda i: F.xxhash64(F.lit(width), *[F.get(hashes, i + k) for k in range(width)])))

    hashes = F.transform(F.split("normal", " "), lambda w: F.xxhash64(w))
    found = distinct.filter(F.col("words") >= width).select("key", "changed", _with(hashes, runs).alias("runs"))
    return found.select("key", F.lit(width).alias("width"), (F.col("changed") * width).alias("lost"),
                        F.size("runs").alias("total"), F.explode("runs").alias("bucket"))


def _buckets(distinct: DataFrame) -> DataFrame:
    """Lines that share a rare run of words with another line: ``bucket``, ``key``, ``size`` and ``hub``, the bucket's most repeated line.

    A changed word changes at most ``width`` runs. So of two lines that differ
    in ``changed`` words, each has one of the runs they share among its
    ``changed * width + 1`` rarest, and the more common runs need no bucket.
    """
    runs = _runs(distinct, 3).union(_runs(distinct.filter(F.col("words") <= SHORT), 2))
    common = materialize(runs.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "common-runs")
    line = Window.partitionBy("key", "width")
    ranked = (runs.join(common, "bucket").withColumn("rank", F.row_number().over(line.orderBy("n", "bucket")))
              .withColumn("common", F.count("*").over(line)))
    rare = materialize(ranked.filter("total - common + rank <= lost + 1").select("bucket", "key")
                       .join(distinct.select("key", "copies", "size"), "key"), "rare-runs")
    hubs = rare.groupBy("bucket").agg(F.max_by("key", F.struct("copies", "key")).alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return rare.select("bucket", "key", "size").join(hubs, "bucket")


def _near_size(a: str, b: str, similarity: float) -> Column:
    return F.least(a, b) >= F.greatest(a, b) * similarity - 1e-9


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    """Each pair of lines once, the smaller key as ``a``."""
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _apart(shared: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """Pairs of lines in one bucket that ``links`` leave in different groups.

    In each bucket only the lines outside the hub's group are compared with the
    others, so a large group of near lines is never compared with itself.
    """
    groups = connected_components(links, "a", "b")
    known = materialize(shared.join(groups, F.col("key") == F.col("node"), "left").select(
        "bucket", "key", "size", "hub", F.coalesce("component", "key").alias("component")), "line-groups")
    hubs = known.filter("key = hub").select("bucket", F.col("component").alias("main"))
    others = known.filter("key != hub").join(hubs, "bucket").filter("component != main").select(
        "bucket", F.col("key").alias("other"), F.col("size").alias("other_size"), F.col("component").alias("other_component"))
    return _pairs(others.join(known.filter("key != hub"), "bucket").filter(
        (F.col("component") != F.col("other_component")) & _near_size("size", "other_size", similarity)), "key", "other")


def _without_common_start(pair: Column) -> Column:
    """Both texts of a pair without the characters they share at the start, written backwards."""
    x, y = pair["x"], pair["y"]

    def shared(shorter: Column) -> Column:
        # Steps of 2**30, ..., 2, 1 characters, each taken if both texts agree on it.
        steps = F.transform(F.sequence(F.lit(30), F.lit(0)), lambda k: F.call_function("shiftleft", F.lit(1), k))
        return F.aggregate(F.filter(steps, lambda k: k <= shorter), F.lit(0), lambda at, k: F.when(
            (at + k <= shorter) & (F.substring(x, at + 1, k) == F.substring(y, at + 1, k)), at + k).otherwise(at))

    return _with(_with(F.least(F.length(x), F.length(y)), shared), lambda at: F.struct(
        *[F.reverse(F.substring(t, at + 1, F.length(t))).alias(name) for name, t in (("x", x), ("y", y))]))


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose edit distance is at most ``1 - similarity`` of the longer line.

    What both lines have in common at their start and end doesn't count towards
    the distance and is cut off first.
    """
    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("normal").alias("x")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("normal").alias("y")), "b"))
    most = F.floor(F.greatest(F.length("x"), F.length("y")) * (1 - similarity) + 1e-9).cast("int")
    distance = _with(F.struct("x", "y"), lambda whole: _with(_without_common_start(whole), lambda ends: _with(
        _without_common_start(ends), lambda rest: F.call_function("levenshtein", rest["x"], rest["y"], most))))
    return both.filter(distance >= 0).select("a", "b")


def find_repeated_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 5) -> DataFrame:
    """Name the lines of each document that repeat a line elsewhere.

    Returns ``doc_id``, ``row`` (a number for the input row), ``n_lines`` and
    ``repeated`` (numbers of the lines to drop, from 0, in order), one row for
    each input row.

    Lines are equal if their normal forms are: lower case, only letters and
    digits. Lines of at least ``least_words`` words are also linked if their edit
    distance is at most ``1 - similarity`` of the longer one. Such pairs are
    looked for among lines that share a rare run of words, which finds all that
    differ in at most ``1 - similarity`` of their words, and those with small
    changes to more words only in part. Of each connected group the first line
    of the smallest ``doc_id`` stays; a null id comes first.

    Lines without letters and digits are never dropped. A null text is one empty
    line. Lines are told apart by 64-bit keys. Other columns are ignored.
    """
    split = _lines(docs).withColumn("key", F.when(F.col("normal") != "", F.xxhash64("normal")))
    lines = materialize(split.select("doc_id", "row", "line", "key"), "lines")
    words = F.size(F.split("normal", " "))
    distinct = materialize(
        split.filter(words >= least_words).groupBy("key").agg(F.first("normal").alias("normal"), F.count("*").alias("copies"))
        .select("key", "normal", "copies", F.length("normal").alias("size"), words.alias("words"),
                F.floor(words * (1 - similarity) + 1e-9).cast("int").alias("changed")), "distinct-lines")
    shared = materialize(_buckets(distinct), "line-buckets")

    # Most near lines are near the hub of a bucket. Only pairs that these links leave apart are compared with each other.
    hubs = distinct.select(F.col("key").alias("hub"), F.col("size").alias("hub_size"))
    to_hub = _pairs(shared.filter("key != hub").join(hubs, "hub").filter(_near_size("size", "hub_size", similarity)), "key", "hub")
    links = materialize(_similar(to_hub, distinct, similarity), "similar-lines")
    links = links.union(_similar(_apart(shared, links, similarity), distinct, similarity))

    groups = connected_components(links, "a", "b").withColumnRenamed("node", "key")
    grouped = materialize(lines.select("doc_id", "row", "line", "key").join(groups, "key", "left")
                          .select("doc_id", "row", "line", F.coalesce("component", "key").alias("component")), "grouped-lines")
    stays = (grouped.filter("component is not null").groupBy("component")
             .agg(F.min(F.struct("doc_id", "row", "line")).alias("stays"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    repeats = F.col("stays").isNotNull() & ((F.col("row") != F.col("stays.row")) | (F.col("line") != F.col("stays.line")))
    return (grouped.join(stays, "component", "left").groupBy("doc_id", "row")
            .agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_list(F.when(repeats, F.col("line")))).alias("repeated")))
