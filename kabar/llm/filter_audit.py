"""What each quality filter removes, alone and in every order of application."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A survival word has one bit for each subset of the filters.
MAX_FILTERS = 5
SUBSETS = 1 << MAX_FILTERS


def survival_word(failed: int) -> int:
    """The subsets of filters that a document survives, as set bits, given the filters that it fails.

    Bit ``s`` stands for the subset whose filters are the set bits of ``s``.
    """
    return sum(1 << s for s in range(SUBSETS) if not s & failed)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Carry-save adders turn three words of one weight into a sum and a carry of
    twice the weight, 32 columns at once, until few words of each weight are left.
    """
    counts, weight, words = np.zeros(32, np.int64), 1, words.astype("<u4")
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third:2 * third], words[2 * third:3 * third], words[3 * third:]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, rest])
        counts += weight * np.unpackbits(words.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little").sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset, for each part and label of a batch."""
    table = np.array([survival_word(m) for m in range(SUBSETS)], np.uint32)
    for batch in batches:
        rows = batch.to_pandas()
        groups = [(part, label, positional_popcount(table[failed.to_numpy()]))
                  for (part, label), failed in rows.groupby(["part", "label"], sort=False)["failed"]]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([g[0] for g in groups], pa.string()), "label": pa.array([g[1] for g in groups], pa.int32()),
            **{f"s{s}": pa.array([int(g[2][s]) for g in groups], pa.int64()) for s in range(SUBSETS)}})


def _report(letters: str):
    """For each part all orders of the filters, step by step, from its numbers of survivors."""
    n, orders = len(letters), ["".join(p) for p in permutations(letters)]
    order = np.repeat(orders, n)
    step = np.tile(np.arange(1, n + 1), len(orders))
    bit = np.array([1 << letters.index(o[s - 1]) for o, s in zip(order, step)])
    before = np.array([sum(1 << letters.index(f) for f in o[:s - 1]) for o, s in zip(order, step)])
    everything = (1 << n) - 1

    def report(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in parts:
            for part in frame.itertuples(index=False):
                left, good, toxic = (np.asarray(v, np.int64) for v in (part.survivors, part.good, part.toxic))
                removed = left[before] - left[before | bit]
                total = {b: sum(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * (left[s] - left[s | b])
                                for s in range(everything + 1) if not s & b) for b in (1 << i for i in range(n))}
                yield pd.DataFrame({
                    "part": part.part, "filter_order": order, "step": step, "kept": left[before | bit], "removed": removed,
                    "redundant": left[0] - left[bit] - removed, "unique_fails": left[everything ^ bit] - left[everything],
                    "good_lost": good[before] - good[before | bit], "toxic_lost": toxic[before] - toxic[before | bit],
                    "shapley": [total[b] for b in bit]})
    return report


def audit_filters(docs: DataFrame, part: Column, fails: Mapping[str, Column], good: Column, toxic: Column) -> DataFrame:
    """What every filter removes at every step of every order, for each part of ``docs``.

    ``fails`` holds up to five filters: a letter and the condition under which a
    document fails. A condition or label that is null counts as false, a null
    ``part`` as the empty string. All orders of the filters are reported, a row
    for each step, with these document counts within the part:

    ``kept``: left after the step. ``removed``: removed by it. ``redundant``:
    failing its filter but removed before. ``unique_fails``: failing no other
    filter. ``good_lost``, ``toxic_lost``: removed by it and labelled so.
    ``shapley``: what its filter removes, summed over all orders.

    Every document becomes a word that holds one bit for each subset of the
    filters, set if the document survives it. Tasks add these words up for each
    part and label, so that the size of a part is of no matter; all counts above
    are differences between the sums. Without documents the result is empty.
    """
    if not 0 < len(fails) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited")

    def flag(condition: Column, value: int) -> Column:
        return F.when(condition, value).otherwise(0)

    marks = docs.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"), (flag(good, 1) + flag(toxic, 2)).alias("label"),
        sum((flag(c, 1 << i) for i, c in enumerate(fails.values())), F.lit(0)).alias("failed"))
    schema = "part string, label int, " + ", ".join(f"s{s} long" for s in range(SUBSETS))
    survivors = marks.mapInArrow(_count_survivors, schema)

    def summed(mark: int) -> Column:
        return F.array(*[F.sum(F.when(F.col("label").bitwiseAND(mark) == mark, F.col(f"s{s}")).otherwise(0)) for s in range(SUBSETS)])

    parts = survivors.groupBy("part").agg(summed(0).alias("survivors"), summed(1).alias("good"), summed(2).alias("toxic"))
    return parts.mapInPandas(
        _report("".join(fails)), "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long")


def find_later_copies(docs: DataFrame, name: str) -> DataFrame:
    """``docs``, with its texts given as ``digest``, and a column ``name``: whether an earlier ``doc_id`` has the same digest.

    A row without ``doc_id`` is never a later copy, nor does it make others one.
    The first row of each text is found by an aggregation and joined back by
    ``doc_id``, so large groups of copies stay spread over the tasks.
    """
    first = (docs.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
             .select(F.col("digest").alias("first_digest"), "first_id"))
    is_first = (F.col("doc_id") == F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    return (docs.join(first, is_first, "left").withColumn(name, F.col("doc_id").isNotNull() & F.col("first_id").isNull())
            .drop("first_id", "first_digest"))
