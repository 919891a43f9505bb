"""Near-duplicate documents by SimHash fingerprints, compared in bit-sliced form."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabar.llm.components import connected_components
from kabar.session import materialize

BITS = 64
ALL = np.uint64(2**64 - 1)
#: Words of 64 comparisons that are worked on at once, and shingles hashed at once.
SLICE = 1 << 14


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of the word shingles of ``text``, as an unsigned integer.

    Words are separated by ASCII white space and A-Z are lower-cased. A text of
    fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, SLICE):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(start, min(n, start + SLICE))]
        ones += _bits(np.array(hashes, np.uint64)).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row for each value, one column for each bit, lowest first."""
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def near_links(values: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """For each value the position of the first value of its linked set.

    Values of one bucket are adjacent and ``ends`` holds where each value's
    bucket ends. Values link if at most ``radius`` bits differ, and sets are
    connected over such links within the bucket.

    Bit ``k`` of all values is stored in plane ``k``, 64 values to a word, so
    one operation advances 64 comparisons. Differing bits are added up by
    carry-save counters that start so high that one bit over the radius carries
    out of the top. Words in which all comparisons have done so are dropped.
    """
    n, root = len(values), np.arange(len(values))
    padded = np.zeros((-(-n // 64) * 64, BITS), np.uint8)
    padded[:n] = _bits(values)
    planes = np.packbits(np.ascontiguousarray(padded.T), axis=1, bitorder="little").view("<u8")
    asks = np.flatnonzero(ends > root + 1)
    first = (asks + 1) // 64
    count = (ends[asks] - 1) // 64 - first + 1
    stops = np.cumsum(count)
    for begin in range(0, int(stops[-1]) if len(stops) else 0, SLICE):
        at = np.arange(begin, min(begin + SLICE, stops[-1]))
        k = np.searchsorted(stops, at, "right")
        query, word = asks[k], first[k] + at - (stops[k] - count[k])
        low, high = np.clip(query + 1 - 64 * word, 0, 63), np.clip(64 * word + 64 - ends[query], 0, 63)
        over = ~((ALL << low.astype(np.uint64)) & (ALL >> high.astype(np.uint64)))
        for query, word, hit in _within(values, planes, query, word, over, radius):
            found = np.flatnonzero(np.unpackbits(hit.view(np.uint8), bitorder="little"))
            _join(root, query[found // 64], word[found // 64] * 64 + found % 64)
    return root


def _within(values, planes, query, word, over, radius) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The queries and words with comparisons within the radius, and those as set bits."""
    width = max(1, int(radius).bit_length())
    start = 2**width - 1 - radius
    counters = [np.full(len(query), ALL if start >> b & 1 else 0, np.uint64) for b in range(width)]
    for k in range(BITS):
        carry = planes[k][word] ^ (np.uint64(0) - (values[query] >> np.uint64(k) & np.uint64(1)))
        for b in range(width):
            counters[b], carry = counters[b] ^ carry, counters[b] & carry
        over = over | carry
        if k % 8 == 7 and not (alive := over != ALL).all():
            query, word, over = query[alive], word[alive], over[alive]
            counters = [c[alive] for c in counters]
        if not len(query):
            return
    yield query, word, ~over


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each linked pair; afterwards ``root`` points to the first member again."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def _bucket_links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; the last bucket of a batch waits for the next batch."""
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                rows = np.stack([batch.column(c).to_numpy().view(np.uint64) for c in range(4)])
                rest = rows if rest is None else np.concatenate([rest, rows], axis=1)
            if rest is None or not rest.shape[1]:
                continue
            edge = np.flatnonzero((rest[:3, 1:] != rest[:3, :-1]).any(0)) + 1
            whole = rest.shape[1] if batch is None else int(edge[-1]) if len(edge) else 0
            if not whole:
                continue
            bounds = np.concatenate([[0], edge[edge < whole], [whole]])
            ends = np.repeat(bounds[1:], np.diff(bounds))
            values = rest[3, :whole]
            root = near_links(values, ends, radius)
            moved = np.flatnonzero(root != np.arange(whole))
            yield pa.RecordBatch.from_arrays([pa.array(values[moved].view(np.int64)), pa.array(values[root[moved]].view(np.int64))], ["a", "b"])
            rest = rest[:, whole:]
    return links


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def link_fingerprints(prints: DataFrame, radius: int, bucket_limit: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at most ``radius`` bits apart.

    The 64 bits are cut into ``radius + 2`` blocks. Two values within the radius
    agree in at least two blocks, so they meet in the bucket of some pair of
    blocks. A bucket of more than ``bucket_limit`` values is dealt into parts,
    and every two parts are compared in a task of their own. Each bucket returns
    links that connect its sets, never all of its pairs.
    """
    cuts = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    pairs = [x | y for x, y in combinations(masks, 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in pairs]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("band", "bits"))
    keyed = keyed.withColumn("band", F.col("band").cast("long"))
    large = (keyed.groupBy("band", "bits").count().filter(F.col("count") > bucket_limit)
             .select("band", "bits", F.ceil(F.col("count") / bucket_limit).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (keyed.join(large, ["band", "bits"], "left")
             .withColumn("mine", F.pmod(F.xxhash64("fingerprint"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select("band", "bits", (F.least("mine", "other") * parts + F.greatest("mine", "other")).alias("part"), "fingerprint"))
    bucket = ["band", "bits", "part"]
    return dealt.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(_bucket_links(radius), "a long, b long")


def find_near_copies(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are connected by steps of at most ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long, the 64 bits
    as a signed number) and ``component_id``, the smallest ``doc_id`` of the
    group. Null and blank texts have the fingerprint 0 and are linked like any
    other. ``component_id`` is null only if no row of the group has a ``doc_id``.
    Repeated rows are returned as often as they occur; other columns are ignored.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    prints = materialize(docs.select("doc_id", simhash("text").alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(link_fingerprints(distinct.select("fingerprint"), radius), "a", "b")
    grouped = (distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near copies; rows without an id stay."""
    copies = find_near_copies(docs, shingle, radius).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
