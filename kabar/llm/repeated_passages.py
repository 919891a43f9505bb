"""Remove passages that already stand in an earlier document, byte by byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabar.session import materialize

#: Length of the first buckets' strings. Few strings of this length stand in two documents without a longer one.
GRAM = 32
#: Bytes of text that are worked on at once, and records that a task gathers before it sends them.
CHUNK, RECORDS = 1 << 20, 1 << 20

RUN = np.dtype([("bucket", "<u4"), ("refined", "<u4"), ("more", "<u2"), ("doc_id", "<i8"), ("start", "<u4"), ("count", "<u2")])
MARKS = "doc_id long, start long, count long, bucket long, removed boolean"


def _refine(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The bucket of each pair of buckets, the same number wherever the pair occurs."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + (later ^ later >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def buckets(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each offset, the buckets of its first 32 and of its first ``length`` bytes, and a check number for the latter.

    The buckets of short strings are refined by the buckets of later offsets, so
    each step doubles the length: 8, 16, 32 bytes, and at last ``length``, for which
    the later string overlaps the first. Offsets too close to the end are left out.
    """
    n = len(data) - 7
    size = np.empty(n, np.uint64)
    for k in range(8):
        size[k::8] = np.frombuffer(data, "<u8", (n - k + 7) // 8, k) if n > k else 0
    span, first = 8, size
    while 2 * span <= length:
        size = _refine(size[:-span], size[span:])
        span *= 2
        if span == GRAM:
            first = size
    start, end = size[:len(data) - length + 1], size[length - span:]
    return first, _refine(start, end), _refine(end, start)


def runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Group neighbouring strings of ``length`` bytes by the smallest 32-byte bucket in them.

    ``data`` holds several documents end to end and ``ends`` their ends. Returns
    the start and number of strings of each run, its bucket, the refined bucket
    of all bytes in it, and the buckets of all strings. The same string is in a
    run of the same bucket wherever it stands.
    """
    first, whole, _ = buckets(data, length)
    window, width, least = length - GRAM + 1, 1, first
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(whole)], least[window - width:][:len(whole)])
    inside = np.ones(len(whole), bool)
    for end in ends[:-1]:
        inside[max(0, end - length + 1):end] = False
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])])
    begun = np.flatnonzero(new)
    counts = np.diff(np.append(begun, len(whole)))
    if (counts > window).any():
        # Periodic text has one smallest bucket for long; shorter runs let two strings cover all bytes of a run.
        parts = -(-counts // window)
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begun, counts = np.repeat(begun, parts) + step * window, np.minimum(np.repeat(counts, parts) - step * window, window)
    kept = inside[begun]
    begun, counts = begun[kept], counts[kept]
    refined = _refine(_refine(whole[begun], whole[begun + counts - 1]), counts.astype(np.uint64))
    return begun, counts, least[begun], refined, whole


def _chunks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents of at least ``length`` bytes, end to end: their bytes, ends and ids."""
    texts, ids, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            if doc_id is None or len(text.as_buffer()) < length:
                continue
            texts.append(text.as_py())
            ids.append(doc_id)
            size += len(texts[-1])
            if size >= CHUNK:
                yield np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), np.array(ids)
                texts, ids, size = [], [], 0
    if texts:
        yield np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), np.array(ids)


def _first_of_equal(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted runs, and for each the smallest document with the same refined bucket and where its bucket begins."""
    table = table[np.lexsort((table["doc_id"], table["more"], table["refined"], table["bucket"]))]
    new_bucket = np.append(True, table["bucket"][1:] != table["bucket"][:-1])
    new = new_bucket | np.append(True, (table["refined"][1:] != table["refined"][:-1]) | (table["more"][1:] != table["more"][:-1]))
    return table, table["doc_id"][np.flatnonzero(new)][np.cumsum(new) - 1], new_bucket


def _packed(table: np.ndarray) -> bytes:
    """Records byte by byte, all first bytes first, which compresses well."""
    return pa.compress(np.ascontiguousarray(table.view(np.uint8).reshape(len(table), -1).T), codec="zstd", asbytes=True)


def _unpacked(n: int, blob: bytes) -> np.ndarray:
    data = np.frombuffer(pa.decompress(blob, n * RUN.itemsize, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(data.reshape(RUN.itemsize, n).T).view(RUN)[:, 0]


def _send_runs(length: int, parts: int):
    """Deal the runs of all documents into parts by bucket.

    A run that stands whole in a smaller document of the same task's records is
    settled at once and sent only as such, so that a passage in very many
    documents is compared across tasks only once for each task.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for data, ends, ids in _chunks(batches, length):
            start, count, bucket, refined, _ = runs(data, ends, length)
            doc = np.searchsorted(ends, start, "right")
            table = np.empty(len(start), RUN)
            table["bucket"], table["refined"], table["more"] = bucket, refined, refined >> np.uint64(32)
            table["doc_id"], table["start"], table["count"] = ids[doc], start - np.append(0, ends)[doc], count
            waiting.append((table, (bucket >> np.uint64(32)) % np.uint64(parts)))
            n += len(table)
            if n >= RECORDS:
                yield from deal(waiting)
                waiting, n = [], 0
        if waiting:
            yield from deal(waiting)

    def deal(waiting: list) -> Iterator[pa.RecordBatch]:
        table, part = (np.concatenate(x) for x in zip(*waiting))
        order = np.argsort(part, kind="stable")
        table, part = table[order], part[order]
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        rows = []
        for a, b in zip(bounds, bounds[1:]):
            here, first, _ = _first_of_equal(table[a:b])
            for settled in (False, True):
                if len(chosen := here[(here["doc_id"] > first) == settled]):
                    chosen = chosen[np.lexsort((chosen["start"], chosen["doc_id"]))]
                    if settled:
                        chosen["bucket"] = chosen["refined"] = chosen["more"] = 0
                    rows.append((int(part[a]), settled, len(chosen), _packed(chosen)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.int64(), pa.binary()))],
                                         ["part", "settled", "n", "blob"])
    return send


def _marks(table: np.ndarray, part: int, removed: np.ndarray) -> pa.RecordBatch:
    bucket = table["bucket"].astype(np.int64) + (part << 32)
    columns = [table["doc_id"], table["start"].astype(np.int64), table["count"].astype(np.int64), bucket, removed]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in MARKS.split(", ")])


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that stand whole in a smaller document, and those that may do so in part."""
    parts: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            table = _unpacked(row["n"], row["blob"])
            if row["settled"]:
                yield _marks(table, row["part"], np.ones(len(table), bool))
            else:
                parts.setdefault(row["part"], []).append(table)
    for part in list(parts):
        table, first, new_bucket = _first_of_equal(np.concatenate(parts.pop(part)))
        removed = table["doc_id"] > first
        begun = np.flatnonzero(new_bucket)
        of = np.cumsum(new_bucket) - 1
        smallest, largest = np.minimum.reduceat(first, begun)[of], np.maximum.reduceat(first, begun)[of]
        asked = removed | (smallest < largest)
        yield _marks(table[asked], part, removed[asked])


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in the form in which they are sent to their marks."""
    for batch in batches:
        texts = [text.as_py() for text in batch.column("text")]
        packed = pa.array([pa.compress(t, codec="zstd", asbytes=True) if t else b"" for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(t) for t in texts]), packed], ["doc_id", "size", "packed"])


def _with_marks(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes, list[dict] | None]]:
    for doc_id, size, packed, marks in zip(*(batch.column(c) for c in ("doc_id", "size", "packed", "marks"))):
        text = pa.decompress(packed.as_buffer(), size.as_py(), codec="zstd", asbytes=True) if size.as_py() else b""
        yield doc_id.as_py(), text, marks.as_py()


def _cut_runs(length: int):
    """The bucket of each string of the asked runs, with the string's place.

    Where a smaller document of the same batch holds the string too, its place is
    settled; so a string in very many documents is compared only once for each batch.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, marks in _with_marks(batch):
                start, count = _unpack_marks(marks)
                pieces = [text[a:a + n + length - 1] for a, n in zip(start, count)]
                _, whole, check = buckets(np.frombuffer(b"".join(pieces), np.uint8), length)
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                place = np.repeat(np.cumsum(count + length - 1) - (count + length - 1), count) + offset
                found.append((whole[place].view(np.int64), check[place].astype(np.uint32).view(np.int32),
                              np.full(len(place), doc_id, np.int64), np.repeat(start, count) + offset))
            if found:
                string, check, doc_id, start = (np.concatenate(c) for c in zip(*found))
                order = np.lexsort((doc_id, check, string))
                new = np.append(True, (np.diff(string[order]) != 0) | (np.diff(check[order]) != 0))[:len(order)]
                settled = np.empty(len(order), bool)
                settled[order] = doc_id[order] > doc_id[order][np.flatnonzero(new)][np.cumsum(new) - 1]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (string, check, doc_id, start, settled)],
                                                 ["string", "check", "doc_id", "start", "settled"])
    return cut


def _unpack_marks(marks: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of strings of each mark."""
    packed = np.array(marks or (), np.int64)
    return packed >> 16, packed & 0xFFFF


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, marks in _with_marks(batch):
                spans = []
                begun, count = _unpack_marks(sorted(marks or ()))
                for start, stop in zip(begun.tolist(), (begun + count + length - 1).tolist()):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], stop)
                    else:
                        spans.append([start, stop])
                kept = b"".join(text[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)]))
                out.append((doc_id, len(text), len(text) - len(kept), len(spans), kept))
            if out:
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return remove


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs of
    bytes) and ``kept`` (the other bytes, joined), one row for each input row.
    Strings are judged on the whole input and never cross documents.

    As in suffix sorting by bucket refinement, strings are first told apart by
    the buckets of their first bytes and then by the buckets of later offsets.
    Neighbouring strings with the same smallest short bucket form a run, about
    one for every 10 bytes, and only runs are exchanged. A run that stands whole
    in a smaller document is settled; where only a part of it may, its bytes are
    refined string by string. ``length`` is more than 32.

    A null text counts as empty. Rows without a ``doc_id`` stay whole and remove
    nothing elsewhere. Rows that repeat a ``doc_id`` must repeat its text; they
    get the same result. Other columns are ignored. Tasks hold one shuffle
    partition of runs, so ``spark.sql.shuffle.partitions`` should grow with the data.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sent = texts.mapInArrow(_send_runs(length, parts), "part int, settled boolean, n long, blob binary")
    marks = materialize(sent.repartition(parts, "part").mapInArrow(_compare_runs, MARKS), "passage-marks")

    packed = texts.mapInArrow(_compress, "doc_id long, size long, packed binary")

    def by_document(rows: DataFrame) -> DataFrame:
        mark = F.shiftleft("start", 16) + F.col("count")
        return rows.groupBy(F.col("doc_id").alias("marked")).agg(F.collect_list(mark).alias("marks"))

    asked = by_document(marks.filter("not removed"))
    strings = materialize(packed.join(asked, F.col("doc_id") == F.col("marked")).mapInArrow(
        _cut_runs(length), "string long, check int, doc_id long, start long, settled boolean"), "asked-strings")
    first = F.min("doc_id").over(Window.partitionBy("string", "check"))
    repeated = strings.filter("not settled").withColumn("first", first).filter("doc_id > first")
    repeated = strings.filter("settled").select("doc_id", "start").union(repeated.select("doc_id", "start")).withColumn("count", F.lit(1))
    removed = materialize(by_document(marks.filter("removed").select("doc_id", "start", "count").union(repeated)), "removed-passages")
    return (packed.join(removed, F.col("doc_id") == F.col("marked"), "left")
            .mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
