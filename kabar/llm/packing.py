"""Pack tokenised documents into sequences of fixed length."""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kabar.session import materialize

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters up to which a text can be split by SPLIT, even if it is nothing but white space.
SPLITTABLE = 250_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


def byte_ranks(stored: dict) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE tokenizer file, special tokens left out.

    The file writes printable Latin-1 bytes as themselves and the others, in
    order, as the characters from U+0100 on.
    """
    special = {t["content"] for t in stored.get("added_tokens", [])}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    return {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}


def text_encoder(tokenizer: str) -> Callable[[str], list[int]]:
    """The token ids of a text by a byte-level BPE tokenizer, given as the content of its file.

    tiktoken gives the same ids as the tokenizer itself in a quarter of the time,
    but knows no added tokens and fails on about a million white-space characters
    in a row. Texts with an added token and very long ones go to the tokenizer.
    """
    stored = json.loads(tokenizer)
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=byte_ranks(stored), special_tokens={})
    added = [t["content"] for t in stored.get("added_tokens", [])]
    whole = cache(lambda: Tokenizer.from_str(tokenizer))

    def encode(text: str) -> list[int]:
        if len(text) > SPLITTABLE or any(token in text for token in added):
            return whole().encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenise each text, add ``end_id`` and cut only what is longer than ``capacity``.

    Full pieces come last; the first piece takes the rest. ``part`` and
    ``place`` number the pieces of one length within each task.
    """
    with open(tokenizer, encoding="utf-8") as fh:
        stored = docs.sparkSession.sparkContext.broadcast(fh.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(stored.value)
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                start = 0
                for piece in range(-(-len(ids) // capacity)):
                    stop = start + (len(ids) - start - 1) % capacity + 1
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop]), part, seen[stop - start]))
                    seen[stop - start] += 1
                    start = stop
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int, rounds: int = 1000) -> list[tuple[np.ndarray, int]]:
    """Ways to fill a sequence with few sizes, and how often to use each, for the least sequences.

    Solves the linear cutting-stock problem by generating configurations: the
    prices of the sizes in the present solution give, by a knapsack over the
    capacity, the configuration that helps most. Uses are rounded down.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(rounds):
        price = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            gain = np.where(sizes <= room, value[room - np.minimum(sizes, room)] + price, 0)
            best = int(gain.argmax())
            value[room], choice[room] = max((value[room - 1], -1), (gain[best], best))
        if value[capacity] <= 1 + 1e-7:
            break
        new, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if choice[room] >= 0:
                new[choice[room]] += 1
                room -= int(sizes[choice[room]])
            else:
                room -= 1
        step, uses = np.linalg.solve(basis, new), np.linalg.solve(basis, wanted.astype(float))
        ratio = np.where(step > 1e-9, np.maximum(uses, 0) / np.maximum(step, 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = new
    uses = np.floor(np.linalg.solve(basis, wanted.astype(float)) + 1e-6).astype(int)
    return [(basis[:, j].astype(int), int(n)) for j, n in enumerate(uses) if n > 0]


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 100,
                 large: tuple[float, ...] = (1 / 3, 0.4, 0.5)) -> tuple[int, list[tuple[int, int, int, int, int]]]:
    """The plan of :func:`plan_for` with the fewest sequences over the given bounds of what is large."""
    return min((plan_for(counts, capacity, groups, bound) for bound in large), key=lambda plan: plan[0])


def plan_for(counts: dict[int, int], capacity: int, groups: int, large: float) -> tuple[int, list[tuple[int, int, int, int, int]]]:
    """Places for ``counts[length]`` pieces of every length up to ``capacity``.

    Returns the number of sequences and runs ``(length, first, sequence, each, offset)``: pieces ``first``,
    ``first + 1``, ... of that length lie side by side from ``offset`` on,
    ``each`` to a sequence, in ``sequence`` and those that follow it.

    Linear grouping: pieces over ``large`` of the capacity are sorted and dealt
    into groups of equal number, and all lengths of a group are rounded up to its
    largest. Configurations of these few sizes are optimised, actual pieces take
    the places, and the pieces left over and the small ones go, largest first,
    where they fit best. All sequences with the same history are handled as one
    range, so the work depends on the number of lengths and not of pieces.
    """
    used = {length: 0 for length in counts}
    runs: list[tuple[int, int, int, int, int]] = []
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []
    sequences = 0

    def put(length: int, sequence: int, n: int, each: int, room: int) -> None:
        runs.append((length, used[length], sequence, each, capacity - room))
        used[length] += n

    def leave(room: int, sequence: int, n: int) -> None:
        if room and n:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append((sequence, n))

    total = sum(n for length, n in counts.items() if length > large * capacity)
    share, members = max(1, -(-total // groups)), []
    for length in sorted((x for x in counts if x > large * capacity), reverse=True):
        left = counts[length]
        while left:
            if not members or members[-1][2] >= share and members[-1][0] != length:
                members.append([length, [], 0])
            take = left if members[-1][0] == length else min(left, share - members[-1][2])
            members[-1][1].append([length, take])
            members[-1][2] += take
            left -= take
    if members:
        sizes, wanted = np.array([m[0] for m in members]), np.array([m[2] for m in members])
        for slots, n in configurations(sizes, wanted, capacity):
            ranges = [(sequences, n, capacity)]
            sequences += n
            for group in np.repeat(np.arange(len(sizes)), slots):
                filled, queue = [], members[group][1]
                for sequence, n_left, room in ranges:
                    while n_left and queue:
                        length, there = queue[-1]
                        k = min(n_left, there)
                        put(length, sequence, k, 1, room)
                        filled.append((sequence, k, room - length))
                        sequence, n_left = sequence + k, n_left - k
                        queue[-1][1] -= k
                        if not queue[-1][1]:
                            queue.pop()
                    if n_left:
                        filled.append((sequence, n_left, room))
                ranges = filled
            for sequence, n_left, room in ranges:
                leave(room, sequence, n_left)

    for length in sorted(counts, reverse=True):
        while left := counts[length] - used[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            room = rooms[at]
            sequence, n = open_[room].pop()
            if not open_[room]:
                rooms.pop(at)
            each = room // length
            full = min(n, left // each)
            if full:
                put(length, sequence, full * each, each, room)
                leave(room - each * length, sequence, full)
            else:
                put(length, sequence, left, left, room)
                leave(room - left * length, sequence, 1)
                full = 1
            leave(room, sequence + full, n - full)
    return sequences, runs


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the plan finds.

    Returns one row for each piece: ``doc_id``, ``piece``, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as unsigned
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``. ``tokenizer``
    is a byte-level BPE file, ``byte_bpe_50k.json`` in ``TOKENIZER_DIR`` if not
    given. Only the number of pieces of each length, at most ``capacity``
    numbers, comes to the driver, and the plan that goes back is as short.

    A null text counts as empty and takes one token, the end mark. Repeated rows
    and null ids are packed like any other; other columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = materialize(token_pieces(docs, tokenizer, capacity), "token-pieces")
    counted = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = materialize(counted.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "piece-counts")
    totals = {r[0]: r[1] for r in counted.groupBy("length").agg(F.sum("count")).collect()}
    runs = np.array(sorted(plan_packing(totals, capacity)[1]), np.int64).reshape(-1, 5)
    # One sorted number for each run, so that a piece finds its run by bisection.
    span = max(totals.values(), default=0) + 1
    starts = runs[:, 0] * span + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, sequence, each, offset = runs[np.searchsorted(starts, length * span + rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = (pieces.join(counted, ["length", "part"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank")))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
