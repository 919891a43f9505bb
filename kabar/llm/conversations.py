"""Repair of broken conversations with the cheapest edits.

A conversation should be empty, or hold an optional system message and then
complete pairs of a user's and an assistant's message. Its rows in order and the
roles expected next form a lattice; edits are the steps through it. The cheapest
way through is searched from both ends at once.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabar.session import materialize

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: What was said last: nothing, a system, user or assistant message. A conversation may end on the first or last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Whose message follows if its role can be chosen, and which messages may stay as they are.
CHOSEN = (USER, USER, ASSISTANT, USER)
ALLOWED = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
FAR = 1 << 60
#: Rows of a conversation are coded by role (s, u, a, o: other), in capitals if truncated; these must go.
UNUSABLE = "x"


def _steps(codes: str, node: int) -> Iterator[tuple[str, int, int]]:
    """Edits that lead on from a node, in order of their letters: ``(edit, cost, next node)``."""
    row, last = divmod(node, 4)
    if row < len(codes):
        code, extra = codes[row], TRUNCATED_COST * codes[row].isupper()
        yield DELETE, DELETE_COST, node + 4
    yield INSERT, INSERT_COST, 4 * row + CHOSEN[last]
    if row < len(codes) and code != UNUSABLE:
        if (stays := ALLOWED.get((last, code.lower()))) is not None:
            yield KEEP, extra, 4 * row + 4 + stays
        yield REROLE, REROLE_COST + extra, 4 * row + 4 + CHOSEN[last]


def _steps_back(codes: str, node: int) -> Iterator[tuple[int, int]]:
    """Nodes from which one edit leads to this one: ``(cost, node before)``."""
    row = node // 4
    for before in range(max(0, 4 * row - 4), 4 * row + 4):
        for _, cost, after in _steps(codes, before):
            if after == node:
                yield cost, before


def cheapest_audit(codes: str) -> tuple[int, str]:
    """The least cost of repairing a conversation and the letters of its edits, the first in ASCII order on a tie.

    Two searches settle nodes in order of cost, one from the start and one from
    both possible ends. They go on until no path through unsettled nodes can be
    as cheap as the best crossing found, so that all equally cheap crossings are
    known. The cheapest paths are then traced back from the crossings, and the
    least letters are read off along them. Needs about 64 bytes for each row.
    """
    size = 4 * len(codes) + 4
    ahead, back = array("q", [FAR]) * size, array("q", [FAR]) * size
    ahead[NOTHING] = back[size - 4 + NOTHING] = back[size - 4 + ASSISTANT] = 0
    from_start, from_end = [(0, NOTHING)], [(0, size - 4 + NOTHING), (0, size - 4 + ASSISTANT)]
    best = ahead[size - 4] + back[size - 4]
    while from_start and from_end and from_start[0][0] + from_end[0][0] <= best:
        forward = from_start[0][0] <= from_end[0][0]
        heap, mine, other = (from_start, ahead, back) if forward else (from_end, back, ahead)
        cost, node = heappop(heap)
        if cost > mine[node]:
            continue
        for price, to in ((p, n) for _, p, n in _steps(codes, node)) if forward else _steps_back(codes, node):
            if cost + price < mine[to]:
                mine[to] = cost + price
                best = min(best, mine[to] + other[to])
                heappush(heap, (cost + price, to))
    crossings = [node for node in range(size) if ahead[node] + back[node] == best]
    while crossings:
        node = crossings.pop()
        for price, before in _steps_back(codes, node):
            if ahead[before] + price == ahead[node] and back[before] > back[node] + price:
                back[before] = back[node] + price
                crossings.append(before)
    node, letters = NOTHING, []
    while back[node] or node < size - 4:
        letter, node = next((e, n) for e, price, n in _steps(codes, node) if back[n] + price == back[node])
        letters.append(letter)
    return best, "".join(letters)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _packed(rows: Iterator[tuple], types: list[pa.DataType], size: int = 512) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), types)], [str(i) for i in range(len(types))])


def _find_faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found():
        for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
            seen = set()
            for row, (_, turn, role, text) in enumerate(turns):
                ending = (text or "").rstrip(" \t\n\v\f\r")[-1:]
                message = hashlib.blake2b(repr((role, text)).encode(), digest_size=16).digest()
                fault = "blank" if not ending else "duplicate" if message in seen else None if ending in ".!?" else "truncated"
                seen.add(message)
                yield conv_id, row, turn, role, text, fault
    yield from _packed(found(), [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()])


def find_faults(turns: DataFrame) -> DataFrame:
    """The messages of every conversation, numbered from 0 in ``row``, with the first ``fault`` of each.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Rows are taken by turn, nulls first; rows of one turn by role
    and text. A message is ``blank`` without visible characters (null counts as
    such), ``duplicate`` if its role and text stood earlier in the conversation,
    and ``truncated`` if it does not end on a full stop, exclamation or question
    mark. A null ``conv_id`` is a conversation of its own.

    Rows stream through a task in order. It keeps a digest of each distinct
    message of one conversation, never the texts.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    found = ordered.mapInArrow(_find_faults, "conv_id long, row long, turn long, role string, text string, fault string")
    return materialize(found, "conversation-faults")


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    short_audit = lru_cache(1 << 16)(cheapest_audit)

    def plans():
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            faults, codes, gaps, illegal, last, before = Counter(), [], 0, 0, None, None
            for _, _, turn, initial, fault in rows:
                faults[fault] += 1
                gaps += 0 if last is None or turn == last else turn - last - 1
                last = turn
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                code = initial if initial in ("s", "u", "a") else "o"
                codes.append(UNUSABLE if fault in ("blank", "duplicate") else code.upper() if fault else code)
            cost, audit = (short_audit if len(codes) <= 64 else cheapest_audit)("".join(codes))
            yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit
    yield from _packed(plans(), [pa.int64()] * 7 + [pa.string()])


def plan_repairs(rows: DataFrame) -> DataFrame:
    """For every conversation of :func:`find_faults` its numbers of faults and the cheapest repair.

    ``gaps`` counts the turns missing between the first and the last, ``illegal``
    neighbouring roles that may not follow each other. ``audit`` has a letter for
    each edit, in order: K keeps a message (free), R gives it the role of user or
    assistant (2), D deletes it (3, a must for blank and duplicate ones), I
    inserts an empty message (2). A truncated message that stays adds 1 to
    ``cost``. Of equally cheap repairs the first in ASCII order is taken.
    """
    marks = rows.select("conv_id", "row", "turn", F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"), "fault")
    return marks.repartition("conv_id").sortWithinPartitions("conv_id", "row").mapInArrow(
        _plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edits():
        for conv_id, audit in _rows(batches):
            system = (len(audit) - audit.count(DELETE)) % 2
            row = said = 0
            for place, edit in enumerate(audit):
                role = ("user", "assistant")[(said - system) % 2] if edit in (REROLE, INSERT) else None
                yield conv_id, place, edit, None if edit == INSERT else row, role
                row += edit != INSERT
                said += edit != DELETE
    yield from _packed(edits(), [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()], 1 << 14)


def apply_repairs(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: ``conv_id``, ``place``, ``edit``, ``turn``, ``role``, ``text``.

    Deleted messages are returned too, marked D; without them the rest is the
    repaired conversation by ``place``. Inserted messages have no turn.
    """
    edits = plans.select("conv_id", "audit").mapInArrow(_edits, "conv_id long, place long, edit string, row long, new_role string").alias("e")
    same = F.col("e.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("e.row") == F.col("r.row"))
    return edits.join(rows.alias("r"), same, "left").select(
        "e.conv_id", "place", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests():
        for conv_id, messages in groupby(_rows(batches), itemgetter(0)):
            digest, between = hashlib.sha256(), ""
            for _, _, role, text in messages:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, digest.hexdigest()
    yield from _packed(digests(), [pa.int64(), pa.string()])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: its faults, cheapest repair and a digest of the result.

    ``repaired_sha256`` is taken over the lines ``role:text`` of the repaired
    conversation. A conversation without messages in ``turns`` has no faults, an
    empty audit and the digest of an empty text.
    """
    rows = find_faults(turns)
    plans = materialize(plan_repairs(rows), "conversation-repairs")
    messages = apply_repairs(rows, plans).filter(F.col("edit") != DELETE).select("conv_id", "place", "role", "text")
    digests = messages.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_digests, "conv_id long, sha256 string")
    known, counts = conversations.select("conv_id").distinct(), ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (known.alias("c").join(plans.alias("p"), F.col("c.conv_id").eqNullSafe(F.col("p.conv_id")), "left")
            .join(digests.alias("d"), F.col("c.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
            .select("c.conv_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
