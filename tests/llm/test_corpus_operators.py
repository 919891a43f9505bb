"""Corpus operators against brute-force versions, on small tables with odd rows.

All texts, credentials among them, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kabar.llm import decontaminate, exact_dedup, licenses, line_dedup, main_text, packing, quality, queries, repeated_passages, secret_scan, simhash
from kabar.llm.components import connected_components

SCHEMA = "doc_id long, text string, row long, key string, n long, digest string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so") for b in ("ba", "den", "fir", "gul", "hos", "jat")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


BASE = prose(1, 80)
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace("kaba", "kabo", 1)), (4, None), (5, ""), (6, "  \n\t "), (7, "a" * 700), (8, "x" + "a" * 300),
    (9, prose(2, 60) + "\n" + BASE[100:260] + "\n" + prose(3, 40)), (10, prose(4, 9000)), (11, "kaba loden"), (12, "Kaba LODEN"),
    (13, "ß é 漢字 " * 30), (13, "ß é 漢字 " * 30), (14, prose(5, 30) + "\n" + BASE.upper() + "!"), (15, "ab" * 200), (None, BASE), (None, prose(6, 20)),
]


def table(spark, rows):
    """Documents with further columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, 7, "k", None, "d") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, TEXTS).cache()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (7, 100), (100, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 7 for i in [7, *range(100, 130)]}


def test_exact_copies_name_the_largest_id(docs):
    rows = exact_dedup.find_exact_copies(docs, max_heavy=6, tracked=20).collect()
    groups: dict[str, list] = {}
    for i, t in TEXTS:
        groups.setdefault(t or "", []).append(i)
    want = sorted((str(i), str(max((x for x in g if x is not None), default=None)), len(g)) for g in groups.values() for i in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)


def test_one_row_of_each_text_is_left(docs):
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert sorted(r.text or "" for r in rows) == sorted({t or "" for _, t in TEXTS})
    assert {2, 13} <= {r.doc_id for r in rows} and 1 not in {r.doc_id for r in rows}


def plain_simhash(text, size=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("radius", [0, 3, 4, 9])
def test_bit_sliced_sets_equal_pairwise_distances(radius):
    pick = random.Random(radius)
    values = [pick.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 11))) for v in values for _ in range(4)]
    values = np.array(values, np.uint64)
    ends = np.repeat([90, 91, len(values)], [90, 1, len(values) - 91])
    root = simhash.near_links(values, ends, radius)
    near = (np.bitwise_count(values[:, None] ^ values) <= radius) & (ends[:, None] == ends)
    for _ in range(9):
        near = near @ near
    assert (root == near.argmax(1)).all()


def test_near_copies_share_the_smallest_id(docs):
    rows = simhash.find_near_copies(docs).collect()
    prints = {t: plain_simhash(t) for _, t in TEXTS}
    assert {r.fingerprint % 2**64 for r in rows} == set(prints.values()) and len(rows) == len(TEXTS)
    component = {r.doc_id: r.component_id for r in rows}
    assert component[2] == component[1] == 1 and component[5] == component[6] == component[4] == 4 and component[12] == 11


def test_near_copies_in_dealt_buckets(spark):
    values = [1 << b for b in range(40)] + [(1 << 63) | 1]
    prints = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint long")
    for limit in (4, 4096):
        links = connected_components(simhash.link_fingerprints(prints, 2, limit), "a", "b")
        assert links.select("component").distinct().count() == 1 and links.count() == len(values)


def test_repeated_passages_byte_by_byte(docs):
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
                 for r in repeated_passages.remove_repeated_passages(docs).collect())
    first, want = {}, []
    for i, t in sorted(TEXTS, key=lambda x: (x[0] is None, x[0] or 0)):
        data = (t or "").encode()
        covered = bytearray(len(data))
        for p in range(len(data) - 49 if i is not None else 0):
            if first.setdefault(data[p:p + 50], i) < i:
                covered[p:p + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", bytes(covered)))
        kept = bytes(b for b, c in zip(data, covered) if not c)
        want.append((str(i), len(data), sum(covered), spans, hashlib.sha256(kept).hexdigest()))
    assert got == sorted(want)


def test_common_passage_cut_differently_at_its_edges(spark):
    rows = [(i, prose(100 + i, 20) + BASE[i % 9:200 + i % 7] + prose(500 + i, 20)) for i in range(60)]
    found = repeated_passages.remove_repeated_passages(table(spark, rows))
    first, want = {}, {}
    for i, t in rows:
        covered = bytearray(len(t))
        for p in range(len(t) - 49):
            if first.setdefault(t[p:p + 50], i) < i:
                covered[p:p + 50] = b"\1" * 50
        want[i] = "".join(x for x, c in zip(t, covered) if not c).encode()
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == want


def test_repeated_lines_keep_one_of_each_group(docs):
    rows = {r.doc_id: r for r in line_dedup.find_repeated_lines(docs).collect() if r.doc_id is not None}
    assert rows[9].repeated == [] and rows[9].n_lines == 3
    assert rows[1].repeated == rows[2].repeated == [0] and rows[14].repeated == [1]
    assert rows[4].repeated == rows[5].repeated == rows[6].repeated == [] and rows[12].repeated == [0]


def test_near_lines_equal_pairwise_comparison(spark):
    """Chains of changed words: the lines that stay are those of a comparison of all pairs by edit distance alone."""
    chance = np.random.default_rng(5)
    lines = []
    for base, n in enumerate([6, 9, 12, 13, 20, 30, 30, 60] * 3):
        words = prose(base, n).replace(".", "").split()
        for _ in range(6):
            lines.append(" ".join(words))
            for at in chance.choice(n, max(1, n // 12), replace=False):
                words[at] = WORDS[chance.integers(len(WORDS))]
    lines = [lines[i] for i in chance.permutation(len(lines))]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    near = rows.alias("a").join(rows.alias("b"), F.expr("a.doc_id < b.doc_id and levenshtein(a.text, b.text) <= 0.2 * greatest(length(a.text), length(b.text))"))
    root = list(range(len(lines)))
    for a, b in near.select("a.doc_id", "b.doc_id").collect():
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    found = line_dedup.find_repeated_lines(rows).collect()
    assert {r.doc_id for r in found if not r.repeated} == set(root)
    assert 20 < len(set(root)) < len(lines) - 60


def test_benchmark_items_inside_long_documents(spark, docs):
    words = TEXTS[9][1].split()
    items = [(1, " ".join(words[4000:4040]).upper()), (2, " ".join([*words[100:140], *"not in there at all so".split()])),
             (3, " ".join([*words[700:720], *prose(99, 20).split()])), (4, None), (5, ""), (6, "kaba, loden"), (7, BASE), (7, BASE)]
    found = decontaminate.find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()

    def shingles(text):
        w = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)) if w}

    want = {(i, j) for i, t in TEXTS for j, x in items if shingles(x) and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))}
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want) and {(10, 1), (10, 2), (11, 6), (1, 7)} <= want


def test_secret_spans(spark):
    # Made-up credentials.
    key = "q7Rt2LmX9vKp4WzN8bYc3HdJ"
    rows = [(1, f"é password: hunter22 x AKIA{'Q7' * 9}"), (2, f"see {key}, token='abc' {'0af1' * 7}"), (3, None),
            (4, "thisisaverylongwordwithoutanydigits and 123e4567-e89b-12d3-a456-426614174000"), (5, "example" + key), (6, "a1" * 4000)]
    found = {r.doc_id: [(secret_scan.KINDS[s.kind], s.value) for s in r.spans] for r in secret_scan.find_secrets(table(spark, rows)).collect()}
    assert found[1][0] == ("assign", "password: hunter22") and ("access", "AKIA" + "Q7" * 9) in found[1]
    assert ("entropy", key) in found[2] and ("hex", "0af1" * 7) in found[2] and all(k != "assign" for k, _ in found[2])
    assert found[3] == found[4] == found[5] == [] and [k for k, _ in found[6]] == ["hex"]


def test_secret_counts_of_each_kind(spark, tmp_path):
    # Made-up credentials.
    text = f"{'0af1' * 7} x password: hunter22 x {'1be2' * 7} x token=abcd1234 x secret: xyz98765 x AKIA{'Q7' * 9}"
    table(spark, [(1, text), (2, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    assert found == {1: (3, 1, 2), 2: (0, 0, 0)}


def test_spans_of_random_texts_equal_a_plain_search(spark):
    # Made-up credentials between random words.
    pick = random.Random(8)
    bits = ["password = hunter22", "é", "secret:'abc'", "0af1" * 6, "0af1" * 8, "AKIA" + "Q7" * 8, "AKIAQ7", "漢字", "token=", "word"]
    texts = [" ".join(pick.choice(bits) for _ in range(n)) for n in (0, 3, 40, 300, 1500)]
    rows = secret_scan.find_secrets(table(spark, enumerate(texts))).collect()
    patterns = {"assign": secret_scan.ASSIGNED, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
    for r in rows:
        want = sorted((m.start(), kind, m.end()) for kind, p in patterns.items() for m in re.finditer(p, texts[r.doc_id])
                      if kind != "assign" or len(m[2]) >= 6)
        assert sorted((s.start, secret_scan.KINDS[s.kind], s.stop) for s in r.spans if s.kind < 3) == want


def test_license_spellings(spark):
    full = licenses.KNOWN["MIT"][-1]
    rows = [(1, "Copyright (c) 2020 Somebody\n" + full.upper().replace("SUBLICENSE", "sub-license")), (2, "Text.\n  released under the MIT Licence!\nText."),
            (3, "The MIT License is short."), (4, None), (5, "")]
    found = {(r.doc_id, r.license, r.whole_text) for r in licenses.find_licenses(table(spark, rows)).collect()}
    assert found == {(1, "MIT", True), (2, "MIT", False)}


def test_whole_license_texts(spark):
    texts = licenses.known_texts()
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "CC-BY-SA-4.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    rows = [(i, "Copyright (c) 2020 Somebody\n" + " ".join(max(texts[name], key=len).split(" "))) for i, name in enumerate(names)]
    rows.append((99, max(texts["Apache-2.0"], key=len).split("APPENDIX")[0]))
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(table(spark, rows)).collect() if r.whole_text}
    assert found == {*enumerate(names), (99, "Apache-2.0")}


@pytest.mark.parametrize("page, text", [
    ("<nav>Menu</nav><article><h1>A &amp; B</h1><p>One<br>two\n three<p>Fo<b>ur</b></article><footer>&copy; X</footer>", "A & B\nOne two three\nFour"),
    ("<div class='sidebar'>Side</div><div id=main><p>" + BASE + "</p></div><section class=comments><article>Nice!</article></section>", BASE),
    ("<article><p>One<div class=main-menu>Menu</div><div class='text-ad'>Buy</div><p class=notice-text>Note</p>"
     "<div class='main-content has-sidebar'>Two</div><div class=entry-header>Three</div></article>", "One\nTwo\nThree"),
    ("<script>if (a<b) '</p>'</script><article><p>Cut off &am", "Cut off &am"), ("<p>short</p>", ""), ("", ""), (None, ""),
    ("<article><p class=notice>Note<p>One</p><p>Two</p></article><p>Out", "One\nTwo"),
    ("<article><ul><li class=ad>Buy<li>One</ul><div><p class=promo>Buy</div>Two</article>", "One\nTwo"),
    ("<article><div class=ad>Buy<div>now</div><p>more</div><p>One<div class=ad>Buy</article><article>Two</article>", "One\nTwo"),
    ("<article><p title='The hidden cost'>One</p><p hidden>No</p><p style='display: none'>No</p></article>", "One"),
    (f"<div><p>{BASE}</p><h2><a href=x>Linked heading</a></h2><p>The end.</p></div>", BASE + "\nLinked heading\nThe end."),
    ("<div><a href=x>Home</a></div><div>A short article of one sentence.</div>", "A short article of one sentence."),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


def test_packed_pieces_restore_the_documents(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs, capacity=256).collect()
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    want = []
    for i, t in TEXTS:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        want += [(str(i), n, a, b - a, crc(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    used: dict[int, list] = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_added_tokens_and_long_white_space_are_encoded(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(1, "kaba<|endoftext|> loden"), (2, "kaba" + " " * 1_200_000 + "loden"), (3, " " * packing.SPLITTABLE)]
    found = {r.doc_id: (r.length, r.ids_crc32) for r in packing.token_pieces(table(spark, rows), path, 1 << 21).collect()}
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in rows}
    assert 50256 in ids[1] and found == {i: (len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids.items()}


def test_packing_plan_is_close_to_the_bound():
    pick = random.Random(3)
    counts: dict[int, int] = {}
    for _ in range(4000):
        length = min(2048, int(pick.lognormvariate(6, 1)) + 1)
        counts[length] = counts.get(length, 0) + 1
    sequences, _ = packing.plan_packing(counts, 2048)
    assert sequences <= 1.01 * -(-sum(k * n for k, n in counts.items()) // 2048)


def test_quality_is_learnt_and_calibrated(spark):
    rows = [(i, prose(i, 40 + i % 60) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 50).split())) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(3, None)], "doc_id long, quality int")
    docs = table(spark, rows + [(None, None), (900, "")])
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in held)


def test_other_columns_keep_their_values(spark):
    """Columns named like those that the stages use inside come through every stage."""
    texts = [(1, BASE), (2, BASE), (3, prose(7, 90)), (4, prose(8, 90))]
    docs = spark.createDataFrame([(i, t, i * 10, f"d{i}", 5.0, f"c{i}") for i, t in texts],
                                 "doc_id long, text string, _id long, _digest string, quality_score double, component_id string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([(1, texts[2][1])], "item_id long, text string")
    left = quality.drop_low_quality(docs, labels)
    for stage in (exact_dedup.drop_exact_copies, simhash.drop_near_copies, lambda d: decontaminate.drop_contaminated(d, items)):
        left = stage(left)
        assert left.columns == docs.columns
    assert sorted(tuple(r)[2:] for r in left.collect()) == [(20, "d2", 5.0, "c2"), (40, "d4", 5.0, "c4")]


def test_empty_tables(spark):
    empty, labels = table(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [exact_dedup.drop_exact_copies(empty), simhash.drop_near_copies(empty), repeated_passages.remove_repeated_passages(empty),
               line_dedup.find_repeated_lines(empty), decontaminate.drop_contaminated(empty, items), secret_scan.find_secrets(empty),
               licenses.find_licenses(empty), packing.pack_documents(empty), quality.drop_low_quality(empty, labels)]
    assert [r.count() for r in results] == [0] * len(results)
