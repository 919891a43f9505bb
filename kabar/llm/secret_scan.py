"""Find credentials in texts by known forms and by the entropy of character windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known forms in the order in which spans that start together are listed: pattern, quick test, least length.
FORMS = {
    "assign": (ASSIGNED, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""", 6),
    "access": (r"AKIA[A-Z0-9]{16,}", r"AKIA[A-Z0-9]{16}", 20),
    "hex": (r"[0-9a-f]{24,}", r"[0-9a-f]{24}", 24),
}
KINDS = [*FORMS, "entropy"]

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Least entropy, in bits a character, of a suspicious window, by the characters of the whole candidate.
CLASSES = [(r"[0-9a-fA-F]+", 3.0), (r"[0-9a-z_=-]+|[0-9A-Z_=-]+", 3.5), (r".+", 3.8)]
#: Candidates that look random but are no secrets: no digit or no letter, paths of words, identifiers of records, stated examples.
ALLOWED = [r"[^0-9]*|[^A-Za-z]*", r"[A-Za-z]*(?:[/_=-]+(?:[A-Za-z]*|[0-9]{1,8}))+",
           r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"(?i).*(?:example|sample|dummy|placeholder).*"]
#: Matches that are listed together before the lists are joined.
BLOCK = 128
SPANS = "array<struct<start:bigint,kind:int,stop:bigint,value:string>>"


def _matches(text: Column, kind: str, pattern: str, test: str) -> Column:
    """Leftmost matches that don't overlap, with their place in code points.

    Each piece of the text runs from the end of one match to the end of the
    next, so the lengths of the pieces add up to the places. They are added up in
    blocks of :data:`BLOCK` pieces first and then over the blocks, so that no
    long list is extended match by match.
    """
    reach = F.lit(rf"(?s).*?(?:({pattern})|\z)")
    pieces = F.arrays_zip(F.regexp_extract_all(text, reach, F.lit(0)).alias("piece"),
                          F.regexp_extract_all(text, reach, F.lit(1)).alias("value"))
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, x: Column) -> Column:
        at = done["at"] + F.length(x["piece"])
        span = F.struct((at - F.length(x["value"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), at.alias("stop"), x["value"].alias("value"))
        return F.struct(at.alias("at"), F.when(x["value"] == "", done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    def within_blocks(all_: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda i: F.aggregate(F.slice(all_, i, BLOCK), none, add))

    def joined(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0).cast("bigint")), lambda known, b: F.concat(known, F.array(F.element_at(known, -1) + b["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(ends, 1, F.size(blocks)), lambda b, before: F.transform(b["spans"], lambda s: F.struct(
            (s["start"] + before).alias("start"), s["kind"].alias("kind"), (s["stop"] + before).alias("stop"), s["value"].alias("value")))))

    # One-element arrays give the pieces and the blocks a name, so that they are worked out once.
    spans = F.get(F.transform(F.transform(F.array(pieces), within_blocks), joined), F.lit(0))
    return F.when(text.rlike(test), spans).otherwise(F.array().cast(SPANS))


def _hot_windows(span: Column, window: int) -> Column:
    """The part of a candidate from its first to its last window of high entropy, with null places if none is.

    With ``c`` the count of each character, a window's entropy is
    ``log2(window) - sum(c * log2(c)) / window``. Moving on by one place changes
    the sum only by the counts of the character that leaves and the one that enters.
    """
    least = F.lit(None).cast("double")
    for form, bits in reversed(CLASSES):
        least = F.when(span["value"].rlike(f"^(?:{form})$"), F.lit(bits)).otherwise(least)
    most = (F.log2(F.lit(float(window))) - least) * window + 1e-9

    def count(of: Column, x: Column) -> Column:
        return F.size(F.filter(of, lambda y: y == x))

    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def scan(known: Column) -> Column:
        chars, most = known["chars"], known["most"]
        total = F.aggregate(F.slice(chars, 1, window), F.lit(0.0), lambda s, x: s + F.log2(count(F.slice(chars, 1, window), x).cast("double")))
        state = F.struct(total.alias("sum"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

        def move(s: Column, i: Column) -> Column:
            kept = F.slice(chars, i + 1, window - 1)
            left, entered = count(kept, F.get(chars, i - 1)), count(kept, F.get(chars, i + window - 1))
            now = F.when(i == 0, s["sum"]).otherwise(s["sum"] - weight(left + 1) + weight(left) + weight(entered + 1) - weight(entered))
            return F.struct(now.alias("sum"), F.when(now <= most, F.coalesce(s["first"], i)).otherwise(s["first"]).alias("first"),
                            F.when(now <= most, i).otherwise(s["last"]).alias("last"))

        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - window), state, move)

    # One-element arrays give the characters and the limit a name, so that they are worked out once.
    known = F.array(F.struct(F.split(span["value"], "").alias("chars"), most.alias("most")))
    return F.get(F.transform(F.transform(known, scan), lambda hot: F.struct(
        (span["start"] + hot["first"]).alias("start"), span["kind"].alias("kind"),
        (span["start"] + hot["last"] + window).alias("stop"), span["value"].alias("value"))), F.lit(0))


def find_secrets(docs: DataFrame, window: int = 20) -> DataFrame:
    """All spans of each text that look like a credential.

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``kind`` (a place in
    ``KINDS``), ``stop`` (exclusive) and ``value``, in order, one row for each
    input row. Places count code points.

    Three known forms are searched first. Besides them, runs of at least
    ``window`` characters of letters, digits and ``+/_=-`` are candidates: all
    windows of a candidate are scored by their Shannon entropy, against a least
    value for its class of characters, and allow-listed candidates are left out.
    Such spans are added even where a known form already covers them.

    Null and empty texts have no spans; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", *[_matches(text, kind, pattern, test).alias(kind) for kind, (pattern, test, _) in FORMS.items()],
                        _matches(text, "entropy", CANDIDATE, CANDIDATE).alias("candidates"))
    assigned = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= FORMS["assign"][2])
    asked = F.filter("candidates", lambda s: ~s["value"].rlike("^(?:" + "|".join(ALLOWED) + ")$"))
    hot = F.filter(F.transform(asked, lambda s: _hot_windows(s, window)), lambda s: s["start"].isNotNull())
    return found.select("doc_id", F.array_sort(F.concat(assigned, "access", "hex", hot.cast(SPANS))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
