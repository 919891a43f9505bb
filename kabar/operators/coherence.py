"""Topic coherence from co-occurrence of each topic's top words.

Measures follow Röder, Both and Hinneburg (2015): C_v, C_umass, C_uci,
C_npmi, C_p and C_a.  All of them need only

* the number of windows (or documents) that contain each top word, and
* the number that contain both words of each pair that some topic needs,

so those counts are computed once, for all topics (and all models of a grid),
from the token documents.

Window counting without per-window pair expansion: a sliding window of ``s``
tokens over a document of ``n`` tokens has ``max(n - s + 1, 1)`` positions,
and the token at position ``p`` lies in the windows starting in
``[max(0, p - s + 1), min(p, n_windows - 1)]``.  The windows containing a word
are therefore a union of intervals, merged per document and word; a pair's
count is the total overlap of the two words' interval lists.  A document's pairs
of top words are made and counted in place if a topic lists them (a bounded
list), so nothing emits every pair of words inside a window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabar.session import materialize

EPSILON = 1e-12
DOCUMENT_WINDOW = None  # a window that is the whole document (document co-occurrence)


def top_terms(phi: DataFrame, n: int = 20, model_cols: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` highest-weight terms of each topic with ``rank`` 1..n (ties by term)."""
    w = Window.partitionBy(*model_cols, "topic").orderBy(F.col("weight").desc(), F.col("term"))
    return (phi.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(*model_cols, "topic", "rank", "term"))


def _occurrences(docs: DataFrame, terms: DataFrame, doc: str, group: list[str]) -> DataFrame:
    """Positions of the given terms in every document, with the document length."""
    exploded = docs.select(*group, doc, F.size("tokens").alias("_len"),
                           F.posexplode("tokens").alias("_pos", "term"))
    return exploded.join(terms, on=[*group, "term"], how="left_semi")


def window_memberships(docs: DataFrame, terms: DataFrame, size: int | None,
                       doc: str = "doc_id", group: tuple[str, ...] = ()) -> DataFrame:
    """Merged window intervals of each (document, term): ``*group, doc, term, runs``.

    ``runs`` is an ascending array of ``struct(lo, hi)`` window-start ranges.
    ``size=None`` treats each document as one window.
    """
    group = list(group)
    occ = _occurrences(docs, terms, doc, group)
    if size is None:
        lo = F.lit(0)
        hi = F.lit(0)
    else:
        n_windows = F.greatest(F.col("_len") - size + 1, F.lit(1))
        lo = F.greatest(F.col("_pos") - size + 1, F.lit(0))
        hi = F.least(F.col("_pos"), n_windows - 1)
    occ = occ.select(*group, doc, "term", lo.alias("lo"), hi.alias("hi"))
    # Along a document both ends of the intervals only rise, so a run begins and
    # ends where neighbouring intervals leave a gap: one look at each neighbour.
    grouped = occ.groupBy(*group, doc, "term").agg(F.sort_array(F.collect_list(F.struct("lo", "hi"))).alias("iv"))
    first = F.filter("iv", lambda x, i: (i == 0) | (x["lo"] > F.get("iv", i - 1)["hi"] + 1))
    last = F.filter("iv", lambda x, i: (i == F.size("iv") - 1) | (F.get("iv", i + 1)["lo"] > x["hi"] + 1))
    runs = F.zip_with(first, last, lambda a, b: F.struct(a["lo"].alias("lo"), b["hi"].alias("hi")))
    return grouped.select(*group, doc, "term", runs.alias("runs"))


def _covered(runs: Column) -> Column:
    return F.aggregate(runs, F.lit(0).cast("long"), lambda acc, r: acc + (r["hi"] - r["lo"] + 1))


def _overlap(a: Column, b: Column) -> Column:
    """Windows in both lists of runs, by one sweep over all runs in order.

    No two runs of one list overlap. So what a run shares with the runs before it
    reaches from its own start to the farthest end seen so far.
    """
    start = F.struct(F.lit(0).cast("long").alias("shared"), F.lit(-1).alias("reach"))

    def sweep(done: Column, x: Column) -> Column:
        shared = F.greatest(F.least(done["reach"], x["hi"]) - x["lo"] + 1, F.lit(0))
        return F.struct((done["shared"] + shared).alias("shared"), F.greatest(done["reach"], x["hi"]).alias("reach"))

    return F.aggregate(F.sort_array(F.concat(a, b)), start, sweep, lambda done: done["shared"])


def cooccurrence_counts(docs: DataFrame, pairs: DataFrame, size: int | None, doc: str = "doc_id",
                        group: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Window counts for a list of needed term pairs, per document ``group``.

    ``pairs`` has ``*group, a, b`` (bounded: topics x top-n squared).  Returns
    (``*group, term, n_term``; ``*group, a, b, n_ab``; ``*group, total``), where
    ``total`` counts every window of every non-empty document of the group.
    """
    group = list(group)
    pairs = pairs.select(*group, "a", "b").distinct()
    terms = pairs.select(*group, F.col("a").alias("term")).union(
        pairs.select(*group, F.col("b").alias("term"))).distinct()
    # Memberships feed three aggregates and joins; write them once.
    member = materialize(window_memberships(docs, terms, size, doc, tuple(group)), "memberships")
    singles = member.groupBy(*group, "term").agg(F.sum(_covered(F.col("runs"))).alias("n_term"))
    # A document's runs come together once, and its pairs are made where they are counted: tasks
    # add up each pair before anything is sent, however many documents hold it.
    wanted = pairs.select(*group, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    together = member.groupBy(*group, doc).agg(F.sort_array(F.collect_list(F.struct("term", "runs"))).alias("found"))
    first = together.select(*group, "found", F.posexplode("found").alias("_at", "x"))
    within = first.select(*group, "x", F.explode(F.slice("found", F.col("_at") + 1, F.size("found"))).alias("y"))
    counted = (within.select(*group, F.col("x.term").alias("a"), F.col("y.term").alias("b"), F.col("x.runs").alias("ra"), F.col("y.runs").alias("rb"))
               .join(F.broadcast(wanted), [*group, "a", "b"]).groupBy(*group, "a", "b").agg(F.sum(_overlap(F.col("ra"), F.col("rb"))).alias("n_ab")))
    swapped = counted.filter("a != b").select(*group, F.col("b").alias("a"), F.col("a").alias("b"), "n_ab")
    both = counted.unionByName(swapped).join(pairs, [*group, "a", "b"], "left_semi")
    lengths = docs.select(*group, F.size("tokens").alias("n")).filter(F.col("n") > 0)
    per_doc = F.lit(1) if size is None else F.greatest(F.col("n") - size + 1, F.lit(1))
    total = lengths.groupBy(*group).agg(F.sum(per_doc).cast("long").alias("total"))
    return singles, both, total


def _pair_grid(top: DataFrame, keys: list[str]) -> DataFrame:
    """Every ordered pair (a, b) of top words within a topic, with their ranks."""
    a = top.select(*keys, F.col("rank").alias("ra"), F.col("term").alias("a"))
    b = top.select(*keys, F.col("rank").alias("rb"), F.col("term").alias("b"))
    return a.join(b, on=keys)


def _probabilities(top: DataFrame, docs: DataFrame, size: int | None, keys: list[str],
                   doc: str, group: tuple[str, ...]) -> DataFrame:
    """``*keys, ra, a, rb, b, pa, pb, pab, na, nb, nab, total`` over top words that occur.

    Counts are taken within each document ``group`` and shared by every model
    and topic of the group.
    """
    group = list(group)
    # The top words are referenced by every branch of the plan; write them once.
    top = materialize(top.select(*keys, "rank", "term"), "coherence_top_words")
    grid = _pair_grid(top, keys)
    singles, both, total = cooccurrence_counts(docs, grid.select(*group, "a", "b"), size, doc, tuple(group))
    present = singles.filter(F.col("n_term") > 0)
    g = (grid.join(present.select(*group, F.col("term").alias("a"), F.col("n_term").alias("na")), [*group, "a"])
         .join(present.select(*group, F.col("term").alias("b"), F.col("n_term").alias("nb")), [*group, "b"])
         .join(both, on=[*group, "a", "b"], how="left"))
    if group:
        g = g.join(total, on=group)
    else:
        g = g.withColumn("total", F.lit(total.first()[0] if total.count() else 0))
    tot = F.col("total").cast("double")
    n_ab = F.when(F.col("a") == F.col("b"), F.col("na")).otherwise(F.coalesce("n_ab", F.lit(0)))
    return g.select(*keys, "ra", "a", "rb", "b",
                    F.try_divide(F.col("na"), tot).alias("pa"), F.try_divide(F.col("nb"), tot).alias("pb"),
                    F.try_divide(n_ab, tot).alias("pab"), F.col("na"), F.col("nb"), n_ab.alias("nab"), tot.alias("total"))


def _npmi(pa: Column, pb: Column, pab: Column) -> Column:
    return F.try_divide(F.log(F.try_divide(pab + EPSILON, pa * pb)), -F.log(pab + EPSILON))


def _indirect_cosine(npmi: DataFrame, keys: list[str]) -> DataFrame:
    """For each topic word a: cos(v_a, sum over b of v_b), with v_a = npmi(a, .)."""
    total = npmi.groupBy(*keys, F.col("b").alias("c")).agg(F.sum("v").alias("s"))
    s_norm = total.groupBy(*keys).agg(F.sqrt(F.sum(F.col("s") * F.col("s"))).alias("s_norm"))
    joined = npmi.withColumnRenamed("b", "c").join(total, on=[*keys, "c"])
    dots = joined.groupBy(*keys, "a").agg(F.sum(F.col("v") * F.col("s")).alias("dot"),
                                          F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("a_norm"))
    return dots.join(s_norm, on=keys).select(
        *keys, "a", F.try_divide(F.col("dot"), F.col("a_norm") * F.col("s_norm")).alias("cos"))


def coherence_cv(top: DataFrame, docs: DataFrame, window: int = 110,
                 model_cols: tuple[str, ...] = (), doc: str = "doc_id",
                 group: tuple[str, ...] = ()) -> DataFrame:
    """C_v per topic: ``*model_cols, topic, coherence, model`` (model = mean over topics).

    ``top`` has ``*model_cols, topic, rank, term``; ``docs`` has ``*group``,
    ``doc`` and ``tokens``, where ``group`` (a subset of ``model_cols``, e.g.
    the segment) says which documents score which models.  Top words that never occur are dropped; pairs that never
    co-occur count with probability 0.
    """
    keys = [*model_cols, "topic"]
    p = _probabilities(top, docs, window, keys, doc, group)
    npmi = p.select(*keys, "a", "b", _npmi(F.col("pa"), F.col("pb"), F.col("pab")).alias("v"))
    cos = _indirect_cosine(npmi, keys)
    per_topic = cos.groupBy(*keys).agg(F.avg("cos").alias("coherence"))
    model = Window.partitionBy(*model_cols) if model_cols else Window.partitionBy()
    return per_topic.withColumn("model", F.avg("coherence").over(model))


def coherence_measures(top: DataFrame, docs: DataFrame, uci_window: int = 10,
                       model_cols: tuple[str, ...] = (), doc: str = "doc_id",
                       group: tuple[str, ...] = ()) -> DataFrame:
    """C_umass, C_uci and C_npmi per topic: ``*model_cols, topic, measure, value``.

    u_mass uses document co-occurrence over pairs i > j of the ranked top
    words, ``ln((D(wi, wj) + 1) / D(wj))``; c_uci and c_npmi use sliding
    windows of ``uci_window`` tokens over pairs i < j.
    """
    keys = [*model_cols, "topic"]
    d = _probabilities(top, docs, DOCUMENT_WINDOW, keys, doc, group).filter(F.col("ra") > F.col("rb"))
    umass = d.groupBy(*keys).agg(F.avg(F.log(F.try_divide(F.col("nab") + 1, F.col("nb")))).alias("value")) \
             .withColumn("measure", F.lit("u_mass"))
    w = _probabilities(top, docs, uci_window, keys, doc, group).filter(F.col("ra") < F.col("rb"))
    pmi = F.log(F.try_divide(F.col("pab") + EPSILON, F.col("pa") * F.col("pb")))
    uci = w.groupBy(*keys).agg(F.avg(pmi).alias("value")).withColumn("measure", F.lit("c_uci"))
    npmi = w.groupBy(*keys).agg(F.avg(_npmi(F.col("pa"), F.col("pb"), F.col("pab"))).alias("value")) \
            .withColumn("measure", F.lit("c_npmi"))
    cols = [*keys, "measure", "value"]
    return umass.select(*cols).unionByName(uci.select(*cols)).unionByName(npmi.select(*cols))


def coherence_cp_ca(top: DataFrame, docs: DataFrame, cp_window: int = 70, ca_window: int = 5,
                    model_cols: tuple[str, ...] = (), doc: str = "doc_id",
                    group: tuple[str, ...] = ()) -> DataFrame:
    """C_p and C_a per topic: ``*model_cols, topic, measure, value``.

    C_p: sliding windows of ``cp_window`` tokens, one-preceding segmentation
    (each word against every higher-ranked word) and Fitelson's confirmation
    ``(P(a|b) - P(a|not b)) / (P(a|b) + P(a|not b))``, averaged.
    C_a: windows of ``ca_window`` tokens, NPMI context vectors over the topic's
    words, and the mean cosine of every pair of distinct words.
    """
    keys = [*model_cols, "topic"]
    p = _probabilities(top, docs, cp_window, keys, doc, group).filter(F.col("ra") > F.col("rb"))
    given = F.try_divide(F.col("nab"), F.col("nb"))
    given_not = F.coalesce(F.try_divide(F.col("na") - F.col("nab"), F.col("total") - F.col("nb")), F.lit(0.0))
    fitelson = F.coalesce(F.try_divide(given - given_not, given + given_not), F.lit(0.0))
    cp = p.groupBy(*keys).agg(F.avg(fitelson).alias("value")).withColumn("measure", F.lit("c_p"))
    q = _probabilities(top, docs, ca_window, keys, doc, group)
    v = q.select(*keys, "a", "b", _npmi(F.col("pa"), F.col("pb"), F.col("pab")).alias("v"))
    x = v.select(*keys, F.col("a").alias("i"), F.col("b").alias("k"), F.col("v").alias("vi"))
    y = v.select(*keys, F.col("a").alias("j"), F.col("b").alias("k"), F.col("v").alias("vj"))
    pairs = x.join(y, on=[*keys, "k"]).filter(F.col("i") != F.col("j"))
    cos = pairs.groupBy(*keys, "i", "j").agg(
        F.try_divide(F.sum(F.col("vi") * F.col("vj")),
                     F.sqrt(F.sum(F.col("vi") * F.col("vi"))) * F.sqrt(F.sum(F.col("vj") * F.col("vj")))).alias("cos"))
    ca = cos.groupBy(*keys).agg(F.avg("cos").alias("value")).withColumn("measure", F.lit("c_a"))
    cols = [*keys, "measure", "value"]
    return cp.select(*cols).unionByName(ca.select(*cols))


def asymmetric_prior(k: int) -> list[float]:
    """``1 / (i + sqrt(k))`` for i = 0..k-1, scaled to sum to 1."""
    raw = [1.0 / (i + math.sqrt(k)) for i in range(k)]
    total = sum(raw)
    return [r / total for r in raw]
