"""Tables behind a topic explorer, from any topic model given as two tables.

* ``phi``:   ``topic, term, weight`` - each topic's term distribution (sums to 1).
* ``theta``: ``doc_id, topic, prob`` - each document's topic mixture.

Formulas (Sievert and Shirley 2014; Chuang, Manning and Heer 2012)::

    p(t)           = sum_d theta[d,t] len(d) / sum_d len(d)
    p(w)           = sum_t p(t) phi[t,w]
    share(t,w)     = p(t) phi[t,w] / p(w)
    saliency(w)    = p(w) sum_t q ln(q / p(t)),  q = phi[t,w] / sum_t phi[t,w]
    relevance(t,w) = lam ln phi[t,w] + (1 - lam) ln(phi[t,w] / p(w))
    JS(s,t)        = KL(phi_s || m) / 2 + KL(phi_t || m) / 2,  m = (phi_s + phi_t) / 2

The topic count k is a model parameter, so per-term work over the k topics
is bounded; everything that grows with the vocabulary or the corpus is a hash
aggregate or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _for_ranking(score: str) -> Column:
    """A score to 12 significant digits, so values equal up to floating-point error count as ties."""
    return F.format_string("%.11e", score).cast("double")


def rank_terms(phi: DataFrame, n: int = 10, model_cols: tuple[str, ...] = ()) -> DataFrame:
    """Each topic's ``n`` highest-weight terms: ``*model_cols, topic, rank, term, weight``."""
    w = Window.partitionBy(*model_cols, "topic").orderBy(F.col("weight").desc(), F.col("term"))
    return (phi.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(*model_cols, "topic", "rank", "term", "weight"))


def document_topics(theta: DataFrame, min_prob: float = 0.01) -> DataFrame:
    """Mixture rows with ``prob >= min_prob``."""
    return theta.filter(F.col("prob") >= min_prob)


def word_topics(doc_terms: DataFrame, theta: DataFrame, phi: DataFrame, doc: str = "doc_id",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Share of each topic in explaining each distinct word of each document.

    ``doc_terms`` has ``doc, *keep, term`` (one row per distinct term).
    share = theta[d,t] phi[t,w] / sum over topics of the same product.
    """
    x = doc_terms.join(phi.select("topic", "term", "weight"), ["term"]) \
        .join(theta.select(doc, "topic", "prob"), on=[doc, "topic"])
    x = x.withColumn("_p", F.col("prob") * F.col("weight"))
    total = F.sum("_p").over(Window.partitionBy(doc, "term"))
    return x.select(doc, *keep, "term", "topic", F.try_divide(F.col("_p"), total).alias("share"))


def topic_prevalence(theta: DataFrame, doc_lengths: DataFrame, doc: str = "doc_id",
                     model_cols: tuple[str, ...] = ()) -> DataFrame:
    """Share of all tokens each topic explains: ``*model_cols, topic, prevalence``.

    With ``model_cols`` (e.g. the segment), ``theta`` and ``doc_lengths`` carry
    those columns and each model is normalised by its own documents.
    """
    keys = list(model_cols)
    weighted = theta.join(doc_lengths.select(*keys, doc, "length"), on=[*keys, doc])
    per_topic = weighted.groupBy(*keys, "topic").agg(F.sum(F.col("prob") * F.col("length")).alias("_m"))
    if not keys:
        total = doc_lengths.agg(F.sum("length").cast("double")).first()[0]
        return per_topic.select("topic", F.try_divide(F.col("_m"), F.lit(total)).alias("prevalence"))
    totals = doc_lengths.groupBy(*keys).agg(F.sum("length").cast("double").alias("_total"))
    return per_topic.join(totals, on=keys).select(
        *keys, "topic", F.try_divide(F.col("_m"), F.col("_total")).alias("prevalence"))


def term_marginals(phi: DataFrame, prevalence: DataFrame, model_cols: tuple[str, ...] = ()) -> DataFrame:
    """``*model_cols, term, topic, weight, pt, pw, q`` per term and topic (k rows per term)."""
    keys = list(model_cols)
    x = phi.join(prevalence.withColumnRenamed("prevalence", "pt"), on=[*keys, "topic"])
    per_term = Window.partitionBy(*keys, "term")
    return x.select(*keys, "term", "topic", "weight", "pt",
                    F.sum(F.col("pt") * F.col("weight")).over(per_term).alias("pw"),
                    F.try_divide(F.col("weight"), F.sum("weight").over(per_term)).alias("q"))


def term_saliency(phi: DataFrame, prevalence: DataFrame, n: int = 30,
                  model_cols: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` most salient terms: ``*model_cols, rank, term, saliency``."""
    keys = list(model_cols)
    m = term_marginals(phi, prevalence, model_cols)
    sal = m.groupBy(*keys, "term").agg(
        (F.first("pw") * F.sum(F.col("q") * F.log(F.try_divide(F.col("q"), F.col("pt"))))).alias("saliency"))
    order = [_for_ranking("saliency").desc(), F.col("term")]
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return sal.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n) \
              .select(*keys, "rank", "term", "saliency")


def term_relevance(phi: DataFrame, prevalence: DataFrame, lam: float = 0.6, n: int = 30,
                   model_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per topic the ``n`` most relevant terms: ``*model_cols, topic, rank, term, relevance, share``."""
    keys = list(model_cols)
    m = term_marginals(phi, prevalence, model_cols)
    rel = m.select(
        *keys, "topic", "term",
        (F.lit(lam) * F.log("weight")
         + F.lit(1 - lam) * F.log(F.try_divide(F.col("weight"), F.col("pw")))).alias("relevance"),
        F.try_divide(F.col("pt") * F.col("weight"), F.col("pw")).alias("share"))
    w = Window.partitionBy(*keys, "topic").orderBy(_for_ranking("relevance").desc(), F.col("term"))
    return rel.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n) \
              .select(*keys, "topic", "rank", "term", "relevance", "share")


def topic_distances(phi: DataFrame) -> DataFrame:
    """Jensen-Shannon divergence of every topic pair ``s < t``: ``topic_a, topic_b, js``.

    Each term's weights are gathered into one array (k entries); its
    contribution to every pair is computed in place and summed by a hash
    aggregate with map-side combining, so no join of phi with itself is needed.
    """
    kind = phi.schema["topic"].dataType.simpleString()
    topics = F.lit([r[0] for r in phi.select("topic").distinct().sort("topic").collect()]).cast(f"array<{kind}>")
    pairs = F.flatten(F.transform(topics, lambda a: F.transform(
        F.filter(topics, lambda b: b > a), lambda b: F.struct(a.alias("topic_a"), b.alias("topic_b")))))
    per_term = phi.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("topic", "weight"))).alias("w"))
    x = per_term.select(F.explode(pairs).alias("p"), "w")
    ps = F.coalesce(F.element_at("w", F.col("p.topic_a")), F.lit(0.0))
    pt = F.coalesce(F.element_at("w", F.col("p.topic_b")), F.lit(0.0))
    m = (ps + pt) / 2

    def kl(p):
        return F.when(p > 0, p * F.log(F.try_divide(p, m))).otherwise(F.lit(0.0))

    return x.groupBy(F.col("p.topic_a").alias("topic_a"), F.col("p.topic_b").alias("topic_b")) \
            .agg((F.sum(kl(ps)) / 2 + F.sum(kl(pt)) / 2).alias("js"))


def main_topics(theta: DataFrame, doc: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``*doc, topic``: the largest topic of each document's mixture, the lowest number on a tie."""
    return theta.groupBy(*doc).agg(F.max_by("topic", F.struct("prob", -F.col("topic"))).alias("topic"))
