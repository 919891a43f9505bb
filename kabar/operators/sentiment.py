"""Three-class sentiment classifier: normaliser, TF-IDF and pairwise linear SVMs.

The fitted model is an ordinary Spark ML ``PipelineModel`` of stock stages:

1. ``SQLTransformer`` - the training normaliser (emoticons, links, mentions,
   hashtags, letters only, squeezed repeats, stop words), so scoring sees raw text;
2. ``RegexTokenizer`` - lower-cased runs of two or more word characters;
3. ``CountVectorizerModel`` - the full training vocabulary;
4. ``ElementwiseProduct`` - smoothed IDF ``ln((1 + N) / (1 + df)) + 1``;
5. ``Normalizer`` - L2 norm per document;
6. one ``LinearSVCModel`` per pair of classes (hinge loss, C = 1, i.e.
   ``regParam = 1 / (C * n_pair)``, intercept not regularised);
7. ``SQLTransformer`` - majority vote over the pairs, lowest code on a tie,
   and the class name.

Every stage also works on streaming DataFrames, which a one-vs-rest wrapper
does not, and the pipeline saves and loads without custom code.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import (CountVectorizer, ElementwiseProduct, IDF, Normalizer, RegexTokenizer,
                                SQLTransformer)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabar.functions.text import normalize_training_sql
from kabar.operators.counts import SENTIMENT_CODES

TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
MODEL_INPUT = "text"
# The largest size that CountVectorizer takes, so that no term is left out.
MAX_VOCABULARY = (1 << 31) - 1
#: Training rows of one partition. Every iteration of a fit is a job, and small ones cost more to start than to run.
FIT_ROWS = 1 << 16


# --------------------------------------------------------------------------
# Splits and TF-IDF as tables
# --------------------------------------------------------------------------


def test_membership(id_col: str = "sample_id", seed: int = 42, test_fraction: float = 0.3) -> Column:
    """True for rows in the test split: a seeded hash of the id, so membership
    is stable across runs and partitionings."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1_000_000))
    return bucket < F.lit(int(round(test_fraction * 1_000_000)))


def eligible_labelled(df: DataFrame, text: str = "tweet_text", label: str = "sentiment_code",
                      codes: Sequence[int] = (-1, 0, 1)) -> DataFrame:
    """Rows with a text and a known class code."""
    return df.filter(F.col(text).isNotNull() & F.col(label).isin(*codes))


def split_sizes(df: DataFrame, is_test: Column) -> DataFrame:
    """Row counts of the whole set and of the train and test parts: ``split, rows``."""
    part = F.when(is_test, "test").otherwise("train")
    counts = df.select(part.alias("split")).rollup("split").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(F.coalesce("split", F.lit("all")).alias("split"), "rows")


def terms(c: Column | str) -> Column:
    """Lower-cased maximal runs of two or more word characters (letters, digits, '_')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(c), F.lit(TERM_PATTERN), 0)


def tfidf_table(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF of every term of every document: ``id, term, weight``."""
    docs = df.filter(F.col(text_col).isNotNull())
    n_docs = docs.count()
    tf = (docs.select(id_col, F.explode(terms(text_col)).alias("term"))
          .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))
    df_t = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(1.0 + n_docs)) / (F.col("df") + 1)) + 1
    raw = tf.join(df_t, ["term"]).select(id_col, "term", (F.col("tf") * idf).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", F.try_divide(F.col("w"), norm).alias("weight"))


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------


def accuracy(df: DataFrame, label: str, pred: str) -> Column:
    """Share of rows whose prediction equals the label (an aggregate expression)."""
    return F.avg((F.col(label) == F.col(pred)).cast("double"))


def classification_report(df: DataFrame, label: str, pred: str,
                          classes: Sequence[int] = (-1, 0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class, their macro and weighted means, and accuracy.

    One global aggregate of per-class counts, then arithmetic on that one row;
    any 0/0 is 0.  Rows: one per class, then ``macro`` and ``weighted``.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == F.col(pred)).alias("correct")]
    for i, c in enumerate(classes):
        aggs += [F.count_if((F.col(label) == c) & (F.col(pred) == c)).alias(f"tp{i}"),
                 F.count_if(F.col(pred) == c).alias(f"pc{i}"),
                 F.count_if(F.col(label) == c).alias(f"tc{i}")]
    row = df.agg(*aggs)

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))

    per_class = []
    for i, c in enumerate(classes):
        p = ratio(F.col(f"tp{i}"), F.col(f"pc{i}"))
        r = ratio(F.col(f"tp{i}"), F.col(f"tc{i}"))
        f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
        per_class.append((str(c), p, r, f1, F.col(f"tc{i}")))
    k = len(classes)
    total_support = sum((s for *_, s in per_class), F.lit(0))
    macro = [sum((x[j] for x in per_class), F.lit(0.0)) / k for j in (1, 2, 3)]
    weighted = [ratio(sum((x[j] * x[4] for x in per_class), F.lit(0.0)), total_support) for j in (1, 2, 3)]
    rows = [F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                     s.cast("long").alias("support"))
            for name, p, r, f, s in per_class]
    rows.append(F.struct(F.lit("macro").alias("class"), *[m.alias(n) for m, n in zip(macro, ("precision", "recall", "f1"))],
                         F.col("n").cast("long").alias("support")))
    rows.append(F.struct(F.lit("weighted").alias("class"),
                         *[w.alias(n) for w, n in zip(weighted, ("precision", "recall", "f1"))],
                         F.col("n").cast("long").alias("support")))
    acc = ratio(F.col("correct"), F.col("n"))
    return row.select(F.explode(F.array(*rows)).alias("r"), acc.alias("accuracy")) \
              .select("r.class", "r.precision", "r.recall", "r.f1", "r.support", "accuracy")


# --------------------------------------------------------------------------
# The classifier
# --------------------------------------------------------------------------


def _vote_sql(pairs: list[tuple[int, int]], classes: list[int], names: dict[int, str]) -> str:
    votes = {}
    for c in classes:
        terms_ = []
        for i, (a, b) in enumerate(pairs):
            if c == a:
                terms_.append(f"CASE WHEN pair_{i} = 1.0 THEN 1 ELSE 0 END")
            elif c == b:
                terms_.append(f"CASE WHEN pair_{i} = 1.0 THEN 0 ELSE 1 END")
        votes[c] = " + ".join(terms_) if terms_ else "0"
    # Highest vote count wins; on a tie the lowest class code.
    cases = []
    for idx, c in enumerate(classes):
        rivals = [f"({votes[c]}) >= ({votes[o]})" for o in classes[idx + 1:]]
        rivals += [f"({votes[c]}) > ({votes[o]})" for o in classes[:idx]]
        cond = " AND ".join(rivals) if rivals else "TRUE"
        cases.append(f"WHEN {cond} THEN {c}")
    code = "CASE " + " ".join(cases) + " END"
    name = "CASE " + " ".join(f"WHEN ({code}) = {c} THEN '{names.get(c, str(c))}'" for c in classes) + " END"
    return f"SELECT *, {code} AS predicted_code, {name} AS sentiment FROM __THIS__"


def fit_sentiment(train: DataFrame, stop_words: Sequence[str] = (), text: str = "tweet_text",
                  label: str = "sentiment_code", c: float = 1.0, max_iter: int = 100,
                  names: dict[int, str] = SENTIMENT_CODES) -> PipelineModel:
    """Fit the pipeline on labelled rows; the model scores a column named :data:`MODEL_INPUT`.

    Vocabulary and IDF come from ``train`` only.  A class absent from
    ``train`` gets no pairwise model and is never predicted.
    """
    return fit_penalties(train, [c], stop_words, text, label, max_iter, names)[c]


def fit_penalties(train: DataFrame, penalties: Sequence[float], stop_words: Sequence[str] = (), text: str = "tweet_text",
                  label: str = "sentiment_code", max_iter: int = 100,
                  names: dict[int, str] = SENTIMENT_CODES) -> dict[float, PipelineModel]:
    """The model of :func:`fit_sentiment` for each penalty; they share one vocabulary and one set of vectors."""
    train = train.select(F.col(text).alias(MODEL_INPUT), label)
    normalise = SQLTransformer(statement=(
        f"SELECT *, {normalize_training_sql('_text_in', stop_words)} AS _normalized FROM "
        f"(SELECT *, coalesce(`{MODEL_INPUT}`, '') AS _text_in FROM __THIS__)"))
    tokenizer = RegexTokenizer(inputCol="_normalized", outputCol="_terms", pattern=TERM_PATTERN,
                               gaps=False, toLowercase=True)
    counts = CountVectorizer(inputCol="_terms", outputCol="_tf", vocabSize=MAX_VOCABULARY, minDF=1.0)
    features = Pipeline(stages=[normalise, tokenizer, counts]).fit(train)
    tf = features.transform(train).select(label, "_tf").persist()
    idf_model = IDF(inputCol="_tf", outputCol="_idf_raw").fit(tf)
    smoothed = ElementwiseProduct(scalingVec=DenseVector([v + 1.0 for v in idf_model.idf.toArray()]),
                                  inputCol="_tf", outputCol="_tfidf_raw")
    norm = Normalizer(inputCol="_tfidf_raw", outputCol="_tfidf", p=2.0)
    vectors = (norm.transform(smoothed.transform(tf)).select(label, "_tfidf")
               .coalesce(idf_model.numDocs // FIT_ROWS + 1).persist())
    sizes = {r[label]: r["count"] for r in vectors.groupBy(label).count().collect()}
    tf.unpersist()
    present = sorted(sizes)
    pairs = list(itertools.combinations(present, 2))

    def fit_pair(c: float, i: int):
        a, b = pairs[i]
        rows = vectors.filter(F.col(label).isin(a, b)).select(
            (F.col(label) == a).cast("double").alias("_y"), "_tfidf")
        n_pair = sizes[a] + sizes[b]
        svc = LinearSVC(featuresCol="_tfidf", labelCol="_y", predictionCol=f"pair_{i}",
                        rawPredictionCol=f"pair_raw_{i}", regParam=1.0 / (c * n_pair),
                        standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-6)
        return svc.fit(rows)

    # The pairwise fits are independent distributed jobs; submit them together.
    with ThreadPoolExecutor(max_workers=max(1, min(16, len(pairs) * len(penalties)))) as pool:
        fits = {c: [pool.submit(fit_pair, c, i) for i in range(len(pairs))] for c in penalties}
        svms = {c: [f.result() for f in of_penalty] for c, of_penalty in fits.items()}
    vectors.unpersist()
    vote = SQLTransformer(statement=_vote_sql(pairs, present, names))
    return {c: PipelineModel(stages=[*features.stages, smoothed, norm, *svms[c], vote]) for c in penalties}


def cross_validate(train: DataFrame, fold: Column, folds: int, penalties: Sequence[float], stop_words: Sequence[str] = (),
                   text: str = "tweet_text", label: str = "sentiment_code") -> dict[float, float | None]:
    """For each penalty the share of rows whose class is predicted by a model of the other folds.

    ``fold`` gives each row a number from 0 to ``folds - 1``. A fold's vocabulary,
    IDF and weights come from the other folds alone. Without rows the share is null.
    """
    hits, rows = dict.fromkeys(penalties, 0), 0
    for k in range(folds):
        held_out = train.filter(fold == k)
        size = held_out.count()
        if not size:
            continue
        rows += size
        for c, model in fit_penalties(train.filter(fold != k), penalties, stop_words, text, label).items():
            hits[c] += predict(model, held_out, text, [label]).filter(F.col("predicted_code") == F.col(label)).count()
    return {c: hits[c] / rows if rows else None for c in penalties}


def predict(model: PipelineModel, df: DataFrame, text: str = MODEL_INPUT,
            keep: Sequence[str] | None = None) -> DataFrame:
    """Classify the ``text`` column: ``df`` columns (or ``keep``) plus ``predicted_code``, ``sentiment``."""
    cols = list(keep) if keep is not None else df.columns
    source = df if text == MODEL_INPUT else df.withColumn(MODEL_INPUT, F.col(text))
    scored = model.transform(source)
    return scored.select(*cols, "predicted_code", "sentiment")


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted classifier; refuses an existing path."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
