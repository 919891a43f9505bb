"""Classifier, TF-IDF, split and report on small hand-built rows."""

from __future__ import annotations

import os
import tempfile


from kabar.operators import sentiment as st
from kabar.plans import sentiment as plans


def test_report_example(spark):
    df = spark.createDataFrame(list(zip([-1, -1, 0, 0, 1], [-1, 0, 0, 0, 0])), "label int, pred int")
    got = {r["class"]: (round(r.precision, 6), round(r.recall, 6), round(r.f1, 6), r.support, r.accuracy)
           for r in st.classification_report(df, "label", "pred").collect()}
    assert got == {
        "-1": (1.0, 0.5, 0.666667, 2, 0.6),
        "0": (0.5, 1.0, 0.666667, 2, 0.6),
        "1": (0.0, 0.0, 0.0, 1, 0.6),
        "macro": (0.5, 0.5, 0.444444, 5, 0.6),
        "weighted": (0.6, 0.6, 0.533333, 5, 0.6),
    }


def test_tfidf_example(spark):
    df = spark.createDataFrame([(1, "aa aa bb"), (2, "aa cc"), (3, "aa dd"), (4, None)], "id long, t string")
    got = {(r.id, r.term): round(r.weight, 6) for r in st.tfidf_table(df, "id", "t").collect()}
    assert got[(1, "aa")] == 0.763228 and got[(1, "bb")] == 0.646129
    assert not any(k[0] == 4 for k in got)


def test_split_is_stable_and_near_thirty_percent(spark):
    df = spark.range(0, 20_000).withColumnRenamed("id", "sample_id")
    a = {r.split: r.rows for r in st.split_sizes(df, st.test_membership()).collect()}
    b = {r.split: r.rows for r in st.split_sizes(df.repartition(7), st.test_membership()).collect()}
    assert a == b and a["all"] == 20_000 and a["train"] + a["test"] == 20_000
    assert abs(a["test"] / 20_000 - 0.3) < 0.01


def test_separable_classes_learnt_and_reload_predicts_same(spark):
    rows = ([(i, "aa bb zz", -1) for i in range(10)] + [(10 + i, "cc dd zz", 0) for i in range(10)]
            + [(20 + i, "ee ff zz", 1) for i in range(10)])
    train = spark.createDataFrame(rows, "sample_id long, tweet_text string, sentiment_code int")
    model = st.fit_sentiment(train, stop_words=["zz"])
    # Made-up texts; one null and one empty text still get a class.
    probe = spark.createDataFrame([(1, "aa bb"), (2, "cc dd :)"), (3, "EE ff"), (4, None), (5, "")],
                                  "id int, text string")
    got = {r.id: r.sentiment for r in st.predict(model, probe).collect()}
    assert got[1] == "negatif" and got[2] == "netral" and got[3] == "positif"
    assert got[4] is not None and got[5] is not None
    path = os.path.join(tempfile.mkdtemp(prefix="kabar-model-"), "m")
    st.save_model(model, path)
    again = {r.id: r.sentiment for r in st.predict(st.load_model(path), probe).collect()}
    assert again == got


def test_model_scores_a_stream(spark, tmp_path):
    rows = [(i, "aa bb", -1) for i in range(5)] + [(10 + i, "cc dd", 1) for i in range(5)]
    model = st.fit_sentiment(spark.createDataFrame(rows, "sample_id long, tweet_text string, sentiment_code int"))
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("aa bb\ncc dd\n")
    stream = spark.readStream.text(str(src)).withColumnRenamed("value", "text")
    q = (st.predict(model, stream).writeStream.format("memory").queryName("scored_stream")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = {r.text: r.sentiment for r in spark.sql("SELECT * FROM scored_stream").collect()}
    assert got == {"aa bb": "negatif", "cc dd": "positif"}


def test_penalty_is_chosen_by_cross_validation(spark, tmp_path):
    # Made-up posts: five of six follow their words, so that every penalty beats chance.
    words = {-1: "buruk jelek", 0: "biasa saja", 1: "bagus hebat"}
    rows = [(i, words[(i + (i % 6 == 0)) % 3 - 1], i % 3 - 1) for i in range(120)]
    spark.createDataFrame(rows, "sample_id long, tweet_text string, sentiment_code int").write.parquet(str(tmp_path / "labelled_posts.parquet"))
    spark.createDataFrame([("yang", "id")], "word string, lang string").write.parquet(str(tmp_path / "stop_words.parquet"))
    got = {r.c: r for r in plans.tune_sentiment_classifier(spark, str(tmp_path), str(tmp_path / "out"), (0.1, 1.0), folds=2).collect()}
    best = max(r.cv_accuracy for r in got.values())
    assert [c for c, r in got.items() if r.chosen] == [min(c for c, r in got.items() if r.cv_accuracy == best)]
    assert all(0.6 < r.cv_accuracy <= 1 for r in got.values())
    report = plans.train_sentiment_classifier(spark, str(tmp_path), str(tmp_path / "untuned")).first()
    assert got[1.0].test_accuracy == report.accuracy
    assert st.load_model(str(tmp_path / "out" / "model")).stages


def test_small_training_sets_are_fitted_in_one_partition(spark, monkeypatch):
    parts = []

    class Watched(st.LinearSVC):
        def fit(self, dataset, params=None):
            parts.append(dataset.rdd.getNumPartitions())
            return super().fit(dataset, params)

    monkeypatch.setattr(st, "LinearSVC", Watched)
    rows = spark.createDataFrame([(w, c) for w, c in (("aa", -1), ("bb", 0), ("cc", 1)) for _ in range(8)], "tweet_text string, sentiment_code int")
    st.fit_penalties(rows.repartition(12), [0.1, 1.0], max_iter=5)
    assert parts == [1] * 6
    monkeypatch.setattr(st, "FIT_ROWS", 10)
    st.fit_sentiment(rows.repartition(12), max_iter=5)
    assert parts[6:] == [3] * 3
