"""Text column functions on small hand-built rows, including odd ones.

All post texts, mentions and links below are made up for the tests.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from kabar.functions import text as tx
from kabar.functions.time import format_time, parse_post_time


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_strip_non_ascii(spark):
    got = _apply(spark, tx.strip_non_ascii, ["café 😀 ok", "😀", "", None, "plain"])
    assert got == ["caf  ok", "", None, None, "plain"]


def test_clean_post(spark):
    got = _apply(spark, tx.clean_post, [
        "RT @budi_99: Mantap!! https://t.co/x1 #kerja", "PARTAI SMART", "lihat www.contoh.id",
        "a\nb", "!!!", None, "  dua   spasi  ",
    ])
    assert got == ["99 Mantap kerja", "PAAI SMA", "lihat www contoh id", "a b", "", None, "dua spasi"]


def test_clean_post_whole_word_rt(spark):
    got = _apply(spark, lambda c: tx.clean_post(c, whole_word_rt=True), ["RT PARTAI"])
    assert got == ["PARTAI"]


def test_remove_words(spark):
    got = _apply(spark, lambda c: tx.remove_words(c, ["yang", "dan"]),
                 ["Yang baik yang dan benar", "yang dan", None, "a  b"])
    assert got == ["Yang baik benar", "", None, "a  b"]


def test_normalizer_examples(spark):
    got = _apply(spark, lambda c: tx.normalize_training_text(c, []), [
        "mantaaaap :)", "@budi_99 cek http://a.id/x #Pemilu2014", "kata: pemilu", '"sedih" :(',
        None, "aAa", "Aa", "a    b", "xD <3 ;-)",
    ])
    assert got == ["mantaap  EMO POS ", " cek URL Pemilu  ", "kata EMO POS emilu", "sedih  EMO NEG ",
                   None, "aa", "AA", "a  b", " EMO POS  EMO POS  EMO POS "]


def test_normalizer_sql_matches_columns(spark):
    values = ["mantaaaap :)", "@budi_99 cek http://a.id/x #Pemilu2014", "kata: pemilu yang", None, "'x' :'("]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    a = [r[0] for r in df.select(tx.normalize_training_text("t", ["yang"])).collect()]
    b = [r[0] for r in df.selectExpr(tx.normalize_training_sql("t", ["yang"])).collect()]
    assert a == b


def test_fold_to_ascii(spark):
    got = _apply(spark, tx.fold_to_ascii, ["Café crème", "Straße", "Ærø łódź", "“hi” – ok…", "😀x", None, "ﬁne"])
    assert got == ["Cafe creme", "Strasse", "AEro lodz", '"hi" - ok...', "x", None, "fine"]


def test_fold_matches_python_rule(spark):
    # Made-up strings mixing scripts, to compare with a direct Python version.
    values = ["Ünïcödé", "naïve façade", "Ⅻ ½ ㎏", "Ｆｕｌｌ", "Œuvre þing"]
    def py(s):
        d = "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch))
        for a, b in tx.ASCII_SPELLINGS.items():
            d = d.replace(a, b)
        return "".join(ch for ch in d if ord(ch) < 128)
    assert _apply(spark, tx.fold_to_ascii, values) == [py(v) for v in values]


def test_tokenize(spark):
    got = _apply(spark, tx.tokenize, ["Café a b2b abc123de _x foo_bar mempertanggungjawabkan", None, ""])
    assert got == [["cafe", "abc", "de", "foo_bar"], [], []]


def test_text_words(spark):
    got = _apply(spark, tx.text_words, ["#Kopi, KOPI!! kopi_susu kopinya"])
    assert got == [["kopi", "kopi", "kopi", "susu", "kopinya"]]


def test_parse_post_time(spark):
    got = _apply(spark, parse_post_time, [
        "Fri Dec 27 08:00:21 +0000 2019", "Fri Dec 27 15:00:21 +0700 2019", "junk", "", None,
        "2019-12-27T08:00:21Z", "Mon Dec 27 08:00:21 +0000 2019",
    ])
    assert [str(x) if x else None for x in got] == [
        "2019-12-27 08:00:21", "2019-12-27 08:00:21", None, None, None, None, "2019-12-27 08:00:21"]


def test_format_time(spark):
    df = spark.createDataFrame([("2019-12-27 08:00:21",)], "s string").select(F.to_timestamp("s").alias("t"))
    assert df.select(format_time("t", "chart"), format_time("t")).first() == ("12/27/2019 08:00:21", "2019-12-27 08:00:21")


def test_format_time_is_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
        df = spark.createDataFrame([("2019-12-27T08:00:21Z",)], "s string").select(F.to_timestamp("s").alias("t"))
        assert df.select(format_time("t", "chart")).first()[0] == "12/27/2019 08:00:21"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
