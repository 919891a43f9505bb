"""Find benchmark items inside training documents by MinHash sketches and exact containment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kabar.session import materialize


def word_shingles(texts: DataFrame, into: str, shingle: int) -> DataFrame:
    """Replace ``text`` by the hashes of all its word shingles, repeats included, in column ``into``.

    Words are runs of letters and digits in lower case. A text of fewer words is
    one shingle; one without words, and a null text, gives null.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - shingle + 1, F.lit(1)))
        return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, shingle))))

    # The one-element array gives the words a name, so that they are split once.
    return texts.withColumn(into, F.get(F.transform(F.array(words), hashes), F.lit(0))).drop("text")


def find_benchmark_items(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Documents that contain at least ``threshold`` of an item's distinct word shingles.

    Returns ``doc_id``, ``item_id`` and ``containment``, one row for each such pair.

    Items are partitioned by size: partition ``p`` holds those of up to ``2**p``
    shingles. An item's MinHash sketch is its smallest hashes, one more than an
    item of the largest size in the partition could miss at the threshold, so
    every document that contains the item has at least one of them, however long
    it is. Only pairs that share a sketch hash are verified on all shingles.

    Null and blank texts match nothing. An item shorter than a shingle matches
    only a document of exactly the same words. Rows that share a ``doc_id`` or an
    ``item_id`` are each judged on their own and reported once, with the highest
    containment; a null id is an id like any other. Other columns are ignored.
    """
    known = materialize(
        word_shingles(items.select("item_id", "text"), "item", shingle)
        .select("item_id", F.array_sort(F.array_distinct("item")).alias("item")).filter("item is not null")
        .withColumn("item_row", F.monotonically_increasing_id()), "benchmark-shingles")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("item"))))
    sketch_size = (F.floor(largest * (1 - threshold) + 1e-9) + 1).cast("int")
    sketches = materialize(known.select("item_row", F.explode(F.slice("item", 1, sketch_size)).alias("hash")), "benchmark-sketches")

    # explode_outer, since explode would first test the size of the array and so build it twice.
    hashed = word_shingles(docs.select("doc_id", "text"), "hashes", shingle).select("doc_id", F.explode_outer("hashes").alias("hash"))
    pairs = materialize(hashed.join(sketches, "hash").select("doc_id", "item_row").distinct(), "benchmark-candidates")

    asked = pairs.select(F.col("doc_id").alias("asked_id")).distinct()
    texts = docs.select("doc_id", "text").join(asked, F.col("doc_id").eqNullSafe(F.col("asked_id")), "left_semi")
    found = (word_shingles(texts, "doc", shingle).join(pairs.withColumnRenamed("doc_id", "asked_id"), F.col("doc_id").eqNullSafe(F.col("asked_id")))
             .join(known, "item_row")
             .withColumn("containment", F.size(F.array_intersect("item", "doc")) / F.size("item")))
    return (found.filter(F.col("containment") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id stay."""
    found = find_benchmark_items(docs, items, shingle, threshold).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
