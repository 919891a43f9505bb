"""Exact search for the vectors of the highest inner products, by a tree of metric nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabar.session import materialize

#: Inner products are whole numbers; bounds computed in floating point get this much slack.
SLACK = 1e-3


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` from all rows of ``b``."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def score_bounds(norms: np.ndarray, gaps: np.ndarray, largest: np.ndarray | float) -> np.ndarray:
    """Upper bounds of inner products with queries of the given ``norms``.

    ``gaps`` are lower bounds of the distances, ``largest`` the longest vector.
    Follows from ``2 x.y = |x|^2 + |y|^2 - |x - y|^2``.
    """
    return (norms ** 2 + largest ** 2 - np.maximum(gaps, 0) ** 2) / 2 + SLACK


class MetricNode:
    """Vectors in pages around pivots, each page with its covering radius and each vector with its distance to the pivot."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = 512):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        self.pivots = vectors[:: max(1, page)][: max(1, len(ids) // page)]
        parent = _distances(vectors, self.pivots)
        home = parent.argmin(1)
        self.pages = []
        for p in range(len(self.pivots)):
            rows = np.flatnonzero(home == p)
            for rows in np.split(rows, range(page, len(rows), page)):
                self.pages.append((p, ids[rows], vectors[rows], parent[rows, p]))
        self.parents = np.array([p for p, *_ in self.pages])
        self.radii = np.array([d.max(initial=0) for *_, d in self.pages])
        self.largest = np.array([np.sqrt((v * v).sum(1).max(initial=0)) for _, _, v, _ in self.pages])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """The ``k`` best vectors for each query, itself excepted: ``(query number, id, score)``.

        Every query opens the page with its highest bound first and stops where
        no bound reaches its k-th best score. Queries that open the same page
        are compared with it together. ``floors`` are scores that the k-th best
        is known to reach.
        """
        floors, norms = floors.astype(float), np.sqrt((queries * queries).sum(1))
        to_pivots = _distances(queries, self.pivots)
        bounds = score_bounds(norms[:, None], to_pivots[:, self.parents] - self.radii, self.largest)
        order = np.argsort(-bounds, axis=1, kind="stable")
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for turn in range(len(self.pages)):
            wanted = np.take_along_axis(order, np.full((len(queries), 1), turn), 1)[:, 0]
            open_now = np.flatnonzero(np.take_along_axis(bounds, wanted[:, None], 1)[:, 0] >= floors)
            if not len(open_now):
                break
            found = [best]
            by_page = open_now[np.argsort(wanted[open_now], kind="stable")]
            for rows in np.split(by_page, np.flatnonzero(np.diff(wanted[by_page])) + 1):
                found.append(self._open(self.pages[wanted[rows[0]]], rows, query_ids, queries, norms, to_pivots, floors, k))
            best, counts = _best(*(np.concatenate(c) for c in zip(*found)), k)
            full = np.flatnonzero(counts == k)
            floors[full] = np.maximum(floors[full], best[2][counts.cumsum()[full] - 1])
        return best

    @staticmethod
    def _open(page, rows, query_ids, queries, norms, to_pivots, floors, k) -> tuple[np.ndarray, ...]:
        """Compare queries with the vectors of a page, save those that the stored distances rule out for all of them."""
        parent, ids, vectors, distances = page
        gaps = np.abs(to_pivots[rows, parent][:, None] - distances)
        near = (score_bounds(norms[rows, None], gaps, np.sqrt((vectors * vectors).sum(1))) >= floors[rows, None]).any(0)
        ids, scores = ids[near], queries[rows] @ vectors[near].T
        scores[query_ids[rows, None] == ids] = -np.inf
        hits = (scores >= floors[rows, None]) & (scores > -np.inf)
        for crowded in np.flatnonzero(hits.sum(1) > k):
            cut = np.argsort(-scores[crowded], kind="stable")[k:]
            hits[crowded, cut] = False
        query, at = hits.nonzero()
        return rows[query], ids[at], scores[query, at]


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """The ``k`` highest scores of each query, smaller ids first on a tie, and how many each query has."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    counts = np.bincount(query) if len(query) else np.zeros(0, np.int64)
    rank = np.arange(len(query)) - np.repeat(counts.cumsum() - counts, counts)
    kept = rank < k
    return (query[kept], ids[kept], scores[kept]), np.minimum(counts, k)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _assign(pivots: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The node of every vector, and a score that its k-th best partner reaches at least."""
        for batch in batches:
            vectors, ids = _matrix(batch["vector"]), batch["vec_id"].to_numpy()
            distances = _distances(vectors, pivots)
            node, scores = distances.argmin(1), vectors @ sample.T
            scores[ids[:, None] == sample_ids] = -np.inf
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(sample) >= k else np.full(len(ids), -np.inf)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], batch["query"], pa.array(node.astype(np.int32)), pa.array(distances.min(1)),
                 pa.array(np.sqrt((vectors * vectors).sum(1))), pa.array(floor)],
                ["vec_id", "vector", "query", "node", "distance", "norm", "floor"])
    return assign


def _route(pivots: np.ndarray, nodes: np.ndarray, radii: np.ndarray, largest: np.ndarray):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every query once for each node that may hold one of its best partners."""
        for batch in batches:
            vectors, floors = _matrix(batch["vector"]), batch["floor"].to_numpy()
            bounds = score_bounds(np.sqrt((vectors * vectors).sum(1))[:, None], _distances(vectors, pivots) - radii, largest)
            for n, node in enumerate(nodes):
                rows = batch.select(["vec_id", "vector", "floor"]).filter(pa.array(bounds[:, n] >= floors))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), node, np.int32)), *rows.columns], ["node", *rows.schema.names])
    return route


def _search(k: int, together: int = 8192):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(vectors) and len(queries):
            node, asked = MetricNode(vectors["vec_id"].to_numpy(), _matrix(vectors["vector"])), queries["vec_id"].to_numpy()
            for at in range(0, len(queries), together):
                some = queries.slice(at, together)
                query, ids, scores = node.search(asked[at:at + together], _matrix(some["vector"]), some["floor"].to_numpy(), k)
                found.append((asked[at + query], ids, scores))
        query, ids, scores = (np.concatenate(c) for c in zip(*found))
        return pa.table({"query_id": query, "vec_id": ids, "score": scores.astype(np.int64)})
    return search


def best_partners(vectors: DataFrame, is_query: Column, k: int = 20, node_rows: int = 1 << 17, max_nodes: int = 1024,
                  sample_rows: int = 1024) -> DataFrame:
    """For every query the ``k`` other vectors with the highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; ``is_query`` says which of its rows are queries. Ties go to the
    smaller ``vec_id``. The result is exact as long as inner products stay below
    2^53. Rows without an id, and vectors that are null, empty or hold a null or
    a value that is not finite, take no part. Of rows that share an id the
    greatest vector counts. Shorter vectors are filled up with zeros.

    The root of the tree has at most ``max_nodes`` pivots out of a sample of
    ``sample_rows`` vectors, which also gives each query a score to start from;
    every vector is filed under its nearest pivot. A query is sent only to nodes
    whose covering radius lets them hold a better score, and there opens pages
    in order of promise (:class:`MetricNode`). Nodes of more than ``node_rows``
    vectors are dealt into parts, and so are the queries.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    valid = valid.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    unique = materialize(valid.groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("query").alias("query")), "vectors")
    rows, width, shortest, asked = unique.agg(F.count("*"), F.max(F.size("vector")), F.min(F.size("vector")), F.count_if("query")).first()
    if shortest != width:
        unique = unique.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))

    sample = unique.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vec_id", "vector").toArrow()
    some = _matrix(sample["vector"]) if rows else np.zeros((1, 1))
    # Small tables still get a node for each task.
    wanted = max(-(-rows // node_rows), min(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // 4096), 1)
    pivots = some[:min(wanted, max_nodes)]
    filed = materialize(unique.mapInArrow(
        _assign(pivots, sample["vec_id"].to_numpy(), some, k),
        "vec_id long, vector array<double>, query boolean, node int, distance double, norm double, floor double"), "filed-vectors")

    nodes = filed.groupBy("node").agg(F.max("distance").alias("radius"), F.max("norm").alias("largest"), F.count("*").alias("rows")).toPandas()
    parts = spark.createDataFrame([(int(n), int(-(-r // node_rows))) for n, r in zip(nodes["node"], nodes["rows"])], "node int, parts int")
    query_parts = -(-asked // node_rows)
    routed = (filed.filter("query").mapInArrow(
        _route(pivots[nodes["node"]], nodes["node"].to_numpy(), nodes["radius"].to_numpy(), nodes["largest"].to_numpy()),
        "node int, vec_id long, vector array<double>, floor double")
        .join(F.broadcast(parts), "node").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("query_part", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, query_parts))).cast("int")))
    dealt = (filed.join(F.broadcast(parts), "node").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
             .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(max(0, query_parts - 1))))))
    key, columns = ["node", "part", "query_part"], ["vec_id", "vector"]
    found = dealt.select(*key, *columns).groupBy(*key).cogroup(routed.select(*key, *columns, "floor").groupBy(*key)).applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
