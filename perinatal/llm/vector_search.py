"""Exact nearest vectors by inner product with an M-tree.

An M-tree needs a distance that keeps the triangle inequality. One more component brings all vectors to the
same length; then the largest inner product is the smallest Euclidean distance. Vectors are dealt into trees
of bounded size. A tree has pages around routing vectors, each with its covering radius and every entry's
distance to the routing vector. Queries come in blocks: each opens its most promising page first, and later
pages only while their radius leaves room for a better result; within a page the stored distances rule out
entries before anything is computed for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perinatal.session import new_work_path

TREE_VECTORS = 4096
PAGE_VECTORS = 64
QUERY_BLOCK = 1024


@dataclass
class Page:
    """Entries of one page: ids, vectors (brought to one length) and distances to the routing vector, ascending."""

    ids: np.ndarray
    vectors: np.ndarray
    to_router: np.ndarray
    radius: float


@dataclass
class MTree:
    routers: np.ndarray
    pages: list[Page]

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, length: float) -> MTree:
        """``length`` is at least every vector's length."""
        lifted = lift(vectors, length)
        order = np.argsort(ids, kind="stable")
        ids, lifted = ids[order], lifted[order]
        routers = np.unique(lifted[:: max(1, PAGE_VECTORS)], axis=0)
        nearest = distances(lifted, routers).argmin(axis=1)
        pages = []
        for k in range(len(routers)):
            own = np.flatnonzero(nearest == k)
            away = np.sqrt(((lifted[own] - routers[k]) ** 2).sum(axis=1))
            by_distance = np.argsort(away, kind="stable")
            own, away = own[by_distance], away[by_distance]
            pages.append(Page(ids[own], lifted[own], away, float(away[-1]) if len(away) else -1.0))
        return cls(routers, pages)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (ids, scores) of every query but the query's own row; scores of missing ones are -inf."""
        lifted = np.hstack([queries, np.zeros((len(queries), 1))])  # a query's own length plays no part
        to_router = distances(lifted, self.routers)
        radii = np.array([p.radius for p in self.pages])
        nearest_possible = np.maximum(to_router - radii, 0)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        best = np.full((len(queries), k), -np.inf)
        # |q - x|^2 = |q|^2 + length^2 - 2 q.x, so the k-th score so far gives the distance still of interest
        squares = (lifted**2).sum(axis=1) + (self.routers[0] ** 2).sum()
        first = nearest_possible.argmin(axis=1)

        def open_page(page: Page, number: int, asking: np.ndarray) -> None:
            reach = np.sqrt(np.maximum(squares[asking] - 2 * best[asking, -1], 0)) + 1e-6 * (1 + np.sqrt(squares[asking]))
            asking, reach = asking[nearest_possible[asking, number] <= reach], reach[nearest_possible[asking, number] <= reach]
            if not len(asking) or not len(page.ids):
                return
            low = np.searchsorted(page.to_router, (to_router[asking, number] - reach).min(), side="left")
            high = np.searchsorted(page.to_router, (to_router[asking, number] + reach).max(), side="right")
            ids = page.ids[low:high]
            scores = np.rint(queries[asking] @ page.vectors[low:high, :-1].T)
            scores[ids[None] == query_ids[asking][:, None]] = -np.inf
            better = (scores >= best[asking, -1:]).any(axis=1)
            asking, scores = asking[better], scores[better]
            all_scores = np.hstack([best[asking], scores])
            all_ids = np.hstack([best_ids[asking], np.broadcast_to(ids, scores.shape)])
            top = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
            best[asking], best_ids[asking] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)

        for number, page in enumerate(self.pages):
            open_page(page, number, np.flatnonzero(first == number))
        for number in np.argsort(nearest_possible.mean(axis=0)).tolist():
            open_page(self.pages[number], number, np.flatnonzero(first != number))
        return best_ids, best


def lift(vectors: np.ndarray, length: float) -> np.ndarray:
    """Add the component that brings each vector to ``length``."""
    return np.hstack([vectors, np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1, keepdims=True), 0))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def whole_numbers(embeddings: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector): each component ``x`` as floor(scale * x). Leaves out null ids and vectors that are null or
    hold components that are null, NaN or infinite."""
    usable = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    part = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), part.alias("vector"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        values = vector.values.to_numpy()
        out[row, : len(values)] = values
    return out


def nearest(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """For each row of ``vectors`` (vec_id, vector) that satisfies ``is_query``, its ``k`` best others by inner product:
    (query_id, rank, vec_id, score).

    Ties go to the smaller vec_id. Vectors of unequal width are compared as if the shorter ended in zeros. Rows that
    repeat a vec_id are candidates each on its own, but never of their own id. Components must be whole numbers.
    """
    spark = vectors.sparkSession
    path = new_work_path(spark, "mtree")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest, width = vectors.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    trees, length, width = max(1, -(-rows // TREE_VECTORS)), float(longest or 0) ** 0.5, width or 0
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def gather(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        matrix = _matrix(table.column("vector").combine_chunks(), width)
        return pa.table({"part": table.column("part")[:1], "ids": [ids.tobytes()], "vectors": [matrix.tobytes()]})

    packed = "part int, ids binary, vectors binary"
    vectors.withColumn("part", deal(trees)).groupBy("part").applyInArrow(gather, packed).write.parquet(f"{path}/trees")
    asked = vectors.where(is_query)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    queries = asked.withColumn("part", deal(blocks)).groupBy("part").applyInArrow(gather, packed)
    queries = queries.select("ids", "vectors", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("part"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                buffer = lambda name, kind, row=row: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                ids, query_ids = buffer("tree_ids", np.int64), buffer("ids", np.int64)
                tree = MTree.build(ids, buffer("tree_vectors", np.float64).reshape(len(ids), width), length)
                found, scores = tree.search(query_ids, buffer("vectors", np.float64).reshape(len(query_ids), width), k)
                real = np.isfinite(scores)
                asked_by = np.broadcast_to(query_ids[:, None], found.shape)[real]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked_by), pa.array(found[real]), pa.array(scores[real].astype(np.int64))], ["query_id", "vec_id", "score"]
                )

    tree_rows = spark.read.schema(packed).parquet(f"{path}/trees").select("part", F.col("ids").alias("tree_ids"), F.col("vectors").alias("tree_vectors"))
    found = tree_rows.join(queries, "part").repartition(trees * blocks).mapInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
