"""Exact maximum-inner-product search with ball trees and branch and bound.

Candidates are packed into shards, each with a ball tree of its own. A ball's centre and
radius bound the score of everything inside it, so a branch is left out once the bound is
below a query's current k-th score. That score starts from a small set of long vectors that
all shards share, which keeps most shards from returning anything for most queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelforge.llm.vectors import PACKED, finite, pack_vectors

SHARD_ROWS = 8192
QUERY_ROWS = 2048
LEAF_ROWS = 256
SEED_ROWS = 2048

class _Best:
    """The k best candidates so far of each query: higher score first, then smaller id."""

    def __init__(self, ids: np.ndarray, floor: np.ndarray, k: int):
        self.own, self.floor, self.k = ids, floor, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def kth(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.floor[rows], self.scores[rows, -1])

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = np.where(ids[None, :] == self.own[rows, None], -np.inf, scores)
        hit = (scores >= self.kth(rows)[:, None]).any(axis=1)
        rows, scores = rows[hit], scores[hit]
        both = np.concatenate([self.scores[rows], scores], axis=1)
        names = np.concatenate([self.ids[rows], np.broadcast_to(ids, scores.shape)], axis=1)
        order = np.lexsort((names, -both), axis=-1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(both, order, 1)
        self.ids[rows] = np.take_along_axis(names, order, 1)


class _Ball:
    """A node of the tree: rows of the shard, their centre and covering radius."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        mine = vectors[rows]
        self.rows, self.centre = rows, mine.mean(axis=0)
        away = np.linalg.norm(mine - self.centre, axis=1)
        self.radius, self.halves = float(away.max()), []
        if len(rows) > LEAF_ROWS:
            far = mine[away.argmax()]
            other = mine[np.linalg.norm(mine - far, axis=1).argmax()]
            order = np.argsort(mine @ (other - far), kind="stable")
            middle = len(rows) // 2
            self.halves = [_Ball(vectors, rows[order[:middle]]), _Ball(vectors, rows[order[middle:]])]


def _descend(
    ball: _Ball, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, lengths: np.ndarray, rows: np.ndarray, best: _Best
) -> None:
    # Scores are whole numbers, so half a point is ample room for rounding in the bound.
    reach = {id(h): queries[rows] @ h.centre + lengths[rows] * h.radius * (1 + 1e-9) + 0.5 for h in ball.halves}
    for half in sorted(ball.halves, key=lambda h: -reach[id(h)].mean()):
        open_rows = rows[reach[id(half)] >= best.kth(rows)]
        if len(open_rows):
            _descend(half, ids, vectors, queries, lengths, open_rows, best)
    if not ball.halves:
        best.offer(rows, ids[ball.rows], queries[rows] @ vectors[ball.rows].T)


def _searcher(k: int, last_only: bool):
    """Search blocks of queries in blocks of candidates; ``last_only`` returns the queries with just each k-th score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                own, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"] or b"", np.int64)
                queries = np.frombuffer(row["queries"]).reshape(len(own), width)
                vectors = np.frombuffer(row["vectors"] or b"").reshape(len(ids), width)
                floor = np.frombuffer(row["floor"]) if row["floor"] else np.full(len(own), -np.inf)
                best = _Best(own, floor, k)
                if len(ids):
                    root = _Ball(vectors, np.arange(len(ids)))
                    _descend(root, ids, vectors, queries, np.linalg.norm(queries, axis=1), np.arange(len(own)), best)
                if last_only:
                    columns = [
                        pa.array([row["query_part"]], pa.int64()),
                        pa.array([width], pa.int32()),
                        pa.array([row["query_ids"]], pa.binary()),
                        pa.array([row["queries"]], pa.binary()),
                        pa.array([best.scores[:, -1].tobytes()], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["query_part", "width", "query_ids", "queries", "floor"])
                    continue
                good = (best.scores >= floor[:, None]) & np.isfinite(best.scores)
                columns = [np.repeat(own, good.sum(1)), best.ids[good], best.scores[good].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    return run


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best candidates by inner product.

    Both tables have ``vec_id`` and ``vector`` (array of whole numbers as double). Equal scores
    rank by smaller ``vec_id``. A query never finds rows with its own id and is compared only
    with vectors of its width. Rows whose id or vector is null, empty or holds a null or
    non-finite component take no part. Products must stay below 2^53 to be exact. Queries
    meet candidates in blocks, so neither side has to fit in one task.
    """
    queries, candidates = (
        x.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & finite("vector"))
        for x in (queries, candidates)
    )
    blocks = queries.repartition(F.expr(f"vec_id div {100 * QUERY_ROWS}")).mapInArrow(pack_vectors(QUERY_ROWS), PACKED)
    blocks = blocks.selectExpr("width", "part query_part", "ids query_ids", "vectors queries")
    long = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    seeds = candidates.orderBy(long.desc(), "vec_id").limit(SEED_ROWS).coalesce(1).mapInArrow(pack_vectors(SEED_ROWS), PACKED)
    shards = candidates.mapInArrow(pack_vectors(SHARD_ROWS), PACKED)
    # The scores stay in the row of their queries: packed again, a block may hold them in another order.
    started = (
        blocks.join(F.broadcast(seeds), "width", "left")
        .withColumn("floor", F.lit(None).cast("binary"))
        .mapInArrow(_searcher(k, True), "query_part bigint, width int, query_ids binary, queries binary, floor binary")
    )
    found = (
        started.join(shards, "width")
        .repartition("query_part", "part")
        .mapInArrow(_searcher(k, False), "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, on components scaled by 1024 and floored."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(finite("embedding")).select(
        "vec_id", F.expr("transform(embedding, x -> double(floor(1024 * double(x))))").alias("vector")
    )
    return top_inner_products(rows.where("vec_id % 100 = 0"), rows)
