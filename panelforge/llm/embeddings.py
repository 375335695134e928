"""Near-duplicate embeddings: every pair of vectors above a cosine, found with cover trees.

On the unit sphere a cosine is a distance, so tree bounds apply. Vectors are dealt into
blocks, and each block builds a cover tree: nested sets of centres whose radii halve from
level to level. Two trees, or a tree and itself, are walked together from the top, and a pair
of nodes is left out once their centres are further apart than the link distance plus both
covering radii. Pairs that reach the bottom are compared exactly. Every pair of blocks is a
task of its own, so a dense cluster is spread over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import store
from panelforge.llm.components import connected_components
from panelforge.llm.vectors import PACKED, finite, pack_vectors

MIN_COSINE = 0.95
BLOCK_ROWS = 4096
RADII = (1.0, 0.5, 0.25)
PAIRS_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 256
# Stands for a null id inside packed blocks.
NO_ID = -(1 << 63)


def _cover(vectors: np.ndarray) -> np.ndarray:
    """For each level and vector, the row of the centre that covers it; centres cover themselves."""
    alike, rows = vectors.astype(np.float32), np.arange(len(vectors), dtype=np.int32)
    # How many of the radii hold each pair; the cosines themselves are only kept for a few rows at a time.
    within = np.zeros((len(rows), len(rows)), np.int8)
    for i in range(0, len(rows), ROWS_AT_ONCE):
        cosine = alike[i : i + ROWS_AT_ONCE] @ alike.T
        for radius in RADII:
            within[i : i + ROWS_AT_ONCE] += cosine >= 1 - radius * radius / 2
    levels, centres = [np.zeros(len(rows), np.int32)], [0]
    for level in range(1, len(RADII) + 1):
        near = within >= level
        # A vector with no other in reach is a centre, whatever the order.
        owner = np.where(np.count_nonzero(near, axis=1) > 1, np.int32(-1), rows)
        order = [*centres, *range(len(rows))]
        for i in order:
            if owner[i] < 0:
                owner[near[i] & (owner < 0)] = i
                owner[i] = i
        centres = [i for i in dict.fromkeys(order) if owner[i] == i]
        levels.append(owner)
    return np.stack(levels)


class CoverTree:
    """Unit vectors and the centres above them; a level's ``reach`` covers all vectors below a centre."""

    def __init__(self, vectors: np.ndarray, owners: np.ndarray):
        rows = np.arange(len(vectors))
        self.vectors = vectors
        self.levels = [*(np.unique(owner) for owner in owners), rows]
        self.children, self.reach, above = [], [np.zeros(len(rows))], rows
        for level, owner, below in zip(self.levels[-2::-1], owners[::-1], self.levels[:0:-1]):
            parent = np.searchsorted(level, owner[below])
            order = np.argsort(parent, kind="stable")
            self.children.insert(0, (order, np.searchsorted(parent[order], np.arange(len(level) + 1))))
            above = owner[above]
            reach = np.zeros(len(level))
            np.maximum.at(reach, np.searchsorted(level, above), np.linalg.norm(vectors - vectors[above], axis=1))
            self.reach.insert(0, reach)


def _expand(a: np.ndarray, b: np.ndarray, x: tuple, y: tuple) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Children of the node pairs ``a, b``: listed pair by pair, or as the two sides of a grid."""
    (left, lo), (right, ro) = x, y
    high = np.diff(ro)[b]
    size = np.diff(lo)[a] * high
    for k in np.flatnonzero(size > PAIRS_AT_ONCE):
        side, other = left[lo[a[k]] : lo[a[k] + 1]], right[ro[b[k]] : ro[b[k] + 1]]
        step = max(1, 8 * PAIRS_AT_ONCE // len(other))
        for i in range(0, len(side), step):
            yield side[i : i + step], other, True
    small = np.flatnonzero(size <= PAIRS_AT_ONCE)
    ends = np.cumsum(size[small])
    i = 0
    while i < len(small):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + PAIRS_AT_ONCE, "right")))
        some, n = small[i:j], size[small[i:j]]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        tall = np.repeat(high[some], n)
        yield left[np.repeat(lo[a[some]], n) + at // tall], right[np.repeat(ro[b[some]], n) + at % tall], False
        i = j


def _bounded(tree: CoverTree, limit: float, other: bool) -> list[np.ndarray]:
    """Each level's centres in single precision, with the bound of their reach as three more components.

    Unit vectors are at most ``r + s`` apart if ``u.v + r * s + r**2 / 2 + s**2 / 2 >= 1``, so one
    matrix product tests a whole grid of nodes, each with its own reach.
    """
    sides = []
    for level, reach in zip(tree.levels, tree.reach):
        room, one = reach + limit, np.ones(len(reach))
        extra = (room, one, room**2 / 2) if other else (room, room**2 / 2, one)
        sides.append(np.column_stack([tree.vectors[level], *extra]).astype(np.float32))
    return sides


def close_pairs(x: CoverTree, y: CoverTree, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All ``(row of x, row of y)`` with at least the cosine, in pieces of bounded size.

    Grids are tested in single precision. ``slack`` is more than its rounding adds up to, and
    links that come so close to the limit are compared again in double precision.
    """
    limit, last = np.sqrt(2 - 2 * min_cosine), len(x.levels) - 1
    lefts, rights = _bounded(x, limit, False), _bounded(y, 0, True)
    slack = lefts[0].shape[1] * 2.0**-20
    root = np.zeros(1, np.int64)
    stack = [(1, root, root)]
    while stack:
        level, a, b = stack.pop()
        for left, right, grid in _expand(a, b, x.children[level - 1], y.children[level - 1]):
            if grid:
                bound = lefts[level][left] @ rights[level][right].T
                near = np.flatnonzero(bound >= 1 - slack)
                i, j = np.divmod(near, len(right))
                if level == last:
                    unsure = np.flatnonzero(bound.ravel()[near] < 1 + slack)
                    sure = np.ones(len(near), bool)
                    if len(unsure) > PAIRS_AT_ONCE:
                        sure = (x.vectors[left] @ y.vectors[right].T >= min_cosine).ravel()[near]
                    else:
                        u, v = x.vectors[left[i[unsure]]], y.vectors[right[j[unsure]]]
                        sure[unsure] = np.einsum("ij,ij->i", u, v) >= min_cosine
                    i, j = i[sure], j[sure]
                left, right = left[i], right[j]
            else:
                cosine = np.einsum("ij,ij->i", x.vectors[x.levels[level][left]], y.vectors[y.levels[level][right]])
                room = x.reach[level][left] + y.reach[level][right] + limit + 1e-9
                near = cosine >= (min_cosine if level == last else 1 - np.minimum(room, 2) ** 2 / 2)
                left, right = left[near], right[near]
            if level == last:
                yield left, right
            elif len(left):
                stack.append((level + 1, left, right))


def _merge(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a`` and ``b``; a group is named by its smallest member."""
    pairs = np.stack([groups[a], groups[b]], 1)
    pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
    if len(pairs) == 0:
        return groups
    to = np.arange(len(groups))

    def top(i: int) -> int:
        while to[i] != i:
            to[i] = i = to[to[i]]
        return i

    for i, j in pairs.tolist():
        low, high = sorted((top(i), top(j)))
        to[high] = low
    while not np.array_equal(to, to[to]):
        to = to[to]
    return to[groups]


def _planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = []
        for width, vectors in zip(batch.column("width").to_pylist(), batch.column("vectors").to_pylist()):
            rows = np.frombuffer(vectors).reshape(-1, width)
            trees.append(_cover(rows / np.linalg.norm(rows, axis=1, keepdims=True)).tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees, pa.binary())], [*batch.schema.names, "tree"])


def _linker(min_cosine: float):
    """Links between two blocks: how many each vector has, and one edge to its group's first member."""

    def tree(row: dict, side: str) -> CoverTree:
        vectors = np.frombuffer(row[f"{side}_vectors"]).reshape(-1, row["width"])
        owners = np.frombuffer(row[f"{side}_tree"], np.int32).reshape(len(RADII) + 1, -1)
        return CoverTree(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), owners)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                x, y = tree(row, "a"), tree(row, "b")
                same = row["a"] == row["b"]
                n, m = len(x.vectors), 0 if same else len(y.vectors)
                names = np.concatenate([(row["a"] << 20) + np.arange(n), (row["b"] << 20) + np.arange(m)])
                counts, groups = np.zeros(n + m, np.int64), np.arange(n + m)
                for left, right in close_pairs(x, y, min_cosine):
                    if same:
                        left, right = left[left != right], right[left != right]
                    else:
                        right = right + n
                        counts += np.bincount(right, minlength=n + m)
                    counts += np.bincount(left, minlength=n + m)
                    groups = _merge(groups, left, right)
                linked = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[linked]), pa.array(names[groups[linked]]), pa.array(counts[linked])],
                    ["a", "b", "n_links"],
                )

    return run


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n, ids in zip(batch.column("n").to_pylist(), batch.column("ids").to_pylist()):
            own = np.frombuffer(ids, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((n << 20) + np.arange(len(own))), pa.array(own)], ["node", "vec_id"])


def link_embeddings(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, vector``).

    ``n_links`` counts the other rows within the cosine, in double precision, whatever their
    id; ``component_id`` is the smallest id reachable over links and ``kept`` marks the row
    that carries it. Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, and vectors only meet others of their width. Rows with a null id take
    part. Exact search over pairs of blocks takes work that grows with the square of the
    number of distinct clusters; no pair is left out.
    """
    spark = vectors.sparkSession
    store.checkpoint_root(spark)
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")
    )
    usable = finite("vector") & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    packed = rows.where(usable).fillna(NO_ID, ["vec_id"]).mapInArrow(pack_vectors(BLOCK_ROWS), PACKED).mapInArrow(_planted, PACKED + ", tree binary")
    blocks = packed.drop("part").withColumn("block", F.monotonically_increasing_id()).checkpoint()
    numbers = blocks.select("block", "width").withColumn("n", F.expr("row_number() over (order by width, block)"))
    blocks = blocks.drop("width").join(numbers, "block").drop("block")
    last = numbers.groupBy("width").agg(F.max("n").alias("last"))
    first = (
        blocks.select("width", F.col("n").alias("a"), F.col("vectors").alias("a_vectors"), F.col("tree").alias("a_tree"))
        .join(last, "width")
        .withColumn("b", F.explode(F.sequence("a", "last")))
        .drop("last")
    )
    second = blocks.select(F.col("n").alias("b"), F.col("vectors").alias("b_vectors"), F.col("tree").alias("b_tree"))
    links = first.join(second, "b").mapInArrow(_linker(min_cosine), "a bigint, b bigint, n_links bigint").checkpoint()
    roots = connected_components(links)
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))

    members = blocks.select("n", "ids").mapInArrow(_listed, "node bigint, vec_id bigint")
    members = members.withColumn("vec_id", F.nullif("vec_id", F.lit(NO_ID)))
    named = (
        members.join(counts, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    lowest = named.where("n_links > 0").groupBy("root").agg(F.min("vec_id").alias("lowest"))
    linked = named.join(lowest, "root", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links") > 0, F.col("lowest")).otherwise(F.col("vec_id")).alias("component_id"),
    )
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding, whatever its label."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    return link_embeddings(rows.select("vec_id", F.col("embedding").alias("vector")))
