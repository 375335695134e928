"""Whiten embeddings: rotate them onto their main directions and scale each direction to unit variance.

Equal vectors are grouped first. Each distinct vector enters the fit once, or as often as it occurs, is whitened
once, and the result is joined back to its rows. Sums and products are added up by Spark; only the totals per
dimension, whose number does not depend on the rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import store
from panelforge.llm.vectors import finite

COMPONENTS = 16
# Embeddings are compared on a grid of this many steps per unit, moved so that entries are positive.
STEPS = 64
SHIFT = 1_000_000
# Entries beyond this take its value, which keeps sums exact.
LARGEST = 1 << 40

WHITENED = (
    "one bigint, two bigint, n bigint, deviation bigint, "
    "whitened array<double>, explained array<double>, identity_error double"
)


@dataclass
class Whitening:
    """The fit for vectors of one width: ``n`` vectors with ``sums``, and a column per component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of every entry from the mean."""
        return (vectors * self.n - self.sums) / self.n

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) @ self.directions / np.sqrt(self.variances)

    def scatter(self, vectors: np.ndarray) -> pa.Array:
        """Sum over dimensions of ``(n * x - sum)**2``, exact; null where it leaves 64 bits."""
        apart = vectors * self.n - self.sums
        fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0**62
        return pa.array(np.where(fits, (apart * apart).sum(1), 0), mask=~fits)


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The batch's vectors by width: the width, their row numbers and the matrix."""
    column = batch.column("x")
    widths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(widths) - widths
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        yield width, rows, values[starts[rows][:, None] + np.arange(width)]


def _added(distinct: DataFrame, part: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Per width, the sum over all tasks of the matrix that ``part(width, vectors, weights)`` gives for a batch."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = batch.column("weight").to_numpy()
            for width, rows, vectors in _matrices(batch):
                total[width] = total.get(width, 0) + part(width, vectors, weights[rows])
        yield from lines({(width, i): row for width, matrix in total.items() for i, row in enumerate(matrix)})

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            rows = batch.column("row")
            for k, key in enumerate(zip(batch.column("width").to_pylist(), batch.column("i").to_pylist())):
                total[key] = total.get(key, 0) + rows[k].values.to_numpy()
        yield from lines(total)

    def lines(total: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (width, i), row in total.items():
            columns = [pa.array([width], pa.int32()), pa.array([i], pa.int32()), pa.array([row])]
            yield pa.RecordBatch.from_arrays(columns, ["width", "i", "row"])

    schema = f"width int, i int, row array<{'bigint' if part is _sums else 'double'}>"
    # Every line of the matrix is added up where all its parts meet, so no task holds more than some lines.
    added = distinct.mapInArrow(parts, schema).repartition("width", "i").mapInArrow(sums, schema)
    found: dict[int, list] = {}
    for line in added.orderBy("width", "i").collect():
        found.setdefault(line.width, []).append(line.row)
    return {width: np.array(matrix) for width, matrix in found.items()}


def _sums(width: int, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A first row with the total weight, and one with the sum of every dimension."""
    return np.stack([np.full(width, weights.sum()), weights @ vectors])


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The fit per vector width, from rows of ``x`` (array<bigint>) and ``weight``.

    Components are unit eigenvectors of the covariance by falling variance, with the largest entry positive.
    Those without variance are left out, so equal vectors have none. A width of d takes 8 d^2 bytes on the driver.
    """
    totals = {width: (int(t[0, 0]), t[1]) for width, t in _added(distinct, _sums).items()}

    def products(width: int, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        n, sums = totals[width]
        apart = (vectors * n - sums) / n
        return (apart * weights[:, None]).T @ apart

    fits = {}
    for width, scatter in _added(distinct, products).items():
        n, sums = totals[width]
        variances, directions = np.linalg.eigh(scatter / n)
        order = np.argsort(-variances)[:components]
        order = order[variances[order] > variances.max() * width * np.finfo(float).eps]
        directions = directions[:, order]
        top = np.abs(directions).argmax(0)
        directions = directions * np.sign(directions[top, np.arange(len(order))])
        fits[width] = Whitening(n, sums, directions, variances[order], variances[order] / np.trace(scatter / n))
    return fits


def identity_errors(distinct: DataFrame, fits: dict[int, Whitening]) -> dict[int, float]:
    """Per width, how far the covariance of the whitened vectors is from the identity, at most in any entry."""

    def products(width: int, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        white = fits[width].project(vectors)
        return (white * weights[:, None]).T @ white

    some = [width for width, fit in fits.items() if len(fit.variances)]
    measured = _added(distinct.where(F.size("x").isin(some)), products)
    return {w: float(np.abs(m / fits[w].n - np.eye(len(m))).max()) for w, m in measured.items()}


def whiten(vectors: DataFrame, components: int = COMPONENTS, by_count: bool = False) -> DataFrame:
    """The whitened form of every row of ``vectors`` (``vec_id``, ``x`` as array<bigint>).

    Returns ``vec_id, n, deviation, whitened, explained, identity_error``: the fit's total weight, the exact
    sum over dimensions of ``(n * x - sum)**2`` (null beyond 64 bits), one value per component, each component's
    share of the variance, and how far the whitened covariance is from the identity. Distinct vectors weigh one
    each, or their number of rows with ``by_count``. Vectors are fitted with others of their width; null or empty
    ones and those with a null entry are dropped. Repeated ids and rows are kept, and null ids take part.
    """
    store.checkpoint_root(vectors.sparkSession)
    # Two hashes tell vectors apart by 128 bits, in place of the vectors themselves.
    keys = [F.xxhash64("x").alias("one"), F.xxhash64(F.lit(1), "x").alias("two")]
    rows = vectors.where("size(x) > 0 and forall(x, e -> e is not null)").select("vec_id", "x")
    weight = F.count("*") if by_count else F.lit(1).cast("bigint")
    distinct = rows.groupBy("x").agg(weight.alias("weight")).checkpoint()
    fits = fit_whitening(distinct, components)
    errors = identity_errors(distinct, fits)

    names = [field.split()[0] for field in WHITENED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, at, matrix in _matrices(batch):
                fit, some = fits[width], batch.take(pa.array(at))
                columns = [
                    some.column("one"),
                    some.column("two"),
                    pa.array(np.full(len(at), fit.n)),
                    fit.scatter(matrix),
                    pa.array(fit.project(matrix).tolist(), pa.list_(pa.float64())),
                    pa.array([fit.explained.tolist()] * len(at), pa.list_(pa.float64())),
                    pa.array(np.full(len(at), errors.get(width, 0.0))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    whitened = distinct.select("x", *keys).mapInArrow(run, WHITENED)
    # A vector that many rows share makes one key large; adaptive execution splits its rows over several tasks.
    return rows.select("vec_id", *keys).join(whitened, ["one", "two"]).drop("one", "two")


def on_grid(embedding: str) -> F.Column:
    """A vector's entries as whole steps of a grid, which makes vectors that hardly differ equal."""
    step = F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS).cast("double") + SHIFT)
    return F.transform(step, lambda x: F.greatest(F.least(x, F.lit(float(LARGEST))), F.lit(-float(LARGEST))).cast("bigint"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The whitened form of every embedding on the grid, one row per vector and component."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(finite("embedding"))
    white = whiten(rows.select("vec_id", on_grid("embedding").alias("x")))
    return white.select("*", F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        "n",
        "deviation",
        "col.whitened",
        "col.explained",
        "identity_error",
    )
