"""Shards that follow a Hilbert curve through document metadata, so files prune on every dimension.

Each metadata column is cut into ``2**BITS`` ranges of about equally many rows. A row's
ranges are a cell of a cube, and the Hilbert curve visits neighbouring cells one after the
other. Rows sorted along the curve and cut into equal runs give shards with narrow minimum
and maximum values in all columns at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelforge import store

SHARDS = 40
BITS = 5
ROWS_PER_SORT = 10_000


def _steps(n: int) -> list[int]:
    """What one level of an ``n``-dimensional curve does, by state and cell half.

    A state is the corner where the curve enters a cube and the axis it leaves along.
    Entry ``state * 2**n + halves`` holds ``next state * 2**n + position``.
    """
    size = 1 << n

    def turn(x: int, by: int) -> int:
        by %= n
        return ((x << by) | (x >> (n - by))) & (size - 1)

    def ones(x: int) -> int:
        return (~x & (x + 1)).bit_length() - 1

    out = []
    for corner in range(size):
        for axis in range(n):
            for halves in range(size):
                gray = turn(halves ^ corner, n - (axis + 1) % n)
                at = reduce(lambda x, k: x ^ (gray >> k), range(1, n), gray)
                even = 2 * ((at - 1) // 2) if at else 0
                enter = corner ^ turn(even ^ (even >> 1), axis + 1)
                leave = (axis + (0 if at == 0 else ones(at if at % 2 else at - 1)) + 1) % n
                out.append((enter * n + leave) * size + at)
    return out


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Position along the Hilbert curve of a cell given by one ``bits``-bit number per dimension."""
    n = len(cells)
    table = F.array(*[F.lit(x) for x in _steps(n)])
    levels = F.array(
        *[
            reduce(
                lambda x, y: x + y,
                [F.shiftleft(F.shiftright(c, b).bitwiseAND(F.lit(1)), k) for k, c in enumerate(cells)],
            )
            for b in reversed(range(bits))
        ]
    )
    states = n << n

    def step(so_far: Column, halves: Column) -> Column:
        code = F.get(table, ((so_far % states) * (1 << n) + halves).cast("int"))
        position = F.floor(so_far / states) * (1 << n) + code % (1 << n)
        return (position * states + F.floor(code / (1 << n))).cast("bigint")

    return F.floor(F.aggregate(levels, F.lit(0).cast("bigint"), step) / states).cast("bigint")


def _rank_value(column: Column, kind: str) -> Column:
    """A number in the column's order; texts count by their first seven bytes, null comes first."""
    if kind == "string":
        leading = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0")
        return F.coalesce(F.conv(leading, 16, 10).cast("bigint"), F.lit(-1))
    return F.coalesce(column.cast("double"), F.lit(float("-inf")))


def hilbert_shards(
    docs: DataFrame, dimensions: list[str], shards: int = SHARDS, bits: int = BITS, tie: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0, without gaps, in each shard).

    Shards hold equally many rows, give or take one. Rows of one cell are ordered by a hash
    of the ``tie`` columns (all columns if not given), so a cell that holds much of the table
    is still sorted by many tasks. Equal rows may swap places between runs. Nulls form the
    lowest range; an empty table stays empty. ``docs`` is written to the checkpoint folder once,
    so leave out columns that the shards do not need. Columns of ``docs`` named ``shard`` or ``slot``
    are replaced.
    """
    docs = docs.drop("shard", "slot")
    kinds = dict(docs.dtypes)
    values = {d: _rank_value(F.col(f"`{d}`"), kinds[d]) for d in dimensions}
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = docs.agg(*[F.percentile_approx(v, shares, 10_000).alias(f"c{i}") for i, v in enumerate(values.values())])
    cuts = cuts.first()

    def cell(i: int, value: Column) -> Column:
        edges = sorted(set(cuts[i] or []))
        if not edges:
            return F.lit(0)
        return F.size(F.filter(F.array(*[F.lit(x) for x in edges]), lambda edge: edge < value))

    spread = F.xxhash64(*[F.col(f"`{c}`") for c in tie or docs.columns])
    # Each range is found once and then used for every level of the curve.
    ranges = {f"_range{i}": cell(i, v) for i, v in enumerate(values.values())}
    rows = docs.withColumns({**ranges, "_spread": spread})
    index = F.coalesce(hilbert_index([F.col(c) for c in ranges], bits), F.lit(0))
    # Three steps below read the rows, so they are written once instead of being derived each time.
    store.checkpoint_root(docs.sparkSession)
    rows = rows.withColumn("_cell", index).drop(*ranges).checkpoint()
    # At most 2**(bits * dimensions) cells, whatever the size of the table.
    by_cell = rows.groupBy("_cell").agg(F.count("*").alias("_n"))
    along = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    by_cell = by_cell.select(
        "_cell",
        F.coalesce(F.sum("_n").over(along), F.lit(0)).alias("_before"),
        F.ceil(F.col("_n") / ROWS_PER_SORT).alias("_parts"),
        F.sum("_n").over(Window.partitionBy()).alias("_all"),
    )
    placed = rows.join(F.broadcast(by_cell), "_cell").withColumn("_part", F.expr("pmod(_spread, _parts)"))
    inside = Window.partitionBy("_cell").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = (
        placed.groupBy("_cell", "_part")
        .agg(F.count("*").alias("_n"))
        .select("_cell", "_part", F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_skip"))
    )
    nth = F.row_number().over(Window.partitionBy("_cell", "_part").orderBy("_spread"))
    return (
        placed.withColumn("_nth", nth)
        .join(by_part, ["_cell", "_part"])
        .withColumn("_rank", F.col("_before") + F.col("_skip") + F.col("_nth") - 1)
        .withColumn("shard", F.expr(f"_rank * {shards} div _all").cast("int"))
        .withColumn("slot", F.expr(f"_rank - (shard * _all + {shards - 1}) div {shards}"))
        .select(*docs.columns, "shard", "slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards along a curve through source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id",
        "source",
        "lang",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = hilbert_shards(docs, ["source", "lang", "size"], tie=["doc_id", "text_crc32"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
