"""Dated ownership graphs: who controls whom at each quarter-end, directly or through others.

Edges carry inclusive validity dates. An edge, or a chain of edges, holds at a
set of quarter-ends, kept as bits in a few integer columns: a chain holds where
all its edges do (AND), and several chains between two companies add up (OR).
So every edge is stored once however long it is valid, and quarters become rows
only in the result.

The closure is a breadth-first loop over all roots at once, one join per depth.
Quarters in which a subsidiary was already reached are taken out of its set,
which keeps each (root, date, subsidiary) once, with the fewest edges, and stops
cycles. Every round is checkpointed, so a lost executor recomputes at most one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge import store
from panelforge.functions import parse as P


def first_quarter_on_or_after(d: Column) -> Column:
    """Quarter number of the first quarter-end on or after ``d`` (its own quarter's end)."""
    return P.quarter_number(d)


def last_quarter_on_or_before(d: Column) -> Column:
    """Quarter number of the last quarter-end on or before ``d``."""
    q = P.quarter_number(d)
    return F.when(d == P.quarter_end_of(d), q).otherwise(q - 1)


def quarter_range(first: dt.date, last: dt.date) -> tuple[int, int]:
    """Quarter numbers of the quarter-ends from ``first`` through ``last``."""
    return first.year * 4 + (first.month - 1) // 3, last.year * 4 + (last.month - 1) // 3


def expand_to_quarter_ends(
    df: DataFrame, start: Column, end: Column, lo_quarter: int | Column, hi_quarter: int | Column, name: str = "date"
) -> DataFrame:
    """One row per quarter-end of ``[start, end]`` clipped to quarter numbers ``[lo, hi]``.

    Ranges that hold no quarter-end produce nothing.
    """
    lo = F.greatest(first_quarter_on_or_after(start), F.lit(lo_quarter) if isinstance(lo_quarter, int) else lo_quarter)
    hi = F.least(last_quarter_on_or_before(end), F.lit(hi_quarter) if isinstance(hi_quarter, int) else hi_quarter)
    ranged = df.withColumn("_qlo", lo).withColumn("_qhi", hi).where(F.col("_qlo") <= F.col("_qhi"))
    return (
        ranged.withColumn("_q", F.explode(F.sequence("_qlo", "_qhi")))
        .withColumn(name, P.quarter_number_to_end(F.col("_q")))
        .drop("_qlo", "_qhi", "_q")
    )


class QuarterSets:
    """Sets of quarter-ends as bits in bigint columns, the earliest quarter in the lowest bit of the first."""

    def __init__(self, quarters: list[int]):
        self.first, size = min(quarters), max(quarters) - min(quarters) + 1
        self.columns = [f"quarters_{k}" for k in range(-(-size // 64))]
        wanted = sum(1 << (q - self.first) for q in set(quarters))
        self._wanted = [(wanted >> 64 * k) & ((1 << 64) - 1) for k in range(len(self.columns))]

    def between(self, low: Column, high: Column) -> list[Column]:
        """The wanted quarters from number ``low`` to ``high``."""
        out = []
        for k, (name, wanted) in enumerate(zip(self.columns, self._wanted)):
            start = self.first + 64 * k
            signed = wanted - (1 << 64) if wanted >> 63 else wanted
            inside = _lowest_bits(high + 1 - start).bitwiseAND(F.bitwise_not(_lowest_bits(low - start)))
            out.append(inside.bitwiseAND(F.lit(signed).cast("bigint")).alias(name))
        return out

    def union(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """One row per ``keys`` with the quarters of all its rows."""
        return rows.groupBy(*keys).agg(*[F.bit_or(c).alias(c) for c in self.columns])

    def common(self, left: str, right: str) -> list[Column]:
        """Quarters in both of two joined tables."""
        return [F.col(f"{left}.{c}").bitwiseAND(F.col(f"{right}.{c}")).alias(c) for c in self.columns]

    def filled(self) -> Column:
        """Whether a row has any quarter."""
        return reduce(lambda a, b: a | b, [F.col(c) != 0 for c in self.columns])

    def dates(self) -> Column:
        """The quarter-end dates of a row's set."""
        words = F.array(*self.columns)
        every = F.sequence(F.lit(0), F.lit(64 * len(self.columns) - 1))
        held = F.filter(every, lambda i: F.getbit(F.get(words, F.floor(i / 64).cast("int")), i % 64) == 1)
        return F.transform(held, lambda i: P.quarter_number_to_end(i + self.first))


def _lowest_bits(n: Column) -> Column:
    """A number whose ``n`` lowest bits are set: none below 1, all from 64."""
    some = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), n.cast("int")))
    return F.when(n <= 0, F.lit(0).cast("bigint")).when(n >= 64, F.lit(-1).cast("bigint")).otherwise(some)


def transitive_closure(edges: DataFrame, dates: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Every ``root, date, subsidiary`` at the quarter-ends ``dates``, with the fewest edges between them as ``depth``.

    ``edges`` has ``parent, child, start, end``. ``roots`` limits the result to its column ``root``, or to pairs of
    ``root`` and ``date`` if it has both; by default every parent is a root. A root is its own subsidiary only through a cycle. Chains may have any length.
    """
    spark = edges.sparkSession
    store.checkpoint_root(spark)
    # A few hundred quarter-ends at most.
    quarters = [row.q for row in dates.select(P.quarter_number("date").alias("q")).distinct().collect() if row.q is not None]
    if not quarters:
        return spark.createDataFrame([], "root bigint, date date, subsidiary bigint, depth int")
    sets = QuarterSets(quarters)
    held = edges.select(
        "parent", "child", *sets.between(first_quarter_on_or_after(F.col("start")), last_quarter_on_or_before(F.col("end")))
    )
    held = sets.union(held.where(sets.filled()), ["parent", "child"]).checkpoint()

    keys = ["root", "subsidiary"]
    if roots is None:
        frontier = held.select(F.col("parent").alias("root"), F.col("child").alias("subsidiary"), *sets.columns)
    else:
        low, high = F.lit(min(quarters)), F.lit(max(quarters))
        if "date" in roots.columns:
            low = high = P.quarter_number("date")
        start = roots.select(F.col("root").cast("bigint").alias("subsidiary"), *sets.between(low, high))
        asked = sets.union(start, ["subsidiary"])
        frontier = _next(asked.withColumn("root", F.col("subsidiary")), held, sets)
    frontier = frontier.withColumn("depth", F.lit(1)).checkpoint()
    visited, depth = frontier, 1
    while not frontier.isEmpty():
        depth += 1
        seen = sets.union(visited, keys)
        unseen = [
            F.col(f"new.{c}").bitwiseAND(F.bitwise_not(F.coalesce(f"seen.{c}", F.lit(0).cast("bigint")))).alias(c)
            for c in sets.columns
        ]
        reached = _next(frontier, held, sets).alias("new").join(seen.alias("seen"), keys, "left").select(*keys, *unseen)
        frontier = reached.where(sets.filled()).withColumn("depth", F.lit(depth)).checkpoint()
        visited = visited.unionByName(frontier)
    return visited.select("root", F.explode(sets.dates()).alias("date"), "subsidiary", "depth")


def _next(reached: DataFrame, held: DataFrame, sets: QuarterSets) -> DataFrame:
    """Subsidiaries one edge further, each with the quarters in which some chain to it holds."""
    step = reached.alias("a").join(held.alias("b"), F.col("a.subsidiary") == F.col("b.parent"))
    further = step.select("a.root", F.col("b.child").alias("subsidiary"), *sets.common("a", "b"))
    return sets.union(further.where(sets.filled()), ["root", "subsidiary"])
