"""Exact grouped quantiles without gathering a group into one task.

Spark's ``percentile`` keeps every distinct value of a group in one hash map,
so a continuous measure over a hot group (one year, one lender) lands whole
in a single task. This operator instead selects order statistics from a
global sort of the group's distinct values:

1. Count each (group, value) pair. The partial aggregate runs map-side, so
   repeated values (amounts in round thousands, rates quoted to two
   decimals) collapse before any shuffle, and a value repeated across a
   third of all rows becomes one row per task.
2. Range-partition the distinct pairs by (group, value) and sort within
   partitions; a hot group with many distinct values is spread over many
   tasks. Tag each pair with its partition and position and checkpoint, so
   positions are fixed on any recomputation.
3. A group that continues from one partition into the next is the first group
   of that next one, so at most one group per partition can be split. All
   others are whole, and no larger than a partition: they are shuffled once by
   group, and a running sum of counts finds their values.
4. For groups that may be split, sum the counts per (partition, group); a
   running sum over partitions gives each group's rank offset in every
   partition.
5. Each wanted rank (the two order statistics around ``p * (n - 1)``) falls
   in one (partition, group) run. Only those runs are fetched: the target
   list is small (a few rows per group), so adaptive execution broadcasts it
   once its measured size is known, and a running sum of counts inside
   each run, bounded by one partition, finds the pair whose count covers the
   rank. Values are interpolated linearly, as ``percentile`` and
   ``quantile_cont`` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge import store

_LOCAL_BITS = 33


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _of_whole_groups(counted: DataFrame, group_cols: list[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles of groups that each fit one task, from their distinct values ``_v`` and counts ``_w``."""
    whole_group = Window.partitionBy(*group_cols)
    up_to_here = whole_group.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.select(
        *group_cols, "_v", "_w", F.sum("_w").over(up_to_here).alias("_cum"), F.sum("_w").over(whole_group).alias("_n")
    )

    def value_at(rank: F.Column) -> F.Column:
        return F.max(F.when((F.col("_cum") - F.col("_w") <= rank) & (rank < F.col("_cum")), F.col("_v")))

    columns = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        low, high = value_at(F.floor(pos)), value_at(F.ceil(pos))
        columns.append((low + (high - low) * F.max(pos - F.floor(pos))).alias(name))
    return ranked.groupBy(*group_cols).agg(*columns)


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float]) -> DataFrame:
    """One row per group that has a non-null value, one column per named probability.

    ``probs`` maps output column names to probabilities in [0, 1]. Values are
    interpolated linearly between the order statistics around
    ``p * (n - 1)``, matching Spark's ``percentile`` and DuckDB's
    ``quantile_cont``. Repeated rows count as often as they occur.
    """
    spark = df.sparkSession
    store.checkpoint_root(spark)
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_w"))
    order = [*group_cols, "_v"]
    ordered = counted.repartitionByRange(*order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = ordered.select(
        *group_cols,
        "_v",
        "_w",
        F.shiftright(mid, _LOCAL_BITS).alias("_pid"),
        mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_loc"),
    ).checkpoint(eager=True)

    # One row per partition at most, however large the groups are.
    first = F.broadcast(tagged.where("_loc = 0").select(*[F.col(c).alias(f"_first_{c}") for c in group_cols]).distinct())
    same = F.lit(True)
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_first_{c}"))
    whole = _of_whole_groups(tagged.join(first, same, "left_anti"), group_cols, probs)
    return whole.unionByName(_of_split_groups(tagged.join(first, same, "left_semi"), group_cols, probs))


def _of_split_groups(tagged: DataFrame, group_cols: list[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles of groups that may go on over many partitions, without bringing a group together."""
    runs = tagged.groupBy("_pid", *group_cols).agg(F.sum("_w").alias("_c"))
    by_group = Window.partitionBy(*group_cols).orderBy("_pid")
    whole_group = Window.partitionBy(*group_cols)
    runs = runs.select(
        *group_cols,
        "_pid",
        "_c",
        (F.sum("_c").over(by_group) - F.col("_c")).alias("_offset"),
        F.sum("_c").over(whole_group).alias("_n"),
    )

    names = list(probs)
    prob_rows = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(float(p)).alias("p")) for k, p in probs.items()])
    groups = runs.select(*group_cols, "_n").distinct()
    targets = groups.select(*group_cols, "_n", F.explode(prob_rows).alias("_q")).select(
        *group_cols,
        F.col("_q.name").alias("_name"),
        (F.col("_q.p") * (F.col("_n") - 1)).alias("_pos"),
    )
    targets = targets.select(
        *group_cols,
        "_name",
        (F.col("_pos") - F.floor("_pos")).alias("_frac"),
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("side"), F.floor("_pos").cast("bigint").alias("rank")),
                F.struct(F.lit("hi").alias("side"), F.ceil("_pos").cast("bigint").alias("rank")),
            )
        ).alias("_t"),
    ).select(*group_cols, "_name", "_frac", F.col("_t.side").alias("_side"), F.col("_t.rank").alias("_rank"))

    t = targets.alias("t")
    r = runs.alias("r")
    located = t.join(
        r,
        _null_safe_on(t, r, group_cols)
        & (F.col("t._rank") >= F.col("r._offset"))
        & (F.col("t._rank") < F.col("r._offset") + F.col("r._c")),
    ).select(
        *[F.col(f"t.{c}").alias(c) for c in group_cols],
        F.col("t._name").alias("_name"),
        F.col("t._frac").alias("_frac"),
        F.col("t._side").alias("_side"),
        F.col("r._pid").alias("_pid"),
        (F.col("t._rank") - F.col("r._offset")).alias("_res"),
    )

    wanted = located.alias("l")
    rows = tagged.alias("x")
    fetched = rows.join(wanted, (F.col("x._pid") == F.col("l._pid")) & _null_safe_on(rows, wanted, group_cols)).select(
        *[F.col(f"l.{c}").alias(c) for c in group_cols],
        F.col("l._name").alias("_name"),
        F.col("l._frac").alias("_frac"),
        F.col("l._side").alias("_side"),
        F.col("l._res").alias("_res"),
        F.col("x._loc").alias("_loc"),
        F.col("x._v").alias("_v"),
        F.col("x._w").alias("_w"),
    )
    within_run = Window.partitionBy(*group_cols, "_name", "_side").orderBy("_loc").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum("_w").over(within_run)
    picked = fetched.withColumn("_cum", cum).where((F.col("_cum") - F.col("_w") <= F.col("_res")) & (F.col("_res") < F.col("_cum")))
    per_name = picked.groupBy(*group_cols, "_name").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_hi"),
        F.max("_frac").alias("_frac"),
    )
    value = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")
    return per_name.groupBy(*group_cols).agg(*[F.max(F.when(F.col("_name") == k, value)).alias(k) for k in names])
