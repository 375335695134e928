"""Mix sources to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelforge.llm.words import WORD_PATTERN

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
SEED = 17


def word_count(text: str) -> Column:
    """Number of words in a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from the ``source`` and ``size`` of every document.

    Sources in code-point order, null last, take the ``weights`` in turn and share the sum of
    all sizes by them. No target exceeds ``max_repeats`` times its source's size; what is over
    goes to the other sources by weight. With sources sorted by how soon they fill up, the
    level of the others follows from running sums.
    """
    every = Window.partitionBy()
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("nth") % len(weights)))
        .withColumn("cap", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    sooner = Window.orderBy("full_at", "nth").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(sooner), F.lit(0.0))
    sharing = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(sooner), F.lit(0.0))
    levels = sources.withColumn("level", left / sharing)
    fits = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "nth", "level"))
    return levels.withColumn("level", F.min(fits).over(every)["level"]).select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")
    )


def repetitions(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    A source's rate is its target over its size. Each document is taken ``floor(rate)`` times,
    and once more if a hash of ``seed``, ``doc_id`` and text falls below the fraction, so reruns
    agree. Null texts have size 0, a null source is a source, and a source without words is
    taken never. Rows that repeat both an id and its text share a draw. Columns of ``docs`` with these
    four names are replaced.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn("size", word_count("text"))
    targets = source_targets(docs.select("source", "size"), weights, max_repeats)
    targets = targets.withColumnRenamed("source", "_source")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # Drawn before the join, so that texts nobody asks for need not move.
    draw = F.expr(f"pmod(xxhash64({int(seed)}, doc_id, text), {1 << 52}L)") / float(1 << 52)
    extra = (F.col("_draw") < rate - F.floor(rate)).cast("int")
    return (
        docs.withColumn("_draw", draw)
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", (F.floor(rate) + extra).cast("int"))
        .drop("_source", "_draw")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`repetitions` says, same columns."""
    taken = repetitions(docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text", "source"), **options)
    return taken.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    taken = F.col("size") * F.col("copies")
    return repetitions(docs).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
