"""Training dialogues from every participant's point of view.

A conversation with several speakers gives one training text per speaker: that speaker's
turns are the assistant's and count for the loss, everyone else appears as a named user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NARRATORS = ("system",)
# What opens and closes a turn; inside a text they are written apart, so that no text can start a turn.
MARKS = r"<\|(im_start|im_end)\|>"


def _segment(turn: Column, speaker: Column, narrators: tuple[str, ...]) -> Column:
    """One turn as rendered text, with the length of its untrained head and its trained rest."""
    mine = turn["role"].eqNullSafe(speaker)
    name = F.coalesce(F.regexp_replace(turn["role"], r"[\s<|>]+", "_"), F.lit("unknown"))
    head = (
        F.when(mine, F.lit("<|im_start|>assistant\n"))
        .when(turn["role"].isin(*narrators), F.concat(F.lit("<|im_start|>"), name, F.lit("\n")))
        .otherwise(F.concat(F.lit("<|im_start|>user name="), name, F.lit("\n")))
    )
    said = F.regexp_replace(F.coalesce(turn["text"], F.lit("")), MARKS, "< | $1 | >")
    body = F.concat(said, F.lit("<|im_end|>"))
    return F.struct(
        F.concat(head, body, F.lit("\n")).alias("text"),
        F.length(head).alias("head"),
        F.length(body).alias("body"),
        mine.alias("mine"),
    )


def _parts(conversations: DataFrame, narrators: tuple[str, ...], turns_per_text: int) -> DataFrame:
    """``conversations`` with the ``part`` of each turn; the narrators' opening turns are in every part.

    Turns are counted, so gaps in their numbers and the number they start from do not matter.
    """
    spoken = ~F.coalesce(F.col("role").isin(*narrators), F.lit(False))
    numbers = conversations.groupBy("conv_id", "turn").agg(F.max(spoken).alias("spoken"))
    nth = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first())) - 1
    # A number per ``turns_per_text`` turns of long conversations, so small enough for every task.
    long = (
        numbers.withColumn("nth", nth)
        .groupBy(F.col("conv_id").alias("_conv"))
        .agg(
            F.collect_list(F.when((F.col("nth") > 0) & (F.col("nth") % turns_per_text == 0), F.col("turn"))).alias("_starts"),
            F.min(F.when(F.col("spoken"), F.struct("turn"))).alias("_spoken"),
        )
        .where(F.size("_starts") > 0)
    )
    own = F.coalesce(F.size(F.filter("_starts", lambda start: start <= F.col("turn"))), F.lit(0))
    opening = ~spoken & (F.struct("turn") <= F.col("_spoken"))
    parts = F.when(opening, F.sequence(F.lit(0), F.size("_starts"))).otherwise(F.array(F.greatest(own, F.lit(0))))
    return conversations.join(F.broadcast(long), F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        "conv_id", "turn", "role", "text", F.explode(parts.cast("array<bigint>")).alias("part")
    )


def rotate_perspectives(
    conversations: DataFrame, narrators: tuple[str, ...] = NARRATORS, turns_per_text: int | None = None
) -> DataFrame:
    """``conv_id, part, speaker, n_turns, text, trained``: each dialogue once per speaker.

    ``trained`` lists the character spans ``(start, length)`` of the speaker's own turns with
    their end marks; all other characters are masked. Roles in ``narrators`` (such as system
    prompts) keep their role and get no text of their own. A null role speaks as "unknown", a
    null text is empty. Exact repeats of a turn count once; different rows with one turn number
    follow each other by role and text; null turn numbers come first. Marks of turns inside a text
    are written apart. Dialogues are rendered whole. With ``turns_per_text``, those with more
    different turn numbers are cut into parts of so many: every part begins with what the narrators
    say before anyone else speaks, ``n_turns`` counts it, and a speaker without turns in a part gets
    no text for it. Rows with a null ``conv_id`` belong together. Other columns are ignored.
    """
    turns = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    parts = conversations.select("conv_id", "turn", "role", "text", F.lit(0).cast("bigint").alias("part"))
    if turns_per_text is not None:
        parts = _parts(conversations, narrators, turns_per_text)
    told = (
        parts.groupBy("conv_id", "part")
        .agg(F.array_sort(F.collect_set(turns)).alias("turns"))
        .withColumn("turns", F.expr("array_sort(turns, (a, b) -> case when a < b then -1 when a > b then 1 else 0 end)"))
    )
    speakers = F.array_distinct(
        F.transform(
            F.filter("turns", lambda t: ~F.coalesce(t["role"].isin(*narrators), F.lit(False))),
            lambda t: F.coalesce(t["role"], F.lit("unknown")),
        )
    )
    named = F.transform("turns", lambda t: t.withField("role", F.coalesce(t["role"], F.lit("unknown"))))
    one_each = told.withColumn("speaker", F.explode(speakers)).withColumn("turns", named)
    rendered = one_each.withColumn("parts", F.transform("turns", lambda t: _segment(t, F.col("speaker"), narrators)))

    def add(so_far: Column, x: Column) -> Column:
        span = F.struct((so_far["at"] + x["head"]).alias("start"), x["body"].alias("length"))
        return F.struct(
            (so_far["at"] + x["head"] + x["body"] + 1).alias("at"),
            F.when(x["mine"], F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"),
        )

    start = F.expr("struct(0 as at, cast(array() as array<struct<start: int, length: int>>) as spans)")
    return rendered.select(
        "conv_id",
        "part",
        "speaker",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("parts", lambda x: x["text"]), "").alias("text"),
        F.aggregate("parts", start, add)["spans"].alias("trained"),
    )


def perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from each speaker's point of view."""
    return rotate_perspectives(spark.read.parquet(f"{root}/conversations.parquet"))
