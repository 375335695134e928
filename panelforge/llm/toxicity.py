"""Toxicity scores from a sparse linear model over hashed word n-grams.

Features are single words, their first letters, neighbouring pairs and pairs with one word
between, hashed into ``2**BITS`` slots; a text has a feature or not. First letters carry
what a word's forms have in common. FTRL-proximal training gives every slot its
own learning rate and, through its L1 term, leaves most weights at exactly zero, so the
model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.words import PUNCTUATION, multipliers, slices, stem_hashes, word_hashes

BITS = 20
TRAINING_ROWS = 16_000
LEARNER_ROWS = 4_000
PASSES = 3
STEMS = (5, 7)
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.0
# Text whose features are held at a time; they take some 50 times its size. A longer text is taken alone.
SLICE_BYTES = 1 << 19


def _features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all features and the row each belongs to, repeats included."""
    words, offsets = word_hashes(texts, PUNCTUATION)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    one, near, skip = multipliers(3, 23)
    kinds = [(words * one, rows)]
    kinds += [(stems * near, rows) for stems in stem_hashes(texts, STEMS, PUNCTUATION)]
    for gap, factor in ((1, near), (2, skip)):
        same = rows[gap:] == rows[:-gap]
        kinds.append(((words[:-gap] * factor + words[gap:])[same] * one, rows[gap:][same]))
    slots = np.concatenate([x for x, _ in kinds]) >> np.uint64(64 - bits)
    return slots.astype(np.int64), np.concatenate([x for _, x in kinds])


def _learner(bits: int, passes: int, alpha: float, beta: float, l1: float, l2: float):
    """Train on the rows of one partition; return its non-zero weights, slot -1 being the bias."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                slots, rows = _features(batch.column("text"), bits)
                # Every text has the bias, as its last slot.
                texts = np.arange(batch.num_rows + 1)
                pairs = np.unique(np.append(rows << bits + 1 | slots, texts[:-1] << bits + 1 | 1 << bits))
                cuts = np.searchsorted(pairs >> bits + 1, texts)
                slots = (pairs & ((1 << bits + 1) - 1)).astype(np.int32)
                for i, label in enumerate(batch.column("toxic").to_pylist()):
                    examples.append((slots[cuts[i] : cuts[i + 1]], label))
        if not examples:
            return
        z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
        keep = np.full(len(z), l1)
        keep[-1] = 0

        def weights(x: np.ndarray) -> np.ndarray:
            over = np.maximum(np.abs(z[x]) - keep[x], 0)
            return -np.sign(z[x]) * over / ((beta + np.sqrt(n[x])) / alpha + l2)

        order = np.random.default_rng(1)
        for _ in range(passes):
            for i in order.permutation(len(examples)):
                x, label = examples[i]
                w = weights(x)
                error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
                z[x] += error - (np.sqrt(n[x] + error * error) - np.sqrt(n[x])) / alpha * w
                n[x] += error * error
        used = np.flatnonzero(np.abs(z) > keep)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(used == 1 << bits, -1, used)), pa.array(weights(used))], ["slot", "weight"]
        )

    return run


def train_toxicity(
    docs: DataFrame, labels: DataFrame, bits: int = BITS, training_rows: int = TRAINING_ROWS
) -> dict[int, float]:
    """Weights by slot, learned from ``toxic`` (0 or 1) of at most ``training_rows`` labelled ids.

    The ids are the first by a hash. Each task trains on about ``LEARNER_ROWS`` of them and the
    weights are averaged. Null labels and ids are left out; an id with several labels counts
    as toxic if one of them says so. Without labels the model is empty and scores 0.5.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    learners = max(1, -(-chosen.count() // LEARNER_ROWS))
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    learned = (
        examples.repartition(learners, F.xxhash64("doc_id"))
        # Rows arrive in any order, and the order in which they are learned changes the weights.
        .sortWithinPartitions("doc_id", "text")
        .select("text", "toxic")
        .mapInArrow(_learner(bits, PASSES, ALPHA, BETA, L1, L2), "slot bigint, weight double")
    )
    # At most 2**bits + 1 rows, whatever the size of the corpus.
    return {r.slot: r.weight / learners for r in learned.groupBy("slot").agg(F.sum("weight").alias("weight")).collect()}


def score_toxicity(docs: DataFrame, model: dict[int, float], bits: int = BITS) -> DataFrame:
    """``docs`` with ``score``, the model's probability that the text is toxic, from the whole text.

    Null and empty texts get the model's base rate. A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    bias = model.get(-1, 0.0)
    slots = np.array([s for s in model if s >= 0], np.int64)
    values = np.array([model[s] for s in slots.tolist()], np.float32)
    held = docs.sparkSession.sparkContext.broadcast((slots, values))
    kept = [c for c in docs.columns if c != "_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << bits, np.float32)
        weights[held.value[0]] = held.value[1]
        for whole in batches:
            for batch in slices(whole, "_text", SLICE_BYTES):
                found, rows = _features(batch.column("_text"), bits)
                used = weights[found] != 0
                pairs = np.unique(rows[used] << bits | found[used])
                total = np.bincount(pairs >> bits, weights[pairs & ((1 << bits) - 1)], batch.num_rows)
                score = 1 / (1 + np.exp(-np.clip(total + bias, -500, 500)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(score)], [*kept, "score"])

    schema = docs.select(*kept).schema.add("score", "double")
    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").alias("_text")).mapInArrow(run, schema)


def held_out(column: str = "doc_id") -> F.Column:
    """Whether an id belongs to the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
