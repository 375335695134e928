"""Workers hold little more than a slice of a large batch at a time."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from panelforge.llm.embeddings import _cover
from panelforge.llm.repeats import _find_anchors, _find_repeats
from panelforge.llm.toxicity import ALPHA, BETA, BITS, L1, L2, _learner


def peak_mb(run, batch: pa.RecordBatch) -> float:
    """The most memory that ``run`` holds beyond its input while it goes through one batch."""
    for _ in run(iter([batch.slice(0, 2)])):
        pass
    tracemalloc.start()
    try:
        for _ in run(iter([batch])):
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def made_up_texts(n: int, words: int) -> list[str]:
    """Made-up texts of numbered words, the same ones every time."""
    numbers = np.random.default_rng(5).integers(0, 50_000, (n, words))
    return [" ".join(f"w{k}" for k in row) for row in numbers.tolist()]


def test_windows_of_a_large_batch():
    texts = made_up_texts(2000, 400)
    ids = pa.array(range(len(texts)))
    batch = pa.record_batch({"id": ids, "text_key": ids, "text": pa.array(texts)})
    assert peak_mb(_find_anchors(100), batch) < 90


def test_passages_of_a_large_batch():
    passages = [text[:176].encode() for text in made_up_texts(30_000, 32)]
    ids, n = pa.array(range(len(passages))), len(passages)
    numbers = {"start": pa.array([0] * n, pa.int32()), "n": pa.array([len(p) - 99 for p in passages], pa.int32())}
    batch = pa.record_batch({"anchor": ids, "id": ids, "text_key": ids, **numbers, "passage": pa.array(passages)})
    assert peak_mb(_find_repeats(100), batch) < 60


def test_training_texts():
    texts = made_up_texts(1000, 400)
    batch = pa.record_batch({"text": pa.array(texts), "toxic": pa.array([i % 2 for i in range(len(texts))])})
    assert peak_mb(_learner(BITS, 1, ALPHA, BETA, L1, L2), batch) < 70


def test_cover_of_a_large_block():
    vectors = np.random.default_rng(5).normal(size=(3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tracemalloc.start()
    try:
        _cover(vectors)
        assert tracemalloc.get_traced_memory()[1] / 1e6 < 30
    finally:
        tracemalloc.stop()
