"""Whitening against a direct computation over the distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest

from panelforge.llm.whitening import whiten, whitened_embeddings
from tests.conftest import data_dir


def direct(x, weights, components):
    """Mean, unit eigenvectors and variances of a weighted list of vectors."""
    n = weights.sum()
    mean = weights @ x / n
    variances, directions = np.linalg.eigh((x - mean).T @ ((x - mean) * weights[:, None]) / n)
    order = np.argsort(-variances)[:components]
    return mean, directions[:, order], variances[order], variances.sum()


def test_every_embedding_is_whitened(spark):
    for name in ("sf0.01", "odd"):
        root = data_dir(name)
        rows = {}
        for r in spark.read.parquet(f"{root}/embeddings.parquet").collect():
            if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding):
                rows.setdefault(r.vec_id, []).append(np.floor(64 * np.array(r.embedding, float)).astype(int) + 1_000_000)
        fitted = np.unique(np.concatenate(list(rows.values())), axis=0)
        mean, directions, variances, total = direct(fitted, np.ones(len(fitted)), 16)
        got = whitened_embeddings(spark, root).collect()
        assert len(got) == 16 * sum(map(len, rows.values()))
        signs = {}
        for r in got:
            apart = [len(fitted) * x - fitted.sum(0) for x in rows[r.vec_id]]
            k = r.component - 1
            wanted = [a / len(fitted) @ directions[:, k] / np.sqrt(variances[k]) for a in apart]
            nearest = min(wanted, key=lambda w: abs(abs(w) - abs(r.whitened)))
            if abs(nearest) > 0.01:
                assert signs.setdefault(k, np.sign(nearest * r.whitened)) == np.sign(nearest * r.whitened)
            assert abs(r.whitened) == pytest.approx(abs(nearest), abs=1e-6)
            assert r.n == len(fitted) and r.deviation in [int((a * a).sum()) for a in apart]
            assert r.explained == pytest.approx(variances[k] / total) and r.identity_error < 1e-9


def test_weights_repeats_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    x = draw.integers(-50, 50, (30, 4))
    repeats = np.arange(30) % 5 + 1
    rows = [(int(i), v.tolist()) for i, v in enumerate(x) for _ in range(repeats[i])]
    odd = [(None, x[0].tolist()), (900, None), (901, []), (902, [1, None]), (903, [7, 7]), (903, [7, 7])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, x array<bigint>").repartition(4)
    repeats[0] += 1
    mean, directions, variances, total = direct(x, repeats, 2)
    got = whiten(df, components=2, by_count=True).collect()
    assert len(got) == len(rows) + 3
    for r in got:
        if r.vec_id == 903:
            assert (r.n, r.deviation, r.whitened) == (2, 0, [])
            continue
        wanted = (x[r.vec_id or 0] - mean) @ directions / np.sqrt(variances)
        assert r.n == repeats.sum() and np.abs(r.whitened) == pytest.approx(np.abs(wanted))
    assert whiten(df.limit(0)).count() == 0
