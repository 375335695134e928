"""Language prediction: gradients against finite differences, held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from panelforge.llm import languages
from tests.conftest import data_dir


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    network = languages.Network.new(["a", "b", "c"], 4, draw)
    for name in ("inputs", "states", "outputs", "bias"):
        setattr(network, name, getattr(network, name).astype(float))
    rows, labels = draw.integers(0, 6, (5, 7)).astype(np.int16), np.array([0, 1, 2, 0, 1])
    rows[2, 5:] = languages.PAD
    inside = rows.T != languages.PAD

    def loss():
        return -(np.log(network.read(rows)[:, np.arange(5), labels]) * inside).sum() / inside.sum()

    for weight, slope in zip(network.weights(), network.gradients(rows, labels)):
        for _ in range(6):
            at = tuple(draw.integers(0, min(n, 6)) for n in weight.shape)
            weight[at] += 1e-5
            above = loss()
            weight[at] -= 2e-5
            assert (above - loss()) / 2e-5 == pytest.approx(slope[at], abs=1e-7)
            weight[at] += 1e-5


def test_windows_hold_every_byte():
    texts = ["", None, "é" * 70, "x", "y" * 256]
    rows, text = languages.windows(pa.array(texts))
    for i, wanted in enumerate(texts):
        found = rows[text == i].ravel()
        assert bytes(found[found != languages.PAD].astype(np.uint8).tolist()) == (wanted or "").encode()


def test_held_out_documents(spark):
    root = data_dir("sf0.1")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = [r for r in languages.document_languages(spark, root).collect()]
    assert len(got) == len(truth) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.98 * len(held) > 0.25 * len(got)


def test_odd_rows(spark, odd_documents):
    docs = odd_documents.withColumnRenamed("source", "row")
    network = languages.train_languages(docs, passes=1)
    assert network.languages == ["en", "fr"]
    got = languages.detect_languages(docs, network)
    assert got.columns == ["doc_id", "lang", "row", "n_chars", "size", "lang_pred", "score"]
    rows = {r.size: r for r in got.collect()}
    assert len(rows) == 12 and all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (2, 3, 4, 6))
    assert all(r.lang_pred in network.languages for i, r in rows.items() if i not in (2, 3, 4, 6))
    assert languages.train_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in languages.detect_languages(docs, None).collect()} == {"und"}
