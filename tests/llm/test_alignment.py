"""Alignment of two tokenizers, against a plain walk over every document's tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from panelforge.llm.alignment import BYTE_VOCABULARY, PIECE_VOCABULARY, align_documents, aligned_documents, count_links
from panelforge.llm.tokens import ByteVocabulary
from tests.conftest import data_dir

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]


@pytest.fixture(scope="module")
def tokenizers():
    own = Tokenizer.from_file(PATHS[0])
    own.encode_special_tokens = True
    return own, ByteVocabulary(PATHS[0]).bytes, sentencepiece.SentencePieceProcessor(model_file=PATHS[1])


def piece_bytes(model, i):
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def expected(texts, tokenizers):
    """For every text: token counts, groups as text and the linked pairs."""
    own, bytes_of, model = tokenizers
    out = []
    for text in texts:
        left = own.encode(" " + (text or ""), add_special_tokens=False).ids
        right = model.encode(text or "")
        if not text or b"".join(piece_bytes(model, i) for i in right) != (" " + text).encode():
            out.append((0, 0, "", []))
            continue
        groups, pairs, a, b, i, j, x, y = [], [], [], [], 0, 0, 0, 0
        while i < len(left) or j < len(right):
            if x <= y:
                a.append(left[i])
                x += len(bytes_of[left[i]])
                i += 1
            else:
                b.append(right[j])
                y += len(piece_bytes(model, right[j]))
                j += 1
            if x == y:
                groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
                pairs.append((a[-1], b[-1]))
                a, b = [], []
        out.append((len(left), len(right), ";".join(groups), pairs))
    return out


def check(rows, texts, tokenizers):
    wanted = expected(texts, tokenizers)
    counts = Counter(pair for *_, pairs in wanted for pair in pairs)
    best = {}
    for (_, piece), n in counts.items():
        best[piece] = max(best.get(piece, 0), n)
    for row, (n_a, n_b, groups, pairs) in zip(rows, wanted, strict=True):
        times = [counts[p] for p in pairs]
        good = sum(counts[p] == best[p[1]] for p in pairs)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups_sha256) == (
            n_a, n_b, len(pairs), len(pairs), good, sum(times), digest
        )


def test_every_document_equals_a_plain_walk(spark, tokenizers):
    root = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = sorted(aligned_documents(spark, root).collect())
    check(rows, [texts[r.doc_id] for r in rows], tokenizers)


def test_odd_texts_and_columns(spark, tokenizers):
    # Made-up texts: uneven white space, marks that tokenizers treat specially, and text that one of them changes.
    texts = [
        None, "", " ", "  ", "a  b", " lead", "trail ", "tab\t \n x", "Prix     10", "<|endoftext|> it's",
        "▁ bar", "nul\x00", "\U0001f600 日本 é", "same", "same", "w" * 70_000, "one two " * 9_000,
    ]
    docs = spark.createDataFrame(
        [(i, t, i * 2, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, row int, n_links string"
    ).repartition(3)
    from pyspark.sql import functions as F

    aligned = align_documents(docs, count_links(docs, *PATHS), *PATHS)
    assert aligned.columns[:2] == ["doc_id", "row"]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = sorted(aligned.withColumn("groups_sha256", digest).collect())
    assert [r.row for r in rows] == [2 * i for i in range(len(texts))]
    check(rows, texts, tokenizers)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    links = count_links(docs, *PATHS)
    assert links.count() == 0 and align_documents(docs, links, *PATHS).count() == 0
