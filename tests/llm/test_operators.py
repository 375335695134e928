"""The other training-data operators against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import math
import os
import time
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from panelforge.llm import chat, embeddings, language_model, mixing, packing, search, sharding, toxicity
from panelforge.llm.tokens import ByteVocabulary
from tests.conftest import data_dir
from tests.llm.conftest import words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def test_language_model_counts_and_beats_single_words(spark, documents):
    rows = {r.doc_id: words(r.text) + [None] for r in documents.collect()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in rows}
    counts = Counter(w for i in rows if not held[i] for w in rows[i])
    n, types = sum(counts.values()), len(counts)
    got = language_model.score_documents(documents).collect()
    assert len(got) == len(rows)
    for r in got:
        own = rows[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (types + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), n)
        assert r.n_known == sum(w in counts for w in own)
        assert r.base_score == pytest.approx(base)
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)


def test_language_model_prefers_learned_order(spark, odd_documents):
    held = [i for i in range(1, 200) if zlib.crc32(str(i).encode()) % 5 == 1]
    seen = [i for i in range(1, 200) if i not in held]
    rows = [(i, "one two three four five six") for i in seen] + [(held[0], "one two three four five six"), (held[1], "six two five one four three")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in language_model.score_documents(df).collect()}
    assert got[held[0]].score > got[held[1]].score + 2
    assert got[held[0]].base_score == pytest.approx(got[held[1]].base_score)
    odd = language_model.score_documents(odd_documents).collect()
    assert len(odd) == 13 and all(r.score < 0 for r in odd)
    assert language_model.score_documents(df.limit(0)).count() == 0


def test_seating_keeps_every_customer():
    customers = np.array([1, 2, 5, 100, 100_000, 0])
    draw = np.random.default_rng(3)
    tables = language_model.seat(customers, np.full(6, 50.0), np.full(6, 0.01), 0.6, 2.0, draw)
    assert (tables >= np.minimum(customers, 1)).all() and (tables <= customers).all()


def test_embedding_links_match_every_pair(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 16))
    vectors = np.concatenate([centres, centres[:9].repeat(20, 0) + draw.normal(size=(180, 16)) * 0.25])
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<double>").repartition(3)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([min(label[i], *label[near[i]]) if near[i].any() else label[i] for i in range(len(rows))])
    want = {i: (int(near[i].sum()), int(label[i])) for i in range(len(rows))} | {i: (0, i) for i, _ in odd}
    got = embeddings.link_embeddings(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    repeated = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0])], df.schema)
    assert sorted((r.n_links, r.component_id) for r in embeddings.link_embeddings(repeated).collect()) == [(2, 1)] * 3
    assert embeddings.link_embeddings(df.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [4, 1 << 16])
def test_close_pairs_decide_in_double_precision(monkeypatch, at_once):
    """Vectors whose cosine with the first is the limit, or less by too little for single precision to tell."""
    monkeypatch.setattr(embeddings, "PAIRS_AT_ONCE", at_once)
    cosines = np.concatenate([np.full(20, 0.95 + 1e-12), np.full(20, 0.95 - 1e-12), [0.94, 0.96], np.linspace(-1, 1, 30)])
    x = np.tile([1.0, 0.0], (5, 1))
    y = np.stack([cosines, np.sqrt(1 - cosines**2)], 1)
    trees = [embeddings.CoverTree(v, embeddings._cover(v)) for v in (x, y)]
    got = sorted((i, j) for left, right in embeddings.close_pairs(*trees, 0.95) for i, j in zip(left.tolist(), right.tolist()))
    assert got == [(i, j) for i in range(5) for j in np.flatnonzero(cosines >= 0.95)]


def test_chat_masks_cover_the_speaker(spark):
    # Made-up dialogue with three speakers, a repeated row and missing values.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, "cy", None)]
    rows += [(2, 0, None, "who?"), (None, None, "ann", "x")]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    by = {(r.conv_id, r.speaker): r for r in got}
    assert set(by) == {(1, "ann"), (1, "bob"), (1, "cy"), (2, "unknown"), (None, "ann")}
    bob = by[1, "bob"]
    assert bob.n_turns == 4
    assert [bob.text[s : s + n] for s, n in bob.trained] == ["Hello<|im_end|>"]
    assert bob.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n")


def test_packing_round_trip(spark, documents, odd_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["a  b   c \n\n d <|endoftext|> x", None, " ", "don't\t stop  ", "Prix \u00a0 \u00a0 10", "a \u00a0\u00a0 10 \u2003 b"]
    extra = [(10**6 + i, text) for i, text in enumerate(odd)]
    df = documents.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id bigint, text string"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(df, VOCABULARY).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in df.collect():
        ids = [x for _, part, _ in sorted(pieces[r.doc_id]) for x in part]
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert pieces[r.doc_id][0][2] == len(ids)
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        sizes.append(at)
    assert max(sizes) <= 1024 and sum(s < 1024 for s in sizes) <= df.rdd.getNumPartitions()
    assert packing.pack_documents(odd_documents, VOCABULARY).where("start = 0").count() == 13
    assert packing.pack_documents(df.limit(0), VOCABULARY).count() == 0


def test_packing_white_space_like_the_tokenizer():
    from tokenizers import Tokenizer

    encode, tokenizer = packing.Encoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    # Made-up texts: all runs of up to four of these parts.
    parts = [" ", "\n", "\x1c", "\u00a0", "\u0085", "a", "'s", "<|endoftext|>"]
    texts = ["".join(some) for n in range(5) for some in product(parts, repeat=n)]
    want = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(encode(text), "<u4").tolist() for text in texts] == want
    token, long = ByteVocabulary(VOCABULARY).bytes, "a" + " " * 10**6 + "b"
    assert b"".join(token[i] for i in np.frombuffer(encode(long), "<u4").tolist()) == long.encode()


def test_packing_rare_words_costs_little_more_than_encoding_them():
    import tiktoken

    # Made-up words, hardly any of them twice.
    letters = np.random.default_rng(3).choice(list("etaoinshr"), (300, 500, 7))
    texts = [" ".join(map("".join, text)) for text in letters]
    ranks = {token: number for number, token in ByteVocabulary(VOCABULARY).bytes.items()}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    encode, seconds = packing.Encoder(VOCABULARY), {}
    for name, function in (("packing", encode), ("plain", plain)):
        runs = []
        for _ in range(3):
            start = time.process_time()
            for text in texts:
                function(text)
            runs.append(time.process_time() - start)
        seconds[name] = min(runs)
    assert seconds["packing"] < 2 * seconds["plain"]


def test_toxicity_on_held_out_labels(spark, odd_documents):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.toxicity_scores(spark, root).join(labels, "doc_id").where("held_out").collect()
    hits = Counter((r.toxic, r.predicted) for r in scored)
    assert hits[1, 1] > 0.7 * (hits[1, 1] + hits[1, 0]) and hits[0, 1] < 0.02 * hits[0, 0]
    got = toxicity.score_toxicity(odd_documents, {}).collect()
    assert len(got) == 13 and {r.score for r in got} == {0.5}
    assert toxicity.train_toxicity(odd_documents, labels.limit(0)) == {}


def test_hilbert_curve_moves_one_cell_at_a_time(spark):
    cells = spark.range(1 << 12).selectExpr("id div 256 a", "id div 16 % 16 b", "id % 16 c")
    at = {r.h: (r.a, r.b, r.c) for r in cells.withColumn("h", sharding.hilbert_index([cells.a, cells.b, cells.c], 4)).collect()}
    assert sorted(at) == list(range(1 << 12))
    assert all(sum(abs(x - y) for x, y in zip(at[h], at[h + 1])) == 1 for h in range((1 << 12) - 1))


def test_shards_are_even_and_gapless(documents, odd_documents):
    for df, dimensions in ((documents, ["source", "lang", "n_chars"]), (odd_documents, ["source", "size"])):
        got = defaultdict(list)
        for r in sharding.hilbert_shards(df, dimensions, shards=7).collect():
            got[r.shard].append(r.slot)
        assert set(got) == set(range(7))
        assert all(sorted(slots) == list(range(len(slots))) for slots in got.values())
        assert max(map(len, got.values())) - min(map(len, got.values())) <= 1
    assert sharding.hilbert_shards(documents.limit(0), ["source"]).count() == 0


def test_mixing_targets_and_copies(spark, documents, odd_documents):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1), (None, 400)], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["c"] == 3 and got["a"] == 30 and sum(got.values()) == pytest.approx(511)
    assert got["b"] == 300 and got[None] == pytest.approx(178)
    taken = mixing.repetitions(documents)
    assert {(r.doc_id, r.copies) for r in taken.collect()} == {(r.doc_id, r.copies) for r in taken.repartition(5).collect()}
    assert taken.where("copies > 3").isEmpty()
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns and mixed.count() == taken.selectExpr("sum(copies)").first()[0]
    assert mixing.repetitions(odd_documents).count() == 13
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_search_matches_all_scores(spark):
    draw = np.random.default_rng(8)
    vectors = draw.integers(-4, 5, (700, 8)).astype(float)
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [float("inf")] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<double>").repartition(4)
    got = defaultdict(list)
    for r in search.top_inner_products(df.where("vec_id % 50 = 0"), df, 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    ids = np.arange(700)
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        assert got[q] == [(i, scores[i]) for i in order]
    assert set(got) == set(range(0, 700, 50))
    assert search.top_inner_products(df.limit(0), df).count() == 0


def test_documents_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"text number {i}", "a") for i in range(1000)] + [(i, "word " * 30, "b") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for r in mixing.repetitions(docs).groupBy("source").agg({"target": "max"}).collect():
        own = mixing.repetitions(docs).where(f"source = '{r.source}'").selectExpr("sum(size * copies)").first()[0]
        assert own == pytest.approx(r["max(target)"], rel=0.1)
