"""Align the tokens of two tokenizers over the same text, and count which tokens end together.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are linked and a
group closes: the smallest stretch that both vocabularies can express in whole tokens. Batches stay in Arrow:
token lists are flattened with their parent texts, running byte counts give the token ends, and a hash join on
text and end finds the ends in common. No token spans two words, so the texts aligned are the distinct words of
a batch, each once, and documents are put together from them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.tokens import ByteVocabulary, PieceVocabulary, words
from panelforge.llm.words import slices

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SLICE_BYTES = 1 << 20
WORDS_AT_ONCE = 500
# Words whose tokens a worker keeps.
REMEMBERED = 400_000


LINKS = "byte_id int, piece_id int, links bigint"
_TEXT = pa.large_string()


class Tokens:
    """One tokenizer's tokens over many texts, given as a list of ids each."""

    def __init__(self, lists: pa.Array, sizes: np.ndarray):
        self.ids = lists.flatten()
        self.text = pc.list_parent_indices(lists).to_numpy()
        so_far = np.cumsum(sizes[self.ids.to_numpy()])
        first = np.flatnonzero(np.diff(self.text, prepend=-1))
        before = np.concatenate([[0], so_far])[first]
        ends = so_far - np.repeat(before, np.diff(first, append=len(so_far)))
        self.ends = pa.table({"text": self.text, "end": ends, "at": np.arange(len(ends))})

    def groups(self, closing: np.ndarray) -> pa.Array:
        """The ids of every group, separated by commas; ``closing`` marks the last token of each."""
        offsets = np.concatenate([[0], np.flatnonzero(closing) + 1])
        names = _numerals(1 << int(pc.max(self.ids).as_py() or 0).bit_length()).take(self.ids)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), names), ",")


def _align(left: Tokens, right: Tokens, texts: int) -> pa.Table:
    """For every text: the pairs of ids that end together, as one number each, and its groups as text."""
    shared = left.ends.join(right.ends, ["text", "end"], join_type="inner", right_suffix="_right", use_threads=False)
    closing, other = np.zeros(len(left.ids), bool), np.zeros(len(right.ids), bool)
    closing[shared["at"].to_numpy()] = True
    other[shared["at_right"].to_numpy()] = True
    pairs = left.ids.to_numpy()[closing].astype(np.int64) << 32 | right.ids.to_numpy()[other]
    groups = pc.binary_join_element_wise(left.groups(closing), right.groups(other), "|")
    offsets = pa.array(np.cumsum([0, *np.bincount(left.text[closing], minlength=texts)]), pa.int32())
    return pa.table(
        {
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs)),
            "groups": pc.binary_join(pa.ListArray.from_arrays(offsets, groups), ";"),
        }
    )


class Lexicon:
    """Aligned words, each with a space before it, remembered from batch to batch.

    ``words`` has a row for each: how many tokens it has in either vocabulary, its linked pairs and its groups,
    and whether its pieces join to something else.
    """

    def __init__(self, byte_path: str, piece_path: str):
        self._bytes, self._pieces = ByteVocabulary(byte_path), PieceVocabulary(piece_path)
        self._known: dict[str, int] = {}
        self.words: pa.Table | None = None

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts, as rows of ``words``, and the text of each.

        A text whose pieces do not join to the text itself has no words.
        """
        parts = [words(text) if text else [] for text in texts.to_pylist()]
        document = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64, len(parts)))
        coded = pa.array(chain.from_iterable(parts), pa.string()).dictionary_encode()
        word = self._rows(coded.dictionary)[coded.indices.to_numpy()]
        changed = self.words["changed"].to_numpy()
        kept = ~np.isin(document, document[changed[word]])
        return word[kept], document[kept]

    def _rows(self, found: pa.Array) -> np.ndarray:
        if len(self._known) > REMEMBERED:
            self._known, self.words = {}, None
        listed = found.to_pylist()
        new = pa.array([word for word in listed if word not in self._known], pa.string())
        if len(new) or self.words is None:
            added = self._add(new)
            self.words = pa.concat_tables([self.words, added]).combine_chunks() if self.words else added
        return np.fromiter(map(self._known.__getitem__, listed), np.int64, len(listed))

    def _add(self, new: pa.Array) -> pa.Table:
        """Encode ordinary words as one text, and alone those that white space or the mark for a space could tie to others."""
        ordinary = pc.and_not(pc.equal(pc.utf8_trim_whitespace(new), new), pc.match_substring(new, "▁"))
        ordinary = pc.and_(ordinary, pc.greater(pc.binary_length(new), 0))
        together, alone = new.filter(ordinary), new.filter(pc.invert(ordinary)).to_pylist()
        ends = np.cumsum(pc.binary_length(together).to_numpy() + 1)
        some = together.to_pylist()
        texts = [" ".join(some[i : i + WORDS_AT_ONCE]) for i in range(0, len(some), WORDS_AT_ONCE)]
        encode, of = self._bytes.encode, self._pieces.bytes
        pieces = self._pieces.encode(alone)
        changed = [b"".join([of[i] for i in ids]) != b" " + word.encode() for ids, word in zip(pieces, alone)]
        left = _lists([encode(" " + t) for t in texts], self._bytes.sizes, ends, [encode(" " + word) for word in alone])
        right = _lists(self._pieces.encode(texts), self._pieces.sizes, ends, pieces)
        self._known.update(zip([*some, *alone], range(len(self._known), len(self._known) + len(new))))
        aligned = _align(Tokens(left, self._bytes.sizes), Tokens(right, self._pieces.sizes), len(new))
        return (
            aligned.append_column("n_a", pc.list_value_length(left))
            .append_column("n_b", pc.list_value_length(right))
            .append_column("changed", pa.array(np.array([False] * len(some) + changed, bool)))
        )


def _lists(texts: list[list[int]], sizes: np.ndarray, ends: np.ndarray, alone: list[list[int]]) -> pa.Array:
    """One list of ids for each word: those of ``texts``, cut where words end, then ``alone``."""
    ids = np.fromiter(chain.from_iterable(texts), np.int32)
    cuts = np.searchsorted(np.cumsum(sizes[ids]), ends) + 1
    offsets = np.concatenate([[0], cuts, len(ids) + np.cumsum([len(x) for x in alone], dtype=np.int64)])
    every = np.concatenate([ids, np.fromiter(chain.from_iterable(alone), np.int32)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(every))


@lru_cache(maxsize=1)
def _lexicon(byte_path: str, piece_path: str) -> Lexicon:
    return Lexicon(byte_path, piece_path)


@lru_cache(maxsize=32)
def _numerals(size: int) -> pa.Array:
    return pa.array([str(i) for i in range(size)])


def count_links(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """How often each pair of ids ends together, over all texts: ``byte_id, piece_id, links``.

    Of two linked tokens one is the end of the other, so there are at most about as many pairs as
    the vocabularies have bytes, however large the corpus. Null and empty texts have no links.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _lexicon(byte_vocabulary, piece_vocabulary)
        so_far = pa.table({"pair": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                word, times = np.unique(lexicon.read(batch.column("text"))[0], return_counts=True)
                pairs = lexicon.words["pairs"].combine_chunks().take(pa.array(word))
                often = times.astype(np.int64)[pc.list_parent_indices(pairs).to_numpy()]
                here = pa.table({"pair": pairs.flatten(), "links": often})
                merged = pa.concat_tables([so_far, here]).group_by("pair", use_threads=False)
                so_far = merged.aggregate([("links", "sum")]).rename_columns({"links_sum": "links"})
        pair = so_far["pair"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array((pair >> 32).astype(np.int32)),
                pa.array((pair & 0xFFFFFFFF).astype(np.int32)),
                so_far["links"].combine_chunks(),
            ],
            ["byte_id", "piece_id", "links"],
        )

    partial = docs.select("text").mapInArrow(run, LINKS)
    return partial.groupBy("byte_id", "piece_id").agg(F.sum("links").alias("links"))


def align_documents(docs: DataFrame, links: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """``docs`` without ``text``, with every document's tokens grouped and its links weighed by ``links``.

    ``groups`` lists the ids of a space and the text, ``a1,a2|b1;a3|b2,b3`` for two groups, byte-level ids
    before the bar. ``n_a`` and ``n_b`` count tokens, ``n_links`` the places where two end together,
    ``n_best`` those whose pair is the most frequent of its piece id (ties included), and ``count_sum`` adds up
    the pairs' frequencies. Null and empty texts, and texts that the piece vocabulary changes, have no tokens:
    zeros and an empty ``groups``. ``links`` comes from :func:`count_links`; pairs it lacks count 0. Repeated rows
    are aligned one by one, and columns of ``docs`` with the names above are replaced.
    """
    results = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    counted = links.where("links > 0").orderBy("byte_id", "piece_id").toArrow()
    piece, counts = counted["piece_id"].to_numpy(), counted["links"].to_numpy()
    highest = np.zeros(int(piece.max(initial=-1)) + 1, np.int64)
    np.maximum.at(highest, piece, counts)
    table = (counted["byte_id"].to_numpy().astype(np.int64) << 32 | piece, counts, counts == highest[piece])
    held = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _lexicon(byte_vocabulary, piece_vocabulary)
        known, times, best = (np.append(column, 0) for column in held.value)
        known[-1] = np.iinfo(np.int64).max
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                word, document = lexicon.read(batch.column("text"))
                used, at = np.unique(word, return_inverse=True)
                some = lexicon.words.take(pa.array(used)).combine_chunks()
                pairs = some["pairs"].combine_chunks()
                of, pair = pc.list_parent_indices(pairs).to_numpy(), pairs.flatten().to_numpy()
                place = np.searchsorted(known, pair)
                place[known[place] != pair] = len(known) - 1

                def per_text(per_word: np.ndarray) -> np.ndarray:
                    total = np.zeros(batch.num_rows, np.int64)
                    np.add.at(total, document, per_word.astype(np.int64)[at])
                    return total

                def per_word(per_link: np.ndarray) -> np.ndarray:
                    total = np.zeros(len(used), np.int64)
                    np.add.at(total, of, per_link.astype(np.int64))
                    return total

                links = per_text(per_word(np.ones(len(of))))
                offsets = np.cumsum([0, *np.bincount(document, minlength=batch.num_rows)])
                texts = some["groups"].combine_chunks().cast(_TEXT).take(pa.array(at))
                groups = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), texts), pa.scalar(";", _TEXT))
                columns = [
                    per_text(some["n_a"].to_numpy()),
                    per_text(some["n_b"].to_numpy()),
                    links,
                    links,
                    per_text(per_word(best[place])),
                    per_text(per_word(times[place])),
                    groups.cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), *(pa.array(c) for c in columns)], ["row", *results]
                )

    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", *results)]).alias("row")
    rows = docs.select(own, "text")
    schema = rows.select("row").schema
    for name in results[:-1]:
        schema = schema.add(name, "long")
    return rows.mapInArrow(run, schema.add("groups", "string")).select("row.*", *results)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How two public tokenizers' tokens line up in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]
    aligned = align_documents(docs, count_links(docs, *paths), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)
