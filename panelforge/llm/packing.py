"""Pack tokenised documents into fixed-length training sequences, with a bounded number open at once.

Every partition streams its documents. A document's full sequences close at once; its rest
goes to the open sequence that it fits best. When it fits nowhere, the fullest sequence is
topped up with its first tokens and closed, and the others stay open. What is open at the end
of the partition is merged in the same way, which leaves one sequence that is not full.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.tokens import ByteVocabulary
from panelforge.llm.words import slices

LENGTH = 1024
OPEN = 64
VOCABULARY = "byte_bpe_50k.json"
END = 0

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers.

    A special token's name inside a text becomes that token, as the vocabulary's tokenizer has it.
    """

    def __init__(self, path: str):
        self._vocabulary = ByteVocabulary(path)

    def __call__(self, text: str) -> bytes:
        special, encode = self._vocabulary.special, self._vocabulary.encode
        ids = array("I")
        for i, part in enumerate(self._vocabulary.split_special(text)):
            ids.extend([special[part]] if i % 2 else encode(part))
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


class Windows:
    """Sequences being filled, at most ``limit`` at once. Pieces come out when theirs closes."""

    def __init__(self, length: int, limit: int, first_id: int):
        self.length, self.limit, self.next = length, limit, first_id
        self.open: list[list] = []  # [tokens used, pieces]

    def _close(self, window: list) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in window[1]:
            yield doc, start, len(ids) // 4, ids, total, self.next, offset
            offset += len(ids) // 4
        self.next += 1

    def add(self, doc: int | None, start: int, ids: bytes, total: int) -> Iterator[tuple]:
        while ids:
            size, whole = len(ids) // 4, self.length
            if size >= whole:
                yield from self._close([whole, [(doc, start, ids[: 4 * whole], total)]])
                start, ids = start + whole, ids[4 * whole :]
                continue
            fits = [w for w in self.open if w[0] + size <= whole]
            if not fits and len(self.open) < self.limit:
                self.open.append(fresh := [0, []])
                fits = [fresh]
            window = max(fits or self.open, key=lambda w: w[0])
            taken = min(size, whole - window[0])
            window[1].append((doc, start, ids[: 4 * taken], total))
            window[0] += taken
            start, ids = start + taken, ids[4 * taken :]
            if window[0] == whole:
                self.open.remove(window)
                yield from self._close(window)

    def finish(self) -> Iterator[tuple]:
        left, self.open, self.limit = sorted(self.open, key=lambda w: -w[0]), [], 1
        for window in left:
            for piece in window[1]:
                yield from self.add(*piece)
        for window in self.open:
            yield from self._close(window)
        self.open = []


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH, open_windows: int = OPEN) -> DataFrame:
    """One row per piece of a document: where it starts there, its ids, its sequence and offset.

    ``vocabulary`` is the path of a byte-level BPE tokenizer's JSON file that every worker can read. A
    document is the ids of its text and one end id (0); null and empty texts are just the end.
    ``ids`` holds little-endian unsigned 32-bit numbers. Each id is in exactly one piece, all
    sequences are full but the last of a partition, and an empty table gives none. Sequence
    ids are unique across partitions. Repeated rows are packed one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        windows = Windows(length, open_windows, TaskContext.get().partitionId() << 33)
        end = np.array([END], "<u4").tobytes()
        rows: list[tuple] = []

        def out() -> pa.RecordBatch:
            columns = [list(x) for x in zip(*rows)]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for whole in batches:
            for batch in slices(whole, "text", 1 << 21):
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    ids = encode(text or "") + end
                    rows.extend(windows.add(doc, 0, ids, len(ids) // 4))
                if rows:
                    yield out()
        rows.extend(windows.finish())
        if rows:
            yield out()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, PIECES)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document went, with a checksum of its token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
