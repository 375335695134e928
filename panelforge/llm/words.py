"""Words of text columns as 64-bit hashes, computed on whole Arrow batches.

A word is a run of bytes other than space and the ASCII controls 9 to 13, with A-Z
lower-cased. Hashing works on the batch's UTF-8 buffer in one pass, so no Python string
is made per word. Equal words always get equal hashes; different words collide with a
chance of about 2^-60 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Same words as ``WORD`` below, as a Java regular expression.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SEGMENT = 1 << 18
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII that is neither a letter nor a digit.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray | int) -> np.ndarray:
    """Spread 64-bit integers evenly (the splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    start = np.uint64(seed * 1_000_003 + 1)
    return mix(np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start) | np.uint64(1)


# A random number per byte; the letters have those of their lower case.
BYTES = multipliers(256, 7)
_LETTER = BYTES.copy()
_LETTER[65:91] = _LETTER[97:123]
BASE = 0x5851F42D4C957F2D
BASE_INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=8)
def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2^64."""
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text or binary column and each row's offsets into them; null is empty."""
    column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(data: np.ndarray, rows: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, whether it is part of a word and whether it starts one; rows end words."""
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = rows[1:-1][rows[1:-1] < len(data)]
    first[edges] = inside[edges]
    return inside, first


def word_hashes(texts: pa.Array, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and offsets: row i has words ``offsets[i]:offsets[i + 1]``."""
    data, rows = utf8(texts)
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    inside, first = find_words(data, rows, separators)
    starts = np.flatnonzero(first)
    offsets = np.searchsorted(starts, rows)
    hashes = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        begin = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, begin + _SEGMENT)))
        end = starts[j] if j < len(starts) else len(data)
        size = max(_SEGMENT, 1 << int(end - begin).bit_length()) if end - begin > _SEGMENT else _SEGMENT
        terms = _LETTER[data[begin:end]]
        terms[~inside[begin:end]] = 0
        terms *= powers(BASE, size)[: end - begin]
        here = starts[i:j] - begin
        hashes[i:j] = np.add.reduceat(terms, here) * powers(BASE_INVERSE, size)[here]
        i = j
    return mix(hashes), offsets


def stem_hashes(texts: pa.Array, lengths: tuple[int, ...], separators: np.ndarray = SPACES) -> list[np.ndarray]:
    """Hashes of the first bytes of every word, one array per length; a shorter word counts whole."""
    data, rows = utf8(texts)
    inside, first = find_words(data, rows, separators) if len(data) else (np.zeros(0, bool), np.zeros(0, bool))
    starts = np.flatnonzero(first)
    so_far, alive, out = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool), []
    for k in range(max(lengths)):
        at = np.minimum(starts + k, len(data) - 1)
        if k:
            alive &= inside[at] & ~first[at] & (starts + k < len(data))
        so_far += np.where(alive, _LETTER[data[at]], np.uint64(0)) * powers(BASE, _SEGMENT)[k]
        if k + 1 in lengths:
            out.append(mix(so_far))
    return out


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one longer row."""
    _, rows = utf8(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(rows, rows[i] + limit, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j
