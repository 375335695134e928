"""Token ids of texts from public vocabulary files, and where texts can be cut into words.

No token of either vocabulary spans the gap before a space that has text on both sides, so a text
can be cut there and words that were met before need no second encoding.
"""

from __future__ import annotations

import json
import re

import numpy as np

_DOUBLE = re.compile(r"\s ")
_GAP = re.compile(r"(?<=\S) (?=\S)")

# A byte-level vocabulary leaves the last white space of a run to the text after it. Its own pattern looks ahead for
# that, which takes most of the time, so runs are cut before and the pattern for the parts has no need to look ahead.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
# The separators 1C to 1F are white space to Python, but not to the pattern above.
_SPACE = r"[^\S\x1c-\x1f]"
_TWO_SPACES = re.compile(_SPACE * 2)
_CUT = re.compile(rf"(?<={_SPACE})(?={_SPACE}[\S\x1c-\x1f])")


def words(text: str) -> list[str]:
    """The text cut at spaces so that each part can be encoded alone, together with the space before it."""
    # Splitting at every space is wrong where white space touches a space, or a text starts or ends with one.
    uneven = text[:1] == " " or text[-1:] == " " or _DOUBLE.search(text)
    return _GAP.split(text) if uneven else text.split(" ")


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, have the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteVocabulary:
    """A byte-level BPE vocabulary read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            read = json.load(file)
        byte_of = _byte_of()
        self.special = {token["content"]: token["id"] for token in read["added_tokens"]}
        ranks = {
            bytes(byte_of[c] for c in token): number
            for token, number in read["model"]["vocab"].items()
            if token not in self.special
        }
        self.size = max([*ranks.values(), *self.special.values()]) + 1
        self.bytes = {number: token for token, number in ranks.items()}
        self.sizes = _sizes(self.bytes, self.size)
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # The ids of a byte-level vocabulary are in the order of its merges.
        encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._encode = encoding.encode_ordinary

    def encode(self, text: str) -> list[int]:
        """The ids of a text in which special tokens' names are plain text."""
        if _TWO_SPACES.search(text):
            return [i for part in _CUT.split(text) for i in self._encode(part)]
        return self._encode(text)

    def split_special(self, text: str) -> list[str]:
        """The text cut around the vocabulary's special tokens, which are every second part."""
        return self._special.split(text) if self._special else [text]


class PieceVocabulary:
    """A SentencePiece vocabulary with byte fallback; it puts a space before every text."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.bytes = {
            i: bytes([int(model.id_to_piece(i)[3:5], 16)])
            if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.size)
        }
        self.sizes = _sizes(self.bytes, self.size)
        self._model = model

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)



def _sizes(tokens: dict[int, bytes], size: int) -> np.ndarray:
    """Bytes of every token, by id."""
    return np.array([len(tokens.get(i, b"")) for i in range(size)], np.int64)
