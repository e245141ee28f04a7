"""Tokenizing whole texts with a public tokenizer file, a word at a time through memos."""

from __future__ import annotations

import os
import re
from functools import lru_cache

from versadoc.llm.common import Memo

#: Characters beside which a single space always starts a new piece: none of them is white space or joins with others.
_PLAIN = "!-~À-ɏ"
_CUT = re.compile(f"(?<=[{_PLAIN}]) (?=[{_PLAIN}])")
_LINE = re.compile(f"(?<=[{_PLAIN}])\n(?=[{_PLAIN}])")
_CLOSED = re.compile(f"[{_PLAIN}](?:.*[{_PLAIN}])?", re.DOTALL)
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters, then marks; apostrophes and "<" are left out, as they may begin contractions and special tokens.
_WORD = re.compile(f"([{_LETTERS}]+)([!-&(-/:;=-@\\[-`{{-~]*)")


class TextEncoder:
    """Encodes texts to token ids as packed little-endian unsigned 32-bit integers.

    Equal to ``Tokenizer.encode(text, add_special_tokens=False)`` for BPE
    tokenizers that keep letters apart from marks and start anew at a word.  A
    text is cut before each single space between plain characters, and every
    piece is encoded once.  Pieces with other white space at an end stay joined
    to their neighbours.  A single line break between plain characters is a
    piece of its own, and the next line starts without a space.  Runs of Latin letters go straight to the BPE model;
    everything else goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        normalizer, split = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer

        def seen_by_model(text: str) -> str:
            return split.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[0][0]

        letters = [chr(c) for c in range(0x41, 0x100) if re.match(f"[{_LETTERS}]", chr(c))]
        self._as_seen = str.maketrans({c: seen_by_model(c) for c in letters})
        self._start = seen_by_model(" a").removesuffix(seen_by_model("a"))
        self._model = self._tokenizer.model
        self._packed = [i.to_bytes(4, "little") for i in range(1 + max(self._tokenizer.get_vocab().values()))]
        self._letters = Memo(self._letter_run, 700_000)
        self._opening = Memo(self._opening_run, 100_000) if self._start else self._letters
        self._line_break = self._pack("\n")
        self._marks = Memo(lambda marks: self._pack(marks) if marks else b"", 50_000)
        self._later = Memo(self._piece, 700_000)

    def _pack(self, text: str) -> bytes:
        ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return b"".join([self._packed[i] for i in ids])

    def _letter_run(self, letters: str) -> bytes:
        packed = self._packed
        return b"".join([packed[t.id] for t in self._model.tokenize(self._start + letters.translate(self._as_seen))])

    def _opening_run(self, letters: str) -> bytes:
        packed = self._packed
        return b"".join([packed[t.id] for t in self._model.tokenize(letters.translate(self._as_seen))])

    def _line(self, line: str) -> bytes:
        """The ids of text that follows a line break."""
        word = _WORD.fullmatch(line)
        return self._opening[word[1]] + self._marks[word[2]] if word else self._pack(line)

    def _piece(self, piece: str) -> bytes | None:
        """The ids of a space and ``piece`` (of ``piece`` alone, if it starts with a line break), or None where they depend on the neighbours."""
        if piece.isascii() and piece.isalpha():
            return self._letters[piece]
        if piece.startswith("\n"):
            return self._line_break + self._line(piece[1:]) if _CLOSED.fullmatch(piece, 1) else None
        if word := _WORD.fullmatch(piece):
            return self._letters[word[1]] + self._marks[word[2]] if word[2] else self._letters[word[1]]
        if not _CLOSED.fullmatch(piece):
            return None
        first, *lines = _LINE.split(piece)
        if lines:
            return self._piece(first) + b"".join([self._line_break + self._line(line) for line in lines])
        return self._pack(" " + piece)

    def encode(self, text: str) -> bytes:
        # Line breaks open a piece of their own, so that the word before one is known from elsewhere.
        first, *rest = text.replace("\n", " \n").split(" ")
        parts = list(map(self._later.__getitem__, rest))
        if None in parts or (rest and not _CLOSED.fullmatch(first)):
            first, *rest = _CUT.split(text)
            parts = [self._later[p] or self._pack(" " + p) for p in rest]
        return self._pack(first) + b"".join(parts)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder for ``path``, shared by the tasks that a Python worker runs one after another."""
    return TextEncoder(path)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
