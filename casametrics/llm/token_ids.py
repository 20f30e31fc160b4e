"""Token ids of whole texts, encoding each distinct word form only once per worker.

A byte-level tokenizer never merges across the start of a run of white space, so
a text's ids are the ids of its pieces (white space and the word after it) in a
row; neither does it merge letters with a mark after them. Texts repeat their
pieces far more often than they bring new ones.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

#: Leading white space and the word after it, or trailing white space. Marks after a
#: word are a piece of their own, so that words with and without them share one. The
#: tokenizer's own white space leaves out the four separators that Python counts as such.
_SPACE = r"[^\S\x1c-\x1f]"
PIECE = re.compile(rf"{_SPACE}*+[A-Za-zÀ-ÖØ-öø-ÿ]++(?!\w)|{_SPACE}*+[\S\x1c-\x1f]+|{_SPACE}+")

CACHED_PIECES = 1 << 20
ENCODED_AT_ONCE = 1 << 14
JOINED_PIECES = 256


class Numbers(dict):
    """Numbers keys in the order in which they are first looked up; ``new`` lists those not yet taken from it."""

    def __init__(self):
        self.new = []

    def __missing__(self, piece: str | bytes) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class PieceEncoder:
    """Encodes texts with the byte-level tokenizer file at ``path``.

    The string of a special token in a text becomes that token, as the tokenizers
    library has it, unless ``special_as_text``. Pieces are forgotten beyond ``cached``.
    """

    def __init__(self, path: str, special_as_text: bool = False, cached: int = CACHED_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.cached = cached
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        special = [] if special_as_text else [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        # A byte-level vocabulary writes each byte as one character.
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(names.values()) + 1, np.int64)
        self.sizes[list(names.values())] = [len(x) for x in names]
        self._clear()

    def _clear(self) -> None:
        self.known = Numbers()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(self.cached * 2, np.int64)

    def _learn(self) -> None:
        """Encode the new pieces, many to a text: the tokens' sizes tell where each piece ends."""
        pieces, self.known.new = self.known.new, []
        at = len(self.known) - len(pieces)
        while len(self.known) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        for k in range(0, len(pieces), ENCODED_AT_ONCE):
            part = pieces[k : k + ENCODED_AT_ONCE]
            # A piece can follow another one if a single space parts them.
            alone = [
                n % JOINED_PIECES == 0 or x[0] != " " or x[1:2].isspace() or before[-1].isspace()
                for n, (before, x) in enumerate(zip([" ", *part], part, strict=False))
            ]
            cuts = [*(n for n, x in enumerate(alone) if x), len(part)]
            texts = ["".join(part[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            found = chain.from_iterable(x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            ids = np.fromiter(found, np.uint32)
            size = np.cumsum(np.fromiter((len(x.encode()) for x in part), np.int64, len(part)))
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), size) + 1
            before = self.ends[at]
            while before + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[before : before + len(ids)] = ids
            self.ends[at + 1 : at + 1 + len(part)] = before + ends
            at += len(part)

    def _pieces(self, text: str) -> list[str]:
        """The pieces of ``text``; a special token is one of its own."""
        found, at = [], 0
        for match in self.special.finditer(text) if self.special else ():
            found += [*PIECE.findall(text, at, match.start()), match[0]]
            at = match.end()
        return found + PIECE.findall(text, at) if found else PIECE.findall(text)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end_id`` after each, and where each text starts."""
        pieces = [self._pieces(x) for x in texts]
        if len(self.known) > self.cached:
            self._clear()
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), np.int64, counts.sum())
        self._learn()
        lengths = self.ends[numbers + 1] - self.ends[numbers]
        before = np.concatenate([[0], np.cumsum(lengths)])
        text_ends = before[np.cumsum(counts)]
        plain = self.ids[np.repeat(self.ends[numbers] - before[:-1], lengths) + np.arange(before[-1])]
        starts = np.concatenate([[0], text_ends + np.arange(1, len(texts) + 1)])
        out = np.full(starts[-1], end_id, np.uint32)
        keep = np.ones(len(out), bool)
        keep[starts[1:] - 1] = False
        out[keep] = plain
        return out, starts


@lru_cache(maxsize=1)
def encoder(path: str, cached: int = CACHED_PIECES) -> PieceEncoder:
    """The worker's encoder, kept from task to task."""
    return PieceEncoder(path, cached=cached)
