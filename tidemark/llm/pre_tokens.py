"""The pieces that a byte-level BPE tokenizer merges on their own, found and remembered for many texts at once.

Words repeat, so a worker encodes a piece when it first meets it and looks it up afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.buffers import run_hashes

UNKNOWN, SPACE, LETTER, NUMBER, SIGN = range(5)
#: Endings that stay with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Places for remembered pieces; a piece that finds its place taken is encoded again.
PLACES = 1 << 21
#: Token ids that a worker remembers before it starts anew.
MOST_IDS = 1 << 23


class Splitter:
    """Splits texts as the tokenizer does: contractions, words, numbers and signs with one space before them, white space.

    The library itself says to which kind a character belongs, so both agree on every version of Unicode.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.library = tokenizer.pre_tokenizer
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        if tokenizer.normalizer is not None or [p for p, _ in self.library.pre_tokenize_str("a's 1")] != ["a", "'s", "Ġ1"]:
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        self.kinds = np.zeros(0x110000, np.uint8)

    def _kind(self, character: str) -> int:
        joins = (kind for before, kind in (("a", LETTER), ("1", NUMBER), ("!", SIGN)) if len(self.library.pre_tokenize_str(before + character)) == 1)
        return next(joins, SPACE)

    def starts(self, text: str, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pieces of several texts start; ``text`` joins them and ``offsets`` are theirs in code points."""
        if not len(points):
            return np.zeros(0, np.int64)
        kind = self.kinds[points]
        if not kind.all():
            for p in np.unique(points[kind == UNKNOWN]):
                self.kinds[p] = self._kind(chr(p))
            kind = self.kinds[points]
        cut = np.zeros(len(points) + 3, bool)  # a text or special token starts here
        cut[offsets] = True
        cut[len(points) :] = True
        special = []
        for token in self.special:
            at = text.find(token)
            while at >= 0:
                special.append((at, at + len(token)))
                cut[[at, at + len(token)]] = True
                at = text.find(token, at + len(token))
        start = cut[:-2].copy()
        start[1:-1] |= kind[1:] != kind[:-1]
        # the last of several white-space characters before a word stands alone, or goes with the word if it is a space
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~cut[1 : len(kind)])
        start[last] = True
        start[last[points[last] == 0x20] + 1] = False
        quotes = np.flatnonzero((points == 0x27) & start[:-1])
        for q in quotes[~cut[quotes + 1]]:
            for ending in CONTRACTIONS:
                stop = q + 1 + len(ending)
                if text.startswith(ending, q + 1) and not cut[q + 1 : stop].any():
                    start[q + 1], start[stop] = False, True
                    break
        for a, b in special:
            start[a + 1 : b] = False
        return np.flatnonzero(start[: len(points)])


class PieceTable:
    """Remembers what ``encode`` makes of each piece: the number of its tokens and, if it gives them, their ids.

    ``encode`` takes a list of pieces and returns an array of numbers and an array of all ids, or None.
    """

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray | None]]):
        self.splitter, self.encode = Splitter(tokenizer), encode
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self.keys, self.entry = np.zeros(PLACES, np.uint64), np.zeros(PLACES, np.int32)
        self.numbers, self.first = np.zeros(0, np.int32), np.zeros(0, np.int64)  # by entry
        self.ids, self.held = np.zeros(1 << 16, np.uint32), 0

    def _remember(self, hashes: np.ndarray, pieces: list[str]) -> np.ndarray:
        numbers, ids = self.encode(pieces)
        entries = np.arange(len(self.numbers), len(self.numbers) + len(pieces))
        self.first = np.concatenate((self.first, self.held + np.cumsum(numbers) - numbers))
        self.numbers = np.concatenate((self.numbers, numbers.astype(np.int32)))
        if ids is not None:
            if self.held + len(ids) > len(self.ids):
                self.ids = np.concatenate((self.ids[: self.held], np.zeros(self.held + 2 * len(ids), np.uint32)))
            self.ids[self.held : self.held + len(ids)] = ids
            self.held += len(ids)
        place = (hashes >> np.uint64(43)).astype(np.int64)
        self.keys[place], self.entry[place] = hashes, entries
        return entries

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of all pieces of several UTF-8 texts in order, and the first piece of each text."""
        if self.held > MOST_IDS or len(self.numbers) > PLACES:
            self._forget()
        text = data.tobytes().decode("utf-8", "replace")
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(points) != len(data):
            offsets = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        starts = self.splitter.starts(text, points, offsets)
        ends = np.append(starts[1:], len(points))[: len(starts)]
        hashes = run_hashes(points, starts, ends)
        place = (hashes >> np.uint64(43)).astype(np.int64)
        entries = self.entry[place].astype(np.int64)
        missed = np.flatnonzero(self.keys[place] != hashes)
        if len(missed):
            new, example, inverse = np.unique(hashes[missed], return_index=True, return_inverse=True)
            pieces = [text[a:b] for a, b in zip(starts[missed[example]].tolist(), ends[missed[example]].tolist())]
            entries[missed] = self._remember(new, pieces)[inverse]
        return entries, np.searchsorted(starts, offsets)
