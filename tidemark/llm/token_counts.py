"""Token counts of documents under a byte-level BPE vocabulary, by merging many words at once in numpy."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.buffers import text_passes
from tidemark.llm.pre_tokens import PieceTable

NO_MERGE = np.iinfo(np.int64).max


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + k) for k, b in enumerate(rest)}


class RaggedMerger:
    """Counts what is left of each byte sequence after all merges of a vocabulary.

    All sequences lie in one flat array. Each round finds every sequence's lowest-ranked pair and merges all its places
    in all sequences together, until no sequence has a pair that merges.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            read = json.load(f)
        vocabulary = read["model"]["vocab"]
        self.special = {t["content"] for t in read["added_tokens"]}
        self.width = max(vocabulary.values()) + 1
        self.symbol = np.array([vocabulary[s] for _, s in sorted(byte_symbols().items())], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in read["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_MERGE)

    def piece_counts(self, pieces: list[str]) -> np.ndarray:
        """Tokens of each piece; a special token is one."""
        counts = self.counts([p.encode() for p in pieces])
        counts[[k for k, p in enumerate(pieces) if p in self.special]] = 1
        return counts

    def counts(self, sequences: list[bytes]) -> np.ndarray:
        lengths = np.array([len(s) for s in sequences], np.int64)
        left = lengths.copy()
        symbols = self.symbol[np.frombuffer(b"".join(sequences), np.uint8)]
        owner = np.repeat(np.arange(len(sequences)), lengths)
        while len(symbols) > 1:
            rank = np.full(len(symbols), NO_MERGE)
            rank[:-1] = np.where(owner[:-1] == owner[1:], self._ranks(symbols[:-1], symbols[1:]), NO_MERGE)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(owner)))
            here = (rank == lowest) & (rank != NO_MERGE)
            # in a run such as a a a a the pairs overlap; from the left, every other one merges
            at = np.flatnonzero(here)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stays = lowest != NO_MERGE  # finished sequences leave
            stays[at + 1] = False
            left -= np.bincount(owner[at], minlength=len(left))
            symbols, owner = symbols[stays], owner[stays]
        return left


@lru_cache(maxsize=1)
def _piece_table(tokenizer_file: str) -> PieceTable:
    """One table for all tasks that a worker runs."""
    merger = RaggedMerger(tokenizer_file)
    return PieceTable(Tokenizer.from_file(tokenizer_file), lambda new: (merger.piece_counts(new), None))


def token_counts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 1024) -> DataFrame:
    """``n_bytes``, ``n_tokens`` and whether a document has more than ``limit`` tokens, one row per document.

    Special tokens written out in a text count as one token; none is added. A null text counts as empty, and an empty
    text has no tokens. The executors read ``tokenizer_file``. An empty table gives an empty result.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _piece_table(tokenizer_file)
        for batch in batches:
            for row, end, data, offsets in text_passes(batch.column(1)):
                entries, first = table.look_up(data, offsets)
                upto = np.concatenate(([0], np.cumsum(table.numbers[entries], dtype=np.int64)))[first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.diff(offsets)), pa.array(np.diff(upto))],
                    [batch.schema.names[0], "n_bytes", "n_tokens"],
                )

    rows = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(counted, f"`{id_column}` {id_type}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
