"""Text columns as flat byte arrays, so that numpy handles many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one numpy pass holds; a longer document makes a pass of its own.
PASS_BYTES = 1 << 21


def text_passes(texts: pa.Array, most: int = PASS_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column as ``(first row, end row, bytes, offsets)``; null is empty.

    ``offsets`` has one entry more than there are rows and starts at 0.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[ends[row] : ends[end]], ends[row : end + 1] - ends[row]
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the unbroken runs of True; a run never crosses an offset."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(inside)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order. Sorting is several times faster here than numpy's own hash table."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Powers of an odd base, by position in a run; positions beyond them start anew with another summand.
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes or code points, equal for equal runs wherever they stand.

    The runs are not empty, disjoint and in order. Each value is scrambled with its position in the run, and the sum
    over a run is scrambled with its length.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    position = np.arange(int(lengths.sum()), dtype=np.int64)
    if len(position) != len(data):
        data = data[position + np.repeat(starts - first, lengths)]
    position -= np.repeat(first, lengths)
    terms = data.astype(np.uint64)
    terms += np.uint64(1)
    if lengths.max() > len(_POWERS):
        terms += (position // len(_POWERS)).astype(np.uint64) << np.uint64(24)
        position %= len(_POWERS)
    terms *= _POWERS[position]
    terms ^= terms >> np.uint64(32)
    terms *= np.uint64(0xD6E8FEB86659FD93)
    return mix64(np.add.reduceat(terms, first) + lengths.astype(np.uint64))
