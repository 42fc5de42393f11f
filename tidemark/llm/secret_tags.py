"""Secrets in texts: known forms by pattern, others by a linear-chain conditional random field over tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buffers import run_hashes, runs, text_passes

#: Known forms: the pattern, the group that must be long enough, and its least length. Letters of an assignment's name
#: match in either case.
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "tagged")

OUTSIDE, BEGIN, INSIDE = range(3)
LETTER, UPPER, DIGIT, JOINER, EQUALS, OTHER = 1, 2, 4, 8, 16, 0


def _byte_classes() -> np.ndarray:
    classes = np.full(256, OTHER, np.uint8)
    classes[97:123], classes[65:91], classes[48:58] = LETTER, LETTER | UPPER, DIGIT
    classes[128:] = LETTER
    classes[[*b"+/_.-"]], classes[[*b":="]] = JOINER, EQUALS
    return classes


CLASSES = _byte_classes()
#: Values of each feature: length, share of digits, letter case, changes between letters and digits, what stands before,
#: the words before and after by hash, and the share of digits in the whole text.
SIZES = (12, 6, 4, 8, 8, 512, 512, 4)
STARTS = np.cumsum((0, *SIZES[:-1]))
#: A token shorter than this never begins a secret that is reported.
LEAST_LENGTH = 8


def known_spans(text: bytes) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` in bytes of every known form, leftmost first within each kind."""
    lower = text.lower()
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if any(n in lower for n in NAMES) else []
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [(m.start(), m.end(), 2) for m in HEX.finditer(text)]


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters and digits: their starts, ends, texts, and features as rows of a weight table."""
    classes = CLASSES[data]
    starts, ends = runs((classes & (LETTER | DIGIT)) > 0, offsets)
    owner = np.searchsorted(offsets, starts, "right") - 1
    sums = lambda mask: np.concatenate(([0], np.cumsum(mask, dtype=np.int32)))
    digits = sums(classes & DIGIT > 0)
    upper = sums(classes & UPPER > 0)
    turns = sums(np.append((classes[1:] & DIGIT) != (classes[:-1] & DIGIT), False)[: len(classes)])
    equals = sums(classes == EQUALS)
    lengths, own_digits, own_upper = ends - starts, digits[ends] - digits[starts], upper[ends] - upper[starts]
    same = np.zeros(len(starts), bool)
    same[1:] = owner[1:] == owner[:-1]
    gap_start = np.where(same, np.concatenate(([0], ends[:-1]))[: len(starts)], offsets[:-1][owner])
    gap = starts - gap_start
    joined = same & (gap == 1) & (classes[starts - 1] == JOINER)
    assigned = equals[starts] - equals[gap_start] > 0
    word = (run_hashes(data | 0x20, starts, ends) >> np.uint64(55)).astype(np.int64)
    # a token with digits is a value, not a word that says something about its neighbours
    word = np.where(own_digits > 0, 0, word)
    before, after = np.zeros_like(word), np.zeros_like(word)
    before[1:], after[:-1] = np.where(same[1:], word[:-1], 0), np.where(same[1:], word[1:], 0)
    share = digits[offsets[1:]] - digits[offsets[:-1]]
    share = np.searchsorted([0.005, 0.05, 0.3], share / np.maximum(np.diff(offsets), 1))
    features = np.stack([
        np.searchsorted([3, 5, 7, 9, 11, 15, 19, 23, 31, 39, 63], lengths), np.ceil(5 * own_digits / lengths).astype(np.int64),
        (own_upper > 0) * 2 + (own_upper + own_digits < lengths), np.minimum(turns[np.maximum(ends - 1, starts)] - turns[starts], 7),
        assigned * 4 + joined * 2 + (gap > 1), before, after, share[owner],
    ], axis=1) + STARTS
    return starts, ends, owner, features


class ChainField:
    """Weights of each feature value for each tag, and of each tag after another."""

    def __init__(self) -> None:
        self.weights, self.after = np.zeros((sum(SIZES), 3)), np.zeros((3, 3))

    def train(self, features: np.ndarray, tags: np.ndarray, held: np.ndarray, steps: int = 80, rate: float = 0.1) -> None:
        """Raises the likelihood of ``tags`` by Adam; sequences are rows, filled up where ``held`` is False."""
        n, length = tags.shape
        moments = [np.zeros_like(w) for w in (self.weights, self.weights, self.after, self.after)]
        truth = np.eye(3)[tags] * held[..., None]
        flat = features.ravel()
        for step in range(1, steps + 1):
            local = self.weights[features].sum(axis=2) * held[..., None]
            forward, backward = np.zeros((n, length, 3)), np.zeros((n, length, 3))
            forward[:, 0] = local[:, 0]
            for t in range(1, length):
                on = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.after, axis=1) + local[:, t]
                forward[:, t] = np.where(held[:, t, None], on, forward[:, t - 1])
            for t in range(length - 2, -1, -1):
                on = np.logaddexp.reduce(self.after + (local[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
                backward[:, t] = np.where(held[:, t + 1, None], on, 0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)
            chance = np.exp(forward + backward - total[:, None, None]) * held[..., None]
            missing = np.repeat((truth - chance).reshape(-1, 3), features.shape[2], axis=0)
            slope = np.stack([np.bincount(flat, missing[:, tag], len(self.weights)) for tag in range(3)], axis=1)
            slope_after = np.zeros_like(self.after)
            for t in range(1, length):
                both = np.exp(forward[:, t - 1, :, None] + self.after + (local[:, t] + backward[:, t])[:, None] - total[:, None, None])
                slope_after += ((truth[:, t - 1, :, None] * truth[:, t, None] - both) * held[:, t, None, None]).sum(axis=0)
            for k, (w, s) in enumerate(((self.weights, slope), (self.after, slope_after))):
                s = s - 0.05 * w
                moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * s
                moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * s * s
                w += rate * (moments[2 * k] / (1 - 0.9**step)) / (np.sqrt(moments[2 * k + 1] / (1 - 0.99**step)) + 1e-8)

    def tagged(self, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The likeliest tags by Viterbi.

        Where a token prefers to be outside by more than its neighbours could ever outweigh, it is outside on the best
        path. Only the stretches between such tokens are searched.
        """
        local = np.zeros((len(features), 3))
        for k in range(features.shape[1]):
            local += self.weights[features[:, k]]
        tags = np.zeros(len(features), np.int8)
        swing = 2 * (self.after.max() - self.after.min())
        open_tokens = local[:, OUTSIDE] - local[:, 1:].max(axis=1) <= swing
        first, end = runs(open_tokens, np.searchsorted(owner, np.arange(owner[-1] + 2))) if len(owner) else ((), ())
        for a, b in zip(first, end):
            led = a > 0 and owner[a - 1] == owner[a]
            best, back = local[a] + (self.after[OUTSIDE] if led else 0), []
            for t in range(a + 1, b):
                ways = best[:, None] + self.after
                back.append(ways.argmax(axis=0))
                best = ways.max(axis=0) + local[t]
            if b < len(owner) and owner[b] == owner[a]:
                best = best + self.after[:, OUTSIDE]
            tag = int(best.argmax())
            for t in range(b - 1, a - 1, -1):
                tags[t] = tag
                tag = int(back[t - a - 1][tag]) if t > a else tag
        return tags


def fitted(docs: DataFrame, text_column: str = "text", passages: int = 150, length: int = 400) -> ChainField:
    """A field that learned from at most ``passages`` passages of ``length`` characters around known forms, and as many others.

    The values of known forms are the secrets to learn; shape and neighbours then tell of others like them.
    """
    text = F.col(text_column).cast("string")
    at = F.regexp_instr(text, F.lit(r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"))
    cut = docs.select(text.alias("text"), at.alias("at")).where("text is not null")
    near = F.substring("text", F.greatest(F.col("at") - length // 2, F.lit(1)), F.lit(length)).alias("p")
    rows = cut.where("at > 0").select(near).take(passages) + cut.where("at = 0").select(F.substring("text", 1, length).alias("p")).take(passages)
    field = ChainField()
    parts = [r["p"].encode() for r in rows]
    if not parts:
        return field
    starts, ends, owner, features = tokens(np.frombuffer(b"".join(parts), np.uint8), offsets := np.cumsum([0, *map(len, parts)]))
    tags = np.zeros(len(starts), np.int64)
    for part, offset in zip(parts, offsets):
        values = [m.span(2) for m in ASSIGN.finditer(part) if len(m[2]) >= 8] + [(a, b) for a, b, kind in known_spans(part) if kind]
        for a, b in values:
            inside = slice(np.searchsorted(starts, offset + a), np.searchsorted(starts, offset + b))
            tags[inside] = INSIDE
            tags[inside.start : inside.start + 1] = BEGIN
    counts = np.bincount(owner, minlength=len(parts))
    held = np.arange(counts.max(initial=0)) < counts[:, None]
    if held.any():
        padded, truth = np.zeros((*held.shape, len(SIZES)), np.int64), np.zeros(held.shape, np.int64)
        padded[held], truth[held] = features, tags
        # every passage once more with its neighbouring words hidden, so that shape alone has to tell as well
        hidden = padded.copy()
        hidden[..., 5:7] = STARTS[5:7]
        field.train(np.concatenate((padded, hidden)), np.concatenate((truth, truth)), np.concatenate((held, held)))
    return field


def _reach(spans: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The spans' starts in order, and how far those before each of them, and all of them, reach."""
    begins, ends = np.array(sorted((a, b) for a, b, _ in spans), np.int64).reshape(-1, 2).T
    return begins, np.maximum.accumulate(np.append(0, ends))


def found_secrets(docs: DataFrame, field: ChainField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of each document as ``spans``: an array of start, end and kind, ordered by start, then kind.

    Positions are code points of the whole text, the end exclusive. Kinds are ``assign``, ``access`` and ``hex`` for known
    forms, and ``tagged`` for what the field alone has found: spans of 8 characters or more that touch no known form. A
    null text counts as empty. An empty table gives an empty result.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_passes(batch.column(1)):
                whole = data.tobytes()
                spans = [known_spans(whole[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                starts, ends, owner, features = tokens(data, offsets)
                tags = field.tagged(features, owner)
                reaches = [_reach(found) for found in spans]
                for k in np.flatnonzero(tags == BEGIN):
                    last = k
                    while last + 1 < len(tags) and tags[last + 1] == INSIDE and owner[last + 1] == owner[k]:
                        last += 1
                    a, b = int(starts[k] - offsets[owner[k]]), int(ends[last] - offsets[owner[k]])
                    begins, reach = reaches[owner[k]]
                    if b - a >= LEAST_LENGTH and reach[np.searchsorted(begins, b)] <= a:
                        spans[owner[k]].append((a, b, 3))
                out = []
                for a, b, found in zip(offsets[:-1], offsets[1:], spans):
                    points = np.concatenate(([0], np.cumsum((data[a:b] & 0xC0) != 0x80))) if found else ()
                    out.append([{"start": int(points[s]), "end": int(points[e]), "kind": KINDS[kind]} for s, e, kind in sorted(found, key=lambda x: (x[0], x[2]))])
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(out, kind)], ["id", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"id {id_type}, spans array<struct<start:bigint,end:bigint,kind:string>>").withColumnRenamed("id", id_column)
