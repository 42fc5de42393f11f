"""Language identification by a small convolutional network over bytes, trained and applied in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.buffers import text_passes

WINDOW = 256
WIDTHS = (2, 3, 4)
#: Windows that go through the network together.
BATCH = 256
#: Letters, and some numbers such as ½ that ``str.isalpha`` tells from them.
LETTER = re.compile(r"[^\W\d_]")
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in LETTER.finditer(text))


def byte_kinds() -> np.ndarray:
    """Letters without their case and the bytes beyond ASCII are kinds of their own; all else is kind 0."""
    kinds = np.zeros(256, np.int64)
    kinds[97:123] = kinds[65:91] = np.arange(1, 27)
    kinds[128:] = np.arange(27, 155)
    return kinds


KINDS, KIND_COUNT = byte_kinds(), 155


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of several texts as rows of kinds, and the text of each; the last of a text is filled up with 0."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[:-1][owner] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < offsets[1:][owner][:, None]
    return np.where(inside, KINDS[data[np.where(inside, at, 0)]], 0) if len(owner) else np.zeros((0, WINDOW), np.int64), owner


@dataclass
class ByteNetwork:
    """For each width, ``filters`` holds a weight for every place, kind and filter."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], count: int = 16, seed: int = 7) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        shape = len(WIDTHS) * count
        return cls(
            languages, [draw.normal(0, 0.3, (w, KIND_COUNT, count)).astype(np.float32) for w in WIDTHS], np.zeros(shape, np.float32),
            draw.normal(0, 0.2, (shape, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
        )

    def pairs(self) -> list[list[np.ndarray]]:
        """Sums of two neighbouring places' weights by pair of kinds, so that a filter takes half the look-ups."""
        joined = []
        for weights in self.filters:
            twos = [(weights[k][:, None] + weights[k + 1][None]).reshape(KIND_COUNT**2, -1) for k in range(0, len(weights) - 1, 2)]
            joined.append(twos + [weights[-1]] * (len(weights) % 2))
        return joined

    def pooled(self, windows: np.ndarray, pairs: list[list[np.ndarray]], places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's highest value in each window, and where it stands."""
        two = windows[:, :-1] * KIND_COUNT + windows[:, 1:]
        highest, at = [], []
        for width, tables in zip(WIDTHS, pairs):
            last = WINDOW - width + 1
            value = tables[0].take(two[:, :last], axis=0)
            for k, table in enumerate(tables[1:], 1):
                value += table.take((two if len(table) > KIND_COUNT else windows)[:, 2 * k : 2 * k + last], axis=0)
            highest.append(value.max(axis=1))
            if places:
                at.append(value.argmax(axis=1))
        return np.concatenate(highest, axis=1), np.concatenate(at, axis=1) if places else None

    def chances(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = np.maximum(pooled + self.bias, 0)
        scores = active @ self.output + self.output_bias
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True), active

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 7) -> None:
        """Adam on the cross entropy; only the places that won the pooling get a gradient."""
        draw, size = np.random.default_rng(seed), self.filters[0].shape[2]
        weights = [*self.filters, self.bias, self.output, self.output_bias]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            for some in np.array_split(draw.permutation(len(windows)), max(1, len(windows) // 64)):
                pooled, at = self.pooled(windows[some], self.pairs(), places=True)
                chances, active = self.chances(pooled)
                chances[np.arange(len(some)), labels[some]] -= 1
                chances /= len(some)
                back = (chances @ self.output.T) * (active > 0)
                slopes = []
                for k, width in enumerate(WIDTHS):
                    slope = np.zeros_like(self.filters[k])
                    own = slice(k * size, (k + 1) * size)
                    for place in range(width):
                        kinds = windows[some[:, None], at[:, own] + place]
                        np.add.at(slope[place], (kinds, np.arange(size)[None]), back[:, own])
                    slopes.append(slope)
                step += 1
                for w, slope, m, v in zip(weights, [*slopes, back.sum(0), active.T @ chances, chances.sum(0)], first, second):
                    m += 0.1 * (slope - m)
                    v += 0.01 * (slope**2 - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def predict(self, data: np.ndarray, offsets: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
        """Each text's mean chances over all its windows."""
        windows, owner = cut(data, offsets)
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        for k in range(0, len(windows), BATCH):
            np.add.at(sums, owner[k : k + BATCH], self.chances(self.pooled(windows[k : k + BATCH], pairs)[0])[0])
        return sums / np.maximum(np.bincount(owner, minlength=len(sums)), 1)[:, None]


def fitted(labelled: DataFrame, text_column: str = "text", label_column: str = "lang", texts_per_language: int = 300, windows_per_text: int = 4) -> ByteNetwork | None:
    """A network trained on at most ``texts_per_language`` texts of each language, and so many windows spread over each.

    Rows without text or label are left out; None if nothing is left.
    """
    text = F.col(text_column)
    rows = labelled.where(text.isNotNull() & F.col(label_column).isNotNull()).select(F.col(label_column).cast("string").alias("label"), text.alias("text"))
    languages = sorted(r["label"] for r in rows.select("label").distinct().collect())
    if not languages:
        return None
    step = F.greatest(F.length("text") / windows_per_text, F.lit(1)).cast("int")
    passages = F.array(*(F.substring("text", step * k + 1, F.lit(WINDOW)) for k in range(windows_per_text)))
    windows, labels = [], []
    for k, language in enumerate(languages):
        for row in rows.where(F.col("label") == language).select(passages.alias("p")).take(texts_per_language):
            parts = [p.encode()[:WINDOW] for p in row["p"] if has_letter(p)]
            found, _ = cut(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
            windows.append(found)
            labels += [k] * len(found)
    network = ByteNetwork.fresh(languages)
    if labels:
        network.train(np.concatenate(windows), np.array(labels))
    return network


def identified(docs: DataFrame, network: ByteNetwork | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` of each document, judged by all windows of its whole text.

    A null text, one without any letter, and every text if there is no network, is ``und`` with score 0.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = network.pairs() if network else []
        for batch in batches:
            for row, end, data, offsets in text_passes(batch.column(1)):
                whole = data.tobytes()
                lettered = np.array([has_letter(whole[a:b].decode("utf-8", "replace")) for a, b in zip(offsets[:-1], offsets[1:])]) & (network is not None)
                names, scores = np.full(end - row, UNDETERMINED, object), np.zeros(end - row)
                if lettered.any():
                    chances = network.predict(data, offsets, pairs)
                    names = np.where(lettered, np.array(network.languages, object)[chances.argmax(axis=1)], UNDETERMINED)
                    scores = np.where(lettered, chances.max(axis=1), 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(names, pa.string()), pa.array(np.minimum(scores, 1.0))], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(judged, schema).withColumnRenamed("id", id_column)


def in_a_language(docs: DataFrame, network: ByteNetwork | None, text_column: str = "text") -> DataFrame:
    """``docs`` without those whose language can't be determined, all columns as they were."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col(text_column).alias("_text"))
    return identified(whole, network, "_row", "_text").where(F.col("lang_pred") != UNDETERMINED).select("_row.*")
