"""Mined phrases against a count of everything. The texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from tests.llm.rows import SCHEMA, documents
from tidemark.llm import collocations as module
from tidemark.llm.collocations import collocations

LOWER = {k: k + 32 for k in range(65, 91)}


def plainly(rows: list[tuple[str | None, str | None]], least: int, most: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[k : k + len(p)] == p for k in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def texts() -> list[tuple[str | None, str | None]]:
    draw, rows = random.Random(7), []
    words = ["of", "the", "Été", "new", "York", "city", "a", "日本", "x" * 300]
    for k in range(300):
        said = [draw.choice(words) if draw.random() < 0.7 else "in the city of" for _ in range(draw.randrange(40))]
        rows.append((draw.choice(["en", "fr", None, "und"]), "".join(w + draw.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for w in said)))
    return [*rows, ("en", None), ("en", ""), (None, " . "), ("fr", "again and again and again " * 50), *[("de", "Same words here")] * 40, ("es", "only a few")]


def same(spark, rows, least: int, most: int) -> None:
    frame = spark.createDataFrame([(k, t, lang) for k, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string").repartition(5)
    found = [tuple(r) for r in collocations(frame, least, most).collect()]
    expected = plainly(rows, least, most)
    assert expected and sorted(found) == expected


def test_phrases_equal_a_count_of_everything(spark):
    same(spark, texts(), 5, 2000)


def test_only_the_best_are_kept(spark):
    same(spark, texts(), 30, 7)


def test_a_task_that_passes_its_counts_on_early(monkeypatch):
    monkeypatch.setattr(module, "MOST_ENTRIES", 4)
    monkeypatch.setattr(module, "ROW_ENTRIES", 3)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 3), pa.array(["a b c d e f g h", "a b c a b", "a b"])], ["lang", "text"])

    class Sent:
        value = module.Known()

    rows = pa.Table.from_batches([*module._counted(iter([batch] * 2), 1, Sent)]).sort_by("block")
    stripes = pa.Table.from_batches([*module._merged_stripes(iter(rows.to_batches(max_chunksize=2)), 1, 1)])
    totals = Counter()
    for words, times in zip(stripes["words"].to_pylist(), stripes["times"].to_pylist()):
        totals[tuple(words)] += sum(times)
    assert len(rows) > 4 and sorted(totals.values()) == [2, 2, 2, 2, 2, 4, 8, 8]


def test_odd_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame(documents(), SCHEMA), least=2).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
