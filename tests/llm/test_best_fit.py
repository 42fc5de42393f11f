"""Packing of whole documents: an exact round trip, and bounds that hold."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents
from tidemark.llm import best_fit

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def fewest(lengths: tuple[int, ...], window: int) -> int:
    """The fewest sequences, by trying everything."""
    def with_rest(rest: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not rest:
            return len(rooms)
        here = [with_rest(rest[1:], tuple(sorted((*rooms[:k], room - rest[0], *rooms[k + 1 :])))) for k, room in enumerate(rooms) if room >= rest[0]]
        return min([*here, with_rest(rest[1:], (*rooms, window - rest[0]))])
    return with_rest(lengths, ())


def test_bounds_never_exceed_the_fewest_sequences():
    draw, met = np.random.default_rng(4), 0
    for case in range(150):
        window = int(draw.integers(5, 30))
        lengths = draw.integers(1 + case % 3 * window // 5, window + 1, 6)
        least, found = fewest(tuple(lengths.tolist()), window), best_fit.best_fit(lengths, window)
        assert best_fit.least_sequences(lengths, window) <= least <= found.max() + 1
        assert np.bincount(found, lengths).max() <= window
        met += best_fit.least_sequences(lengths, window) == least
    assert met > 120


@pytest.mark.parametrize("lot_tokens", [1 << 22, 5000])
def test_documents_are_packed_whole(spark, monkeypatch, lot_tokens):
    monkeypatch.setattr(best_fit, "LOT_TOKENS", lot_tokens)  # the driver's side of it; tasks pack a partition at once
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(4)
    library = Tokenizer.from_file(TOKENIZER)
    pieces, places = defaultdict(list), defaultdict(list)
    for r in best_fit.packed_whole(docs, TOKENIZER, window=512).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.piece, r.start, ids))
        places[r.sequence_id].append((r.offset, r.length))
    for k, text in {r[0]: r[1] or "" for r in documents()}.items():
        expected = library.encode(text, add_special_tokens=False).ids + [0]
        copies = 2 if k == 30 else 1
        assert len(pieces[k]) == copies * -(-len(expected) // 512)
        assert [ids for _, start, ids in sorted(pieces[k])] == [x for a, b in cuts(len(expected), 512) for x in [expected[a:b]] * copies]
        assert all(expected[start : start + len(ids)] == ids for _, start, ids in pieces[k])
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 512
    total = sum(len(ids) for held in pieces.values() for _, _, ids in held)
    assert len(places) <= -(-total // 512) + 2


def cuts(length: int, window: int) -> list[tuple[int, int]]:
    ends = [*range(length, 0, -window)][::-1]
    return [*zip([0, *ends], ends)]


def test_no_rows(spark):
    assert best_fit.packed_whole(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0
