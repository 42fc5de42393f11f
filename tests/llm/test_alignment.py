"""How two tokenizers cut the same texts, against a comparison of every pair of tokens. The texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents
from tidemark.llm.alignment import aligned_tokens
from tidemark.llm.token_counts import byte_symbols

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["  two  spaces ", " ", "a\n b\n\n  c\t d", "<s>no token</s> <0x41>", "a ▁ b", "wide　 space  x  y", "ﬁ Å \x00 ź", "end \n", "aaaa aaa aaaaaaa", "<|endoftext|>"]


def plainly(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    byte = {c: k for k, c in byte_symbols().items()}
    cut, documents_of, groups = [], Counter(), []
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        parts = (
            [bytes(byte[c] for c in a.id_to_token(k)) for k in ids[0]],
            [bytes([int(b.id_to_piece(k)[1:-1], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in ids[1]],
        )
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            ids, parts = ([], []), ([], [])
        ends = [[sum(map(len, p[: k + 1])) for k in range(len(p))] for p in parts]
        links = [
            (ids[0][i], ids[1][j]) for i, e in enumerate(ends[0]) for j, f in enumerate(ends[1])
            if e - len(parts[0][i]) < f and f - len(parts[1][j]) < e
        ]
        documents_of.update({*links})
        cut.append((ids, links))
        last, named = 0, []
        for stop in sorted({*ends[0]} & {*ends[1]}):
            named.append("|".join(",".join(str(k) for k, e in zip(ids[s], ends[s]) if last < e <= stop) for s in (0, 1)))
            last = stop
        groups.append(named)
    best = defaultdict(int)
    for (i, _), n in documents_of.items():
        best[i] = max(best[i], n)
    return [
        (len(ids[0]), len(ids[1]), len(named), len(links), sum(documents_of[x] == best[x[0]] for x in links), sum(documents_of[x] for x in links),
         hashlib.sha256(";".join(named).encode()).hexdigest() if named else "")
        for (ids, links), named in zip(cut, groups)
    ]


@pytest.mark.parametrize("most_broadcast", [1_000_000, 0])
def test_aligned_tokens_equal_a_comparison_of_all_pairs(spark, most_broadcast):
    rows = [(r[0], r[1], *r[2:]) for r in documents() if r[0] != 50] + [(100 + k, t, *[None] * 6) for k, t in enumerate(ODD)]
    found = aligned_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), *FILES, most_broadcast=most_broadcast).collect()
    expected = [(r[0], *values) for r, values in zip(rows, plainly([r[1] for r in rows]))]
    assert sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found) == sorted(expected)
    assert {r.doc_id for r in found if not r.n_a} == {40, 41, 104}


def test_no_rows(spark):
    assert aligned_tokens(spark.createDataFrame([], SCHEMA), *FILES).count() == 0
