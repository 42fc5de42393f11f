"""Each operator against a plain version of it, on small odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents
from tidemark.llm import exact_copies, languages, license_rules, licenses, mixing, near_copies, packing, secret_tags, sharding, token_counts, vector_links

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SPACE = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    texts = {r[0]: SPACE.sub(" ", r[1] or "") for r in documents()}
    rows = exact_copies.exact_copies(docs).collect()
    groups = defaultdict(list)
    for r in documents():
        groups[texts[r[0]]].append(r[0])
    assert len(rows) == len(documents())
    for r in rows:
        assert (r.keep_id, r.group_size) == (min(groups[texts[r.doc_id]]), len(groups[texts[r.doc_id]]))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert sorted(r.doc_id for r in rows if r.kept) == sorted(map(min, groups.values()))
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(map(min, groups.values()))
    assert exact_copies.exact_copies(empty).count() == 0


def test_equal_passages_give_equal_chunks():
    draw = np.random.default_rng(3)
    passage = draw.integers(32, 120, 40_000, np.uint8).tobytes()
    chunks = []
    for text in (passage, b"another beginning " + passage):
        ends = exact_copies.chunk_ends(np.frombuffer(text, np.uint8), np.array([0, len(text)]), 1024)
        chunks.append({text[a:b] for a, b in zip([0, *ends], ends)})
        assert b"".join(text[a:b] for a, b in zip([0, *ends], ends)) == text
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 1


def test_near_copies(docs, empty):
    rows = {r.doc_id: r for r in near_copies.near_copies(docs).collect()}
    assert rows[11].component_id == rows[10].component_id == 10 and rows[10].kept and not rows[11].kept
    assert {rows[k].component_id for k in (20, 21, 22)} == {20}
    for k in (40, 41, 42):
        assert (rows[k].n_shingles, rows[k].component_id, rows[k].kept) == (0, k, True)
    assert rows[43].n_shingles == 1 and rows[10].n_shingles == 116
    assert near_copies.near_copies(empty).count() == 0


def test_near_copies_among_many_that_are_almost_alike(spark):
    texts = []
    for group in range(5):  # of 200 shared words; only the first two documents share 200 of 234, all others fewer
        for k in range(60):
            texts.append(" ".join([*(f"g{group}x{i}" for i in range(200)), *(f"g{group}d{k}x{i}" for i in range(17 if k < 2 else 19))]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gone = near_copies.near_copies(frame, words=1, percent=85).where("not kept").collect()
    assert sorted((r.doc_id, r.component_id) for r in gone) == [(60 * g + 1, 60 * g) for g in range(5)]


def test_near_copies_at_a_low_similarity(spark):
    rows = []
    for k in range(200):  # each pair shares 60 of 120 words
        same = [f"s{k}x{i}" for i in range(60)]
        rows += [(2 * k + side, " ".join([*same, *(f"o{k}x{side}x{i}" for i in range(30))])) for side in (0, 1)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=50).where("not kept").count()
    assert found >= 198


def test_token_counts(docs, empty):
    library = Tokenizer.from_file(TOKENIZER)
    texts = {r[0]: r[1] or "" for r in documents()}
    for r in token_counts.token_counts(docs, TOKENIZER).collect():
        tokens = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), tokens, tokens > 1024)
    assert token_counts.token_counts(empty, TOKENIZER).count() == 0


def test_packing_is_an_exact_round_trip(docs, empty):
    library = Tokenizer.from_file(TOKENIZER)
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.packed(docs, TOKENIZER).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        places[r.sequence_id].append((r.offset, r.length))
    copies = Counter(r[0] for r in documents())
    for k, text in {r[0]: r[1] or "" for r in documents()}.items():
        joined = [i for _, ids in sorted(pieces[k]) for i in ids]
        expected = library.encode(text, add_special_tokens=False).ids + [1]
        assert sorted(joined) == sorted(expected * copies[k]) and (copies[k] > 1 or joined == expected)
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.packed(empty, TOKENIZER).count() == 0


def test_turns_follow_the_shares():
    order = list(packing.fill({"a": [(0, 6000)], "b": [(1, 2000)]}, {"a": 0, "b": 0}, {"a": 768, "b": 256}, 8000, 1024))
    first = sum(n for d, _, n in order[:8] if d == 0)
    assert first == 3 * sum(n for d, _, n in order[:8] if d == 1)


def test_mix(docs, empty):
    rows = mixing.mixed(docs).collect()
    sizes = {r[0]: len([w for w in SPACE.split(r[1] or "") if w]) for r in documents()}
    assert all(r._size == sizes[r.doc_id] and r._copies <= 3 for r in rows)
    targets = {r.source: r._target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(r._size for r in rows))
    assert mixing.repeated(mixing.mixed(docs)).columns == docs.columns
    assert mixing.mixed(empty).count() == 0


def test_targets_stop_at_what_a_source_can_give(spark):
    sizes = spark.createDataFrame([("a", 700), ("b", 10), ("c", 290), (None, 0)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    # b stops at 30; a and c share the other 970 as 1 to 3, but c stops at 870 first
    assert targets == pytest.approx({"a": 242.5, "b": 30, "c": 727.5, None: 0})


def test_shards(docs, empty):
    rows = sharding.sharded(docs, 4).collect()
    texts = {r[0]: (r[1] or "").encode() for r in documents()}
    places = defaultdict(list)
    for r in rows:
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
        places[r.shard].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.sharded(empty, 4).count() == 0


def test_an_edited_map_moves_little_and_keeps_its_versions(spark, tmp_path):
    sizes = {s: 100 + s % 7 for s in range(1000)}
    first = sharding.rebalanced({}, sizes, 10, slots=1000)
    second = sharding.rebalanced(first, sizes, 11, slots=1000)
    assert sum(first[s] != second[s] for s in first) < 130
    held = Counter()
    for slot, shard in second.items():
        held[shard] += sizes[slot]
    assert max(held.values()) - min(held.values()) < 300
    path = str(tmp_path / "map")
    assert [sharding.store_map(spark, path, m) for m in (first, second)] == [1, 2]
    assert sharding.stored_map(spark, path) == (2, second) and sharding.stored_map(spark, path, 1) == (1, first)


def test_licences(docs, empty):
    rows = {r.doc_id: r for r in licenses.license_notices(docs).collect()}
    r = rows[54]
    assert (r._words, r._places, r._first_word, r._last_word, r._phrase_labels) == (7, 3, 0, 5, ["cc-by", "reserved"])
    assert (rows[40]._words, rows[40]._labels, rows[40]._score, rows[40]._first_word) == (0, [], 0.0, None)
    assert licenses.license_notices(empty).count() == 0


def test_a_notice_within_a_better_one_is_suppressed(spark):
    text = "This is licensed under the Apache License, Version 2.0. Also the Lesser General Public License."
    found = licenses.license_notices(spark.createDataFrame([(text,)], "text string")).first()
    assert found._labels == ["apache", "gpl", "lgpl"]  # the phrase stays, its signature does not
    assert [(text[n.begin : n.end], n["rank"]) for n in found._notices] == [
        ("licensed under the Apache License, Version 2.0", 1), ("Lesser General Public License", 3),
    ]


def example(pattern: str) -> str:
    """A text that a signature matches, with a line break in a comment wherever its words may be apart."""
    text = pattern.replace(f"(?:{license_rules.GAP})?", "~").replace(license_rules.GAP, "~").replace(r"\b", "")
    for part, written in ((r"\s*", " "), (r"[\w.+-]*", ""), (r"(?:\.[0-9]+)*", ""), ("[0-9]+", "1"), ("[0-9.]+", "1"), ("[0-9]", "1"), ("[0-4]", "3"), ("[sc]", "s"), (r"\w+", "x"), (r"\.", ".")):
        text = text.replace(part, written)
    while "(" in text:  # the innermost group: gone if it may be absent, else its first choice
        text = re.sub(r"\(\?!([^()]*)\)|\(\?:([^()]*)\)(\?)?", lambda m: "" if m[2] is None or m[3] else m[2].split("|")[0], text, count=1)
    return text.replace("~", "\n * ")


def test_every_licence_rule_finds_words_on_two_lines(spark):
    rules = license_rules.rules()
    frame = spark.createDataFrame([(k, example(r.pattern)) for k, r in enumerate(rules)], "k int, text string")
    missed = [(rules[r.k].label, r.text) for r in licenses.license_notices(frame).collect() if rules[r.k].label not in r._labels]
    assert not missed


def test_secrets(spark, empty):
    # all values are made up
    known = [f'é password = "{hashlib.md5(str(k).encode()).hexdigest()[:20]}" and more plain words' for k in range(40)]
    plain = [f"an ordinary line about {w} and nothing else" for w in ("rain", "snow", "wind", "sun") * 10]
    unknown = 'the credential = "4f9c2e7ab81d05c36e7f" is new'
    rows = [(k, t) for k, t in enumerate([*known, *plain, unknown, None, "", "token=short"])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_tags.found_secrets(frame, secret_tags.fitted(frame.where("doc_id < 80"))).collect()}
    assert found[0] == [(2, 34, "assign")]
    assert all(not found[k] for k in [*range(40, 80), 81, 82, 83])
    assert [(unknown[a:b], kind) for a, b, kind in found[80]] == [("4f9c2e7ab81d05c36e7f", "tagged")]
    assert secret_tags.found_secrets(empty, secret_tags.fitted(empty)).count() == 0


def test_languages_of_texts_held_out(spark, docs, empty):
    endings = {"one": ("ing", "ed", "th"), "two": ("ung", "ß", "ich"), "three": ("eau", "é", "que")}
    draw = np.random.default_rng(1)
    rows = [(k, " ".join(draw.choice(list("bcdfgklm")) + draw.choice(endings[lang]) for _ in range(60)), lang) for k in range(40) for lang in endings]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = languages.fitted(frame.where("doc_id < 30"))
    tested = languages.identified(frame.where("doc_id >= 30").selectExpr("lang as truth", "text"), network, "truth").collect()
    assert sum(r.truth == r.lang_pred for r in tested) >= 29
    judged = {r.doc_id: r for r in languages.identified(docs, network).collect()}
    assert all((judged[k].lang_pred, judged[k].score) == ("und", 0) for k in (40, 41, 42, 43))
    assert sorted(r.doc_id for r in languages.in_a_language(docs, network).select("doc_id").distinct().collect()) == sorted({r[0] for r in documents()} - {40, 41, 42, 43})
    assert languages.fitted(empty) is None and languages.identified(empty, None).count() == 0


def test_vectors(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 24))
    x[100:200] = x[:100] + draw.normal(size=(100, 24)) * 0.3
    x[200:230] = x[0]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    odd = [(300, None), (301, []), (302, [0.0] * 24), (303, [float("nan")] * 24), (304, [None] + [1.0] * 23), (305, [1.0, 2.0])]
    frame = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    rows = {r.vec_id: r for r in vector_links.linked_vectors(frame).collect()}
    found = np.array([rows[k].n_links for k in range(300)])
    assert (found <= linked.sum(axis=1) - 1).all() and found.sum() >= 0.97 * (linked.sum() - 300)
    assert {rows[k].component_id for k in range(200, 230)} == {0}
    assert all((rows[k].n_links, rows[k].component_id, rows[k].kept) == (0, k, True) for k, _ in odd)
    assert vector_links.linked_vectors(frame.limit(0)).count() == 0


def test_vectors_that_meet_only_as_neighbours_are_linked(spark):
    draw = np.random.default_rng(6)
    x = np.repeat(draw.normal(size=(300, 24)), 2, axis=0) + draw.normal(size=(600, 24)) * 0.2
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    keys = vector_links.bucket_keys(x, 1, 11)[:, 0]
    meet = (keys[:, None, :, None] == keys[None, :, None, :]).any(axis=(2, 3))
    expected = (meet & (unit @ unit.T >= 0.9)).sum(axis=1) - 1
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = {r.vec_id: r.n_links for r in vector_links.linked_vectors(frame, tables=1).collect()}
    assert [rows[k] for k in range(600)] == expected.tolist()


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    """Groups of edited copies around the threshold, one of them crowded; the words are made up."""
    draw, texts = np.random.default_rng(8), []
    for size, edits in ((400, 9), (60, 14), (5, 3), (1, 0)):
        base = [f"w{k}" for k in draw.integers(0, 5000, 150)]
        for _ in range(size):
            words = list(base)
            for at in draw.integers(0, 150, draw.integers(0, edits + 1)):
                words[at] = f"x{draw.integers(0, 10**9)}"
            texts.append(" ".join(words))
    draw.shuffle(texts)
    sets = [{tuple(t.split()[k : k + 3]) for k in range(148)} for t in texts]
    least = [*range(len(texts))]

    def root(k: int) -> int:
        while least[k] != k:
            k = least[k]
        return k

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if 100 * shared >= 85 * (len(a) + len(sets[j]) - shared) and root(i) != root(j):
                low, high = sorted((root(i), root(j)))
                least[high] = low
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(frame, words=3, percent=85).collect()}
    expected = {k: root(k) for k in range(len(texts))}
    assert len({*expected.values()}) > 5
    assert sum(found[k] != expected[k] for k in expected) <= 1  # one pair in a thousand may be missed


def test_columns_named_like_the_mix_s_own_survive(spark):
    frame = spark.createDataFrame([(k, "a b c", "s", 7, 8, 9, 5) for k in range(3)], "doc_id long, text string, source string, rate int, draw int, _size int, _copies int")
    rows = mixing.repeated(mixing.mixed(frame))
    assert rows.columns == frame.columns and {tuple(r)[3:] for r in rows.collect()} == {(7, 8, 9, 5)}


def test_single_signs_that_are_words_or_no_letters(spark):
    signs = ["\u0085", " ", " ", "½", "²", "①", "_", "ª"]
    frame = spark.createDataFrame([(k, t, "s", "en") for k, t in enumerate(signs)], "doc_id long, text string, source string, lang string")
    assert [r._size for r in mixing.mixed(frame).orderBy("doc_id").collect()] == [1] * len(signs)
    assert [r._words for r in licenses.license_notices(frame).orderBy("doc_id").collect()] == [1] * 6 + [0, 1]
    assert [languages.has_letter(t) for t in signs] == [False] * 7 + [True]


def test_a_notice_is_found_whatever_lies_between_its_words(spark):
    gap = "\n" + " " * 40 + "* "
    text = gap.join("this work is placed in the public domain".split())
    assert licenses.license_notices(spark.createDataFrame([(text,)], "text string")).first()._labels == ["public-domain"]


def test_many_finds_in_one_text(spark):
    """The secrets are made up. Every line has one, and every other line a licence."""
    lines = [f"a{k:031x}\n" + "under the MIT License\n" * (k % 2) for k in range(4000)]
    frame = spark.createDataFrame([(1, "".join(lines))], "doc_id long, text string")
    notices = licenses.license_notices(frame).first()._notices
    text = "".join(lines)
    assert len(notices) == 2000 and {text[n.begin : n.end] for n in notices} == {"MIT License"}
    spans = secret_tags.found_secrets(frame, secret_tags.fitted(frame)).first().spans
    assert [text[s.start : s.end] for s in spans if s.kind == "hex"] == [x[:32] for x in lines]


def test_spans_that_touch_no_known_form():
    begins, reach = secret_tags._reach([(10, 20, 0), (12, 15, 1), (30, 40, 2)])
    free = [reach[np.searchsorted(begins, b)] <= a for a, b in ((0, 10), (0, 11), (16, 18), (20, 30), (25, 31), (40, 50))]
    assert free == [True, False, False, True, False, True]


def test_sharding_goes_on_from_the_stored_map(spark, tmp_path):
    path, frame = str(tmp_path / "map"), spark.createDataFrame([(k, "x" * (k % 50)) for k in range(600)], "doc_id long, text string")
    first = {r.doc_id: r.shard for r in sharding.sharded(frame, 4, map_path=path).collect()}
    assert sharding.stored_map(spark, path)[0] == 1
    second = {r.doc_id: r.shard for r in sharding.sharded(frame, 5, map_path=path).collect()}
    version, slots = sharding.stored_map(spark, path)
    assert version == 2 and {*slots.values()} == {*second.values()} == {*range(5)}
    # most bytes stay where they were, which a fresh map for five shards would not do
    size = {k: k % 50 + 8 for k in first}
    assert sum(size[k] for k in first if first[k] == second[k]) >= 0.7 * sum(size.values())
