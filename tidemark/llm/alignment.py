"""How two tokenizers cut the same texts: groups of tokens that end together, and how common each overlapping pair is.

Tokens of A and B that cover the same bytes alone are the usual case. An array gives each id of A the id of B with the
same bytes, so such pairs are counted in one vector as long as A's vocabulary. Only other pairs are counted by pair and
shuffled. Texts repeat their words, so a worker aligns a word once and adds up what it remembers for each document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.buffers import distinct, run_hashes, text_passes
from tidemark.llm.token_counts import byte_symbols
from tidemark.llm.workspace import saved

#: Pairs of ids up to which their counts are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST_PAIRS = 2_000_000
#: Places for remembered words, and words that a worker remembers before it starts anew.
PLACES, MOST_WORDS = 1 << 22, 500_000
#: Words that the tokenizer encodes in one call.
WORDS_AT_ONCE = 1 << 14
SPACE, BLANK = 0x20, "▁"


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where both tokenizers can be cut: at the begin of a text, and at a space after anything but white space.

    A character of three bytes may be white space, so a space after one is no cut. That only makes longer words.
    """
    before, lead = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    before[1:], lead[2:] = data[:-1], data[:-2]
    visible = (before > SPACE) & (before < 0x80) | (before >= 0x80) & (lead >= 0xC3) & (lead < 0xE0)
    start = (data == SPACE) & visible
    start[offsets[:-1]] = True
    return np.flatnonzero(start)


class Aligner:
    """Remembers how each word is cut: its groups as text, its numbers of tokens, groups and links, and its links.

    A link is a number: the id of A where B's token has the same bytes, and a number beyond A's vocabulary otherwise.
    """

    def __init__(self, file_a: str, file_b: str):
        self.a, self.b = Tokenizer.from_file(file_a), SentencePieceProcessor(model_file=file_b)
        self.a.encode_special_tokens = True
        of_symbol = {c: b for b, c in byte_symbols().items()}
        size_a, self.size_b = self.a.get_vocab_size(), len(self.b)
        bytes_a = [bytes(of_symbol.get(c, 0) for c in self.a.id_to_token(k)) for k in range(size_a)]
        pieces = [self.b.id_to_piece(k) for k in range(self.size_b)]
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces):
            raise ValueError("pieces that go on after a word's end are not supported")
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(k) else p.replace(BLANK, " ").encode() for k, p in enumerate(pieces)]
        self.length_a, self.length_b = np.array([*map(len, bytes_a)]), np.array([*map(len, self.bytes_b)])
        whole = {self.bytes_b[k]: k for k in sorted(range(self.size_b), key=lambda k: not self.b.is_byte(k))}
        self.same = np.array([whole.get(b, -1) for b in bytes_a])
        self.blank = self.b.piece_to_id(BLANK)
        self.names = [[f"{k}{mark}" for k in range(max(size_a, self.size_b))] for mark in ",|;"]
        self.forget()

    def forget(self) -> None:
        self.keys, self.entry = np.zeros(PLACES, np.uint64), np.zeros(PLACES, np.int32)
        self.texts: list[str] = []
        self.numbers = np.zeros((0, 5), np.int64)  # by word: whether it can be aligned, tokens of A and B, groups, links
        self.first = np.zeros(0, np.int64)  # by word: its first link
        self.links = np.zeros(0, np.int64)
        self.pair_keys, self.pair_of = np.arange(len(self.same)) * self.size_b + self.same, {}

    def _ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids by A and B, with the number of each word's."""
        counts, ids = [], []
        for k in range(0, len(words), WORDS_AT_ONCE):
            some = [w.decode("utf-8", "replace") for w in words[k : k + WORDS_AT_ONCE]]
            encoding = self.a.encode(some, is_pretokenized=True, add_special_tokens=False)
            counts.append(np.bincount(encoding.word_ids, minlength=len(some)))
            ids.append(np.array(encoding.ids, np.int64))
        # B puts a space before what it is given, but not before nothing
        pieces = [ids_b if w != b" " else [self.blank] for w, ids_b in zip(words, self.b.encode([w[1:].decode("utf-8", "replace") for w in words], num_threads=1))]
        return np.concatenate(ids), np.concatenate(counts), np.array([k for p in pieces for k in p], np.int64), np.array([*map(len, pieces)])

    def _remember(self, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
        a, count_a, b, count_b = self._ids(words)
        lengths, of_b = np.array([*map(len, words)]), np.repeat(np.arange(len(words)), count_b)
        right = np.bincount(of_b, self.length_b[b], len(words)).astype(np.int64) == lengths
        upto = np.cumsum(count_b)
        if not right.all() or b"".join(map(self.bytes_b.__getitem__, b.tolist())) != b"".join(words):
            right = np.array([b"".join(map(self.bytes_b.__getitem__, b[e - n : e].tolist())) == w for w, e, n in zip(words, upto.tolist(), count_b.tolist())])
        a, b = a[np.repeat(right, count_a)], b[np.repeat(right, count_b)]
        word_ends, end_a, end_b = np.cumsum(lengths * right), np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        # each stretch between two ends, of either tokenizer, is where one pair of tokens overlaps
        both = np.sort(np.concatenate((end_a, end_b)))
        ends, common = distinct(both), both[1:][both[1:] == both[:-1]]
        over_a, over_b = a[np.searchsorted(end_a, ends)], b[np.searchsorted(end_b, ends)]
        pairs = over_a * self.size_b + over_b
        links = np.where(self.same[over_a] == over_b, over_a, -1)
        odd, inverse = np.unique(pairs[links < 0], return_inverse=True)
        new = [k for k in odd.tolist() if k not in self.pair_of]
        self.pair_of.update(zip(new, range(len(self.pair_keys), len(self.pair_keys) + len(new))))
        self.pair_keys = np.concatenate((self.pair_keys, np.array(new, np.int64)))
        links[links < 0] = np.array([self.pair_of[k] for k in odd.tolist()], np.int64)[inverse]

        def of_words(at: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(at, word_ends, "right"), prepend=0)

        n_links = of_words(ends)
        numbers = np.stack((right, count_a * right, count_b * right, of_words(common), n_links), 1)
        # groups as text: A's ids, a bar, B's ids, and a semicolon between groups
        group = np.concatenate((np.searchsorted(common, end_a), np.searchsorted(common, end_b))) * 2
        group[len(a) :] += 1
        order = np.argsort(group, kind="stable")
        last = np.diff(group[order], append=-1) != 0
        mark = np.where(last, 1 + group[order] % 2, 0)
        named = [self.names[m][k] for m, k in zip(mark.tolist(), np.concatenate((a, b))[order].tolist())]
        stops = np.cumsum(numbers[:, 1] + numbers[:, 2]).tolist()
        self.texts += ["".join(named[i:j])[:-1] for i, j in zip([0, *stops], stops)]
        entries = np.arange(len(self.numbers), len(self.numbers) + len(words))
        self.first = np.concatenate((self.first, len(self.links) + np.cumsum(n_links) - n_links))
        self.numbers, self.links = np.concatenate((self.numbers, numbers)), np.concatenate((self.links, links))
        place = (hashes % np.uint64(PLACES)).astype(np.int64)
        self.keys[place], self.entry[place] = hashes, entries
        return entries

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The entries of all words of several texts in order, the first word of each text, and which texts can be aligned."""
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1], SPACE)  # both tokenizers see a space before the text
        offsets = offsets + np.arange(len(offsets))
        starts = word_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = run_hashes(data, starts, ends)
        place = (hashes % np.uint64(PLACES)).astype(np.int64)
        entries = self.entry[place].astype(np.int64)
        missed = np.flatnonzero(self.keys[place] != hashes)
        if len(missed):
            new, example, inverse = np.unique(hashes[missed], return_index=True, return_inverse=True)
            text = data.tobytes()
            words = [text[i:j] for i, j in zip(starts[missed[example]].tolist(), ends[missed[example]].tolist())]
            entries[missed] = self._remember(words, new)[inverse]
        first = np.searchsorted(starts, offsets)
        wrong = np.concatenate(([0], np.cumsum(self.numbers[entries, 0] == 0)))[first]
        return entries, first, full & (np.diff(wrong) == 0)

    def links_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of several words one after the other, and the position in ``entries`` that each belongs to."""
        counts = self.numbers[entries, 4]
        upto = np.cumsum(counts)
        owner = np.repeat(np.arange(len(entries)), counts)
        return self.links[np.arange(len(owner)) + (self.first[entries] - upto + counts)[owner]], owner


@lru_cache(maxsize=1)
def _aligner(file_a: str, file_b: str) -> Aligner:
    """One aligner for all tasks that a worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Aligner(file_a, file_b)


def _pair_documents(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """``(a, b, same, documents)``: in how many of the documents each pair of ids is linked."""
    aligner = _aligner(*files)
    counts = np.zeros(0, np.int64)

    def counted() -> pa.RecordBatch:
        held = np.flatnonzero(counts)
        a, b = np.divmod(aligner.pair_keys[held], aligner.size_b)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(held < len(aligner.same)), pa.array(counts[held])], ["a", "b", "same", "documents"])

    for batch in batches:
        for _, _, data, offsets in text_passes(batch.column(0)):
            if len(aligner.texts) > MOST_WORDS:
                yield counted()
                aligner.forget()
                counts = np.zeros(0, np.int64)
            entries, first, aligned = aligner.look_up(data, offsets)
            document = np.repeat(np.arange(len(aligned)), np.diff(first))
            kept = aligned[document]
            document, entries = np.divmod(distinct(document[kept] * len(aligner.texts) + entries[kept]), len(aligner.texts))
            links, owner = aligner.links_of(entries)
            pairs = len(aligner.pair_keys)
            counts = np.pad(counts, (0, pairs - len(counts))) + np.bincount(distinct(document[owner] * pairs + links) % pairs, minlength=pairs)
    yield counted()


class PairCounts:
    """What every task knows of the corpus: each id's highest count, and the counts of pairs, by key in order."""

    def __init__(self, best: np.ndarray, keys: np.ndarray, counts: np.ndarray):
        self.best, self.keys, self.counts = best, np.append(keys, np.iinfo(np.int64).max), np.append(counts, 0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The count of each pair, and 0 for a pair whose count is not among them."""
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


def _measured(batches: Iterator[pa.RecordBatch], files: tuple[str, str], known, names: list[str]) -> Iterator[pa.RecordBatch]:
    aligner, known = _aligner(*files), known.value
    for batch in batches:
        for row, end, data, offsets in text_passes(batch.column(1)):
            if len(aligner.texts) > MOST_WORDS:
                aligner.forget()
            entries, first, aligned = aligner.look_up(data, offsets)
            words, inverse = np.unique(entries, return_inverse=True)
            links, owner = aligner.links_of(words)
            keys = aligner.pair_keys[links]
            counts = known.of(keys)
            of_word = np.zeros((len(words), 6), np.int64)
            of_word[:, :4] = aligner.numbers[words, 1:]
            np.add.at(of_word[:, 4], owner, (counts == known.best[keys // aligner.size_b]) & (counts > 0))
            np.add.at(of_word[:, 5], owner, counts)
            upto = np.concatenate((np.zeros((1, 6), np.int64), np.cumsum(of_word[inverse], 0)))[first]
            totals = np.diff(upto, axis=0) * aligned[:, None]
            groups, listed, unknown = [], entries.tolist(), []
            for k, (i, j) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                groups.append(";".join(map(aligner.texts.__getitem__, listed[i:j])) if aligned[k] else "")
                if len(names) > 9:
                    pairs = aligner.pair_keys[aligner.links_of(entries[i:j])[0]] if aligned[k] else np.zeros(0, np.int64)
                    unknown.append(pairs[known.of(pairs) == 0])
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            columns = [batch.column(0).slice(row, end - row), *map(pa.array, totals.T), pa.array(groups), pa.array(digests)]
            if len(names) > 9:
                columns.append(pa.array(unknown, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, names)


def aligned_tokens(docs: DataFrame, file_a: str, file_b: str, id_column: str = "doc_id", text_column: str = "text", most_broadcast: int = MOST_BROADCAST_PAIRS) -> DataFrame:
    """One row per document: how the byte-level BPE of ``file_a`` and the SentencePiece model of ``file_b`` cut its text.

    Both see the text after a space. ``groups`` lists the shortest stretches at whose ends both have a token's end, as
    ``a1,a2|b1;a3|b2,b3`` with their ids, and ``groups_sha256`` is its SHA-256. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count
    tokens, groups and overlapping pairs of tokens. A pair's count is the number of documents in which its ids are linked;
    ``count_sum`` adds it up over the links, and ``n_best`` is how many links have the highest count of their id of A.

    A text that is null, empty or not given back in full by both has zeros and empty strings. A repeated row counts as a
    document of its own. An empty table gives an empty result. The executors read both files.
    """
    spark, files = docs.sparkSession, (file_a, file_b)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    pairs = saved(
        rows.select("text").mapInArrow(lambda batches: _pair_documents(batches, files), "a long, b long, same boolean, documents long")
        .groupBy("a", "b", "same").agg(F.sum("documents").alias("documents"))
    )
    few = pairs.count() <= most_broadcast
    size_b = len(SentencePieceProcessor(model_file=file_b))
    best = pairs.groupBy("a").agg(F.max("documents").alias("documents")).toArrow()  # at most one row per id
    highest = np.zeros(Tokenizer.from_file(file_a).get_vocab_size(), np.int64)
    highest[best["a"].to_numpy()] = best["documents"].to_numpy()
    sent = (pairs if few else pairs.where("same")).select((F.col("a") * size_b + F.col("b")).alias("pair"), "documents").toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(PairCounts(highest, sent["pair"].to_numpy(), sent["documents"].to_numpy()))
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "groups_sha256", *([] if few else ["unknown"])]
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, groups_sha256 string"
    measured = rows.mapInArrow(lambda batches: _measured(batches, files, known, names), schema if few else f"{schema}, unknown array<bigint>")
    if not few:
        # texts that are cut alike have the same links, so each is looked up once
        measured = saved(measured)
        links = measured.dropDuplicates(["groups_sha256"]).select(F.col("groups_sha256").alias("of"), F.explode("unknown").alias("pair"))
        counts = pairs.where("not same").join(pairs.groupBy("a").agg(F.max("documents").alias("highest")), "a")
        counts = counts.select((F.col("a") * size_b + F.col("b")).alias("pair"), "documents", (F.col("documents") == F.col("highest")).cast("long").alias("is_best"))
        more = links.join(counts, "pair").groupBy("of").agg(F.sum("documents").alias("more_sum"), F.sum("is_best").alias("more_best"))
        measured = measured.join(more, F.col("groups_sha256") == F.col("of"), "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0)),
        }).drop("unknown", "of", "more_sum", "more_best")
    return measured.withColumnRenamed("id", id_column)
