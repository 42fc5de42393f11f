"""Phrases whose words stand together far more often than apart, mined with stripes.

A stripe belongs to a prefix of up to three words of a language and counts the words that follow it. Tasks count their own
stripes and merge them element by element. A stripe gives everything that a phrase is judged by: its extensions with their
counts, how often the prefix occurs in all (what has no frequent extension is summed up under no word), and its most
frequent extension. The stripe of no words has all words of the language.

Stripes of longer prefixes come after those of shorter ones. A phrase can't be more frequent than its parts, so only
prefixes and next words that were frequent before are counted. A bitmap of fixed size tells tasks which those are; where it
is wrong, it lets a phrase through, which the merged counts then leave out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.buffers import mix64, run_hashes, runs, text_passes
from tidemark.llm.workspace import saved

LONGEST = 4
#: Bits of the map of frequent phrases, as a power of two: 16 MB.
MAP_BITS = 27
#: Stripes meet in blocks of about so many words; how many blocks there are before the words have been counted.
BLOCK_WORDS, FIRST_BLOCKS = 1 << 20, 1024
#: A stripe is split between blocks if its prefix has more than this share of all words.
LARGEST_SHARE = 1e-5
#: Text that a pass holds, entries that a task counts before it passes them on, and entries in a row.
PASS_BYTES, MOST_ENTRIES, ROW_ENTRIES = 1 << 22, 1 << 20, 256
NO_LANGUAGE = "und"

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~BREAK
IN_WORD[[0x20, 0x09]] = False


def extended(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The key of each phrase with one more word; 0 stands for no word."""
    return mix64(phrases * np.uint64(3) + words)


def language_key(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little", signed=True)


class Words:
    """The words of several texts in order, and which of them are followed by another one in the same piece of text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: list[str]):
        self.data, (self.starts, self.ends) = data, runs(IN_WORD[data], offsets)
        self.document = np.repeat(np.arange(len(languages)), np.diff(np.searchsorted(self.starts, offsets)))
        keys = {k: language_key(k) for k in {*languages}}
        self.language = np.array([keys[k] for k in languages], np.int64).view(np.uint64)[self.document]
        self.hashes = run_hashes(LOWER[data], self.starts, self.ends)
        piece = np.cumsum(BREAK[data])[self.starts]
        self.goes_on = np.zeros(len(self.hashes), bool)
        self.goes_on[:-1] = (piece[1:] == piece[:-1]) & (self.document[1:] == self.document[:-1])

    def later(self, k: int) -> np.ndarray:
        """The word ``k`` words after each, 0 beyond the end."""
        return np.append(self.hashes[k:], np.zeros(min(k, len(self.hashes)), np.uint64))

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The key of the phrase of ``length`` words from each word on, and whether there is one."""
        keys, whole = self.language, np.ones(len(self.hashes), bool)
        for k in range(length):
            keys = extended(keys, self.later(k))
            if k:
                whole = whole & np.append(self.goes_on[k - 1 :], np.zeros(min(k - 1, len(self.hashes)), bool))
        return keys, whole


def _passes(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for row, end, data, offsets in text_passes(batch.column(1), PASS_BYTES):
            yield Words(data, offsets, languages[row:end])


class Bitmap:
    """A set of keys in a fixed number of bits. It has every key that it was made of, and few others while it isn't full."""

    def __init__(self, keys: DataFrame):
        bit = F.shiftrightunsigned("key", 64 - MAP_BITS)
        cells = keys.select(F.shiftright(bit, 6).alias("cell"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - MAP_BITS}) & 63 as int))").alias("bit"))
        cells = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most 2 ** (MAP_BITS - 6) rows
        self.map = np.zeros(1 << (MAP_BITS - 6), np.uint64)
        self.map[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        bit = keys >> np.uint64(64 - MAP_BITS)
        return (self.map[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


class Known:
    """What tasks know of the phrases of one length: which are frequent, and into how many parts their stripes are split."""

    def __init__(self, phrases: DataFrame | None = None, words: int = 0):
        """``phrases`` has the ``key`` and ``times`` of each frequent phrase; ``words`` are all words there are."""
        self.blocks, self.frequent = FIRST_BLOCKS, None
        self.hot, self.parts = np.full(1, 0xFFFFFFFFFFFFFFFF, np.uint64), np.ones(1, np.uint64)
        if phrases is not None:
            self.blocks, self.frequent = 1 + words // BLOCK_WORDS, Bitmap(phrases)
            # at most 1 / LARGEST_SHARE phrases can have such a share
            hot = phrases.where((F.col("times") > words * LARGEST_SHARE) & (F.col("times") > BLOCK_WORDS // 8)).select("key", "times").toArrow().sort_by("key")
            keys, parts = hot["key"].to_numpy().view(np.uint64), hot["times"].to_numpy() // (BLOCK_WORDS // 8) + 1
            order = np.argsort(keys)
            self.hot, self.parts = np.append(keys[order], self.hot), np.append(parts[order].astype(np.uint64), self.parts)

    def has(self, keys: np.ndarray) -> np.ndarray:
        return np.ones(len(keys), bool) if self.frequent is None else self.frequent.has(keys)

    def block_of(self, prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The block in which the counts of each next word of a prefix meet."""
        if self.frequent is None:  # few prefixes, with all words after them
            return words % np.uint64(self.blocks)
        at = np.searchsorted(self.hot, prefixes)
        part = words % np.where(self.hot[at] == prefixes, self.parts[at], np.uint64(1))
        return extended(prefixes, part) % np.uint64(self.blocks)


def merged(entries: np.ndarray) -> np.ndarray:
    """Rows ``(prefix, next word, times, language, the prefix's words)``, by prefix; those with the same first two are added up."""
    if not len(entries):
        return entries
    entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))]
    first = np.flatnonzero(np.append(True, (entries[1:, :2] != entries[:-1, :2]).any(1)))
    out = entries[first]
    out[:, 2] = np.add.reduceat(entries[:, 2], first)
    return out


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).ravel().view(np.int64))


def _rows_of_stripes(entries: np.ndarray, blocks: np.ndarray) -> pa.RecordBatch:
    """Entries by block and prefix, many stripes in a row: their prefixes' words, how many next words each has, and those."""
    new_block = np.append(True, blocks[1:] != blocks[:-1])
    row = np.flatnonzero(new_block)
    in_block = np.arange(len(blocks)) - np.repeat(row, np.diff(row, append=len(blocks)))
    new_row = in_block % ROW_ENTRIES == 0
    head = np.flatnonzero(new_row | np.append(True, entries[1:, 0] != entries[:-1, 0]))
    row = np.flatnonzero(new_row)
    heads = np.append(np.searchsorted(head, row), len(head)).astype(np.int32)
    ends, width = np.append(row, len(entries)).astype(np.int32), entries.shape[1] - 3
    return pa.RecordBatch.from_arrays(
        [
            _signed(blocks[row]), pa.ListArray.from_arrays(heads * np.int32(width), _signed(entries[head, 3:])),
            pa.ListArray.from_arrays(heads, pa.array(np.diff(head, append=len(entries)).astype(np.int32))),
            pa.ListArray.from_arrays(ends, _signed(entries[:, 1])), pa.ListArray.from_arrays(ends, _signed(entries[:, 2])),
        ],
        ["block", "words", "sizes", "next", "times"],
    )


def _counted(batches: Iterator[pa.RecordBatch], length: int, known) -> Iterator[pa.RecordBatch]:
    """The stripes of all frequent prefixes of ``length`` words in the texts of a task."""
    known: Known = known.value
    held, size = [], 0

    def passed_on(entries: np.ndarray) -> Iterator[pa.RecordBatch]:
        blocks = known.block_of(entries[:, 0], entries[:, 1])
        order = np.argsort(blocks, kind="stable")
        if len(order):
            yield _rows_of_stripes(entries[order], blocks[order])

    for words in _passes(batches):
        prefixes, whole = words.phrases(length)
        whole &= known.has(prefixes)
        after = words.later(length)
        if length:  # the phrase that begins a word later has to be frequent as well
            goes_on = np.zeros(len(whole), bool)
            goes_on[:-1] = whole[:-1] & whole[1:] & words.goes_on[:-1]
            after[~goes_on] = 0
        at = np.flatnonzero(whole)
        columns = [prefixes[at], after[at], np.ones(len(at), np.uint64), words.language[at], *(words.hashes[at + k] for k in range(length))]
        held.append(merged(np.stack(columns, 1)))
        size += len(held[-1])
        if size > MOST_ENTRIES:
            held = [merged(np.concatenate(held))]
            size = len(held[0])
            if size > MOST_ENTRIES // 2:
                yield from passed_on(held[0])
                held, size = [], 0
    if held:
        yield from passed_on(merged(np.concatenate(held)))


def _merged_stripes(batches: Iterator[pa.RecordBatch], length: int, least: int) -> Iterator[pa.RecordBatch]:
    """Stripes, which come by block, merged element by element; what is rarer than ``least`` is summed up under no word."""

    def finished(entries: np.ndarray) -> pa.RecordBatch:
        entries[entries[:, 2] < least, 1] = 0
        entries = merged(entries)
        first = np.flatnonzero(np.append(True, entries[1:, 0] != entries[:-1, 0])) if len(entries) else np.zeros(0, np.int64)
        at = np.append(first, len(entries)).astype(np.int32)
        of_prefix = pa.ListArray.from_arrays(np.arange(len(first) + 1, dtype=np.int32) * np.int32(length + 1), _signed(entries[first, 3:]))
        keys = extended(entries[:, 0], entries[:, 1])
        return pa.RecordBatch.from_arrays([of_prefix, *(pa.ListArray.from_arrays(at, _signed(v)) for v in (entries[:, 1], entries[:, 2], keys))], ["words", "next", "times", "keys"])

    carried, of = np.zeros((0, 4 + length), np.uint64), None
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for start, end in zip(edges := np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])), np.append(edges[1:], len(blocks))):
            if of is not None and blocks[start] != of:
                yield finished(carried)
                carried = carried[:0]
            of, rows = blocks[start], batch.slice(start, end - start)
            words = rows["words"].flatten().to_numpy().view(np.uint64).reshape(-1, length + 1)
            prefixes = words[:, 0]
            for k in range(length):
                prefixes = extended(prefixes, words[:, k + 1])
            heads = np.repeat(np.arange(len(words)), rows["sizes"].flatten().to_numpy())
            columns = [prefixes[heads], *(rows[c].flatten().to_numpy().view(np.uint64) for c in ("next", "times"))]
            carried = merged(np.concatenate((carried, np.column_stack((*columns, words[heads])))))
    if of is not None:
        yield finished(carried)


def _phrases(stripes: DataFrame) -> DataFrame:
    """``(words, key, times)`` of every frequent extension; the first of the words is the language."""
    zipped = F.explode(F.arrays_zip("next", "times", "keys")).alias("e")
    return stripes.select("words", zipped).where("e.next != 0").select(
        F.concat("words", F.array("e.next")).alias("words"), F.col("e.keys").alias("key"), F.col("e.times").alias("times"),
    )


def _spelled(batches: Iterator[pa.RecordBatch], wanted) -> Iterator[pa.RecordBatch]:
    """``(key, word)`` of the wanted words, each once per pass."""
    for words in _passes(batches):
        at = np.flatnonzero(wanted.value.has(words.hashes))
        keys, example = np.unique(words.hashes[at], return_index=True)
        spans = [x[at[example]].tolist() for x in (words.starts, words.ends)]
        text = LOWER[words.data].tobytes()
        yield pa.RecordBatch.from_arrays([_signed(keys), pa.array([text[a:b].decode("utf-8", "replace") for a, b in zip(*spans)], pa.string())], ["key", "word"])


def collocations(
    docs: DataFrame, least: int = 30, most: int = 2000, subsumed_percent: int = 80, text_column: str = "text", language_column: str = "lang",
) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language, of those that occur at least ``least`` times.

    Words stand between spaces and tabs, A to Z in lower case; a phrase doesn't cross ``. , ; : ! ?`` or a line's end. A phrase
    that occurs ``a`` times is cut in two where the parts, which occur ``l`` and ``r`` times, say least for it:
    ``score`` is ``2000000 * a / (l + r)``, rounded down. A phrase is left out if a longer one holds it in at least
    ``subsumed_percent`` of its places. Columns: ``lang, rank, phrase, a, l, r, n, score``, with ``n`` for the words of the
    language. Ranks go by score, ``a`` and phrase.

    Null is a language of its own, ``und``; a null or empty text has no words, and a repeated row counts each time. An empty
    table gives an empty result. Words are told apart by 64-bit keys; of a billion different ones, about one in 40 corpora
    would have two alike.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(language_column).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_column).cast("string").alias("text"))
    total = F.aggregate("times", F.lit(0).cast("long"), lambda s, t: s + t)
    known, all_words, by_length = Known(), 0, []
    for length in range(LONGEST):
        counted = rows.mapInArrow(partial(_counted, length=length, known=spark.sparkContext.broadcast(known)), "block long, words array<bigint>, sizes array<int>, next array<bigint>, times array<bigint>")
        stripes = saved(
            counted.repartition("block").sortWithinPartitions("block")
            .mapInArrow(partial(_merged_stripes, length=length, least=least), "words array<bigint>, next array<bigint>, times array<bigint>, keys array<bigint>")
        )
        by_length.append(stripes)
        if not length:
            all_words = stripes.agg(F.sum(total)).first()[0] or 0
        if length < LONGEST - 1:
            known = Known(_phrases(stripes).select("key", "times"), all_words)

    # phrases begin with their language, so they have one element more than words
    occurring = reduce(DataFrame.unionByName, (s.groupBy("words").agg(F.sum(total).alias("f")) for s in by_length))
    candidates = saved(reduce(DataFrame.unionByName, (_phrases(s).select("words", F.col("times").alias("a")) for s in by_length[1:])))
    occurring, size, language = saved(occurring), F.size("words") - 1, F.slice("words", 1, 1)
    # a much longer phrase that holds one this often has a part one word longer that does so as well
    shorter = F.array(F.slice("words", F.lit(1), size), F.concat(language, F.slice("words", F.lit(3), size - 1)))
    longest = candidates.where(size > 2).select(F.explode(shorter).alias("words"), F.col("a").alias("held")).groupBy("words").agg(F.max("held").alias("held"))
    kept = candidates.join(longest, "words", "left").where(F.col("held").isNull() | (F.col("held") * 100 < F.col("a") * subsumed_percent))
    cuts = kept.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k") + 1), "rest": F.concat(language, F.slice("words", F.col("k") + 2, size - F.col("k")))})
    first, rest = (occurring.select(F.col("words").alias(part), F.col("f").alias(n)) for part, n in (("first", "l"), ("rest", "r")))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000BD div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    scored = cuts.join(first, "first").join(rest, "rest").groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # spelling decides between equals only, so words are spelled out for those that can still be among the best
    scored = scored.select(F.col("words")[0].alias("of"), F.slice("words", F.lit(2), size).alias("words"), "a", "cut.score", "cut.l", "cut.r")
    by_score = Window.partitionBy("of").orderBy(F.desc("score"), F.desc("a"))
    best = saved(scored.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= most))
    wanted = spark.sparkContext.broadcast(Bitmap(best.select(F.explode("words").alias("key"))))
    words = rows.mapInArrow(partial(_spelled, wanted=wanted), "key long, word string").groupBy("key").agg(F.min("word").alias("word"))
    columns = ["of", "words", "a", "l", "r", "score"]
    spelled = best.select(*columns, F.posexplode("words").alias("at", "key")).join(words, "key").groupBy(*columns).agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("said"))
    ranked = spelled.withColumn("phrase", F.array_join("said.word", " ")).withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    names = rows.select("lang").distinct().select("lang", F.udf(lambda k: language_key(k), "long")("lang").alias("of"))
    totals = by_length[0].groupBy(F.col("words")[0].alias("of")).agg(F.sum(total).alias("n"))
    return ranked.where(F.col("rank") <= most).join(names.join(totals, "of"), "of").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
