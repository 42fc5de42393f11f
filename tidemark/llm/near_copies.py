"""Near copies of documents, found by chosen paths through their word shingles and confirmed on the full sets.

In each of several independent trees a document goes down the branch of its least shingle under that branching's hash, so
similar documents tend to stay together. Nodes that are still crowded branch again. Documents that end in one node are
compared by sketches; the most promising pairs that would connect them all are confirmed on their whole sets of shingles.
Where such a pair turns out not to be alike, the sets of both groups come to their nodes, and a task compares everything
that could still join the groups. It passes on the links that do, at most one for each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buffers import distinct, mix64, run_hashes, runs, text_passes
from tidemark.llm.components import components
from tidemark.llm.groups import in_blocks, whole_groups
from tidemark.llm.workspace import saved

#: Share of pairs exactly as similar as asked for that may never meet in a node, and that each sketch may hide.
MOST_UNMET, MOST_HIDDEN = 0.0005, 0.00025
#: Branchings that every document takes, and at most.
FIRST_DEPTH, LAST_DEPTH = 3, 5
#: Documents that a node may hold before it branches again, and that one block of a node holds; shingles in a block with sets.
CROWDED, BLOCK, BLOCK_SHINGLES = 64, 1000, 1 << 20
#: Values in a sketch, of a byte each, and in the finer ones of documents that are compared once more.
SKETCH, FINE_SKETCH = 64, 512

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def trees_for(similarity: float) -> int:
    """Trees in which pairs of this similarity meet as they should, even if their nodes branch up to the last time."""
    together = similarity**LAST_DEPTH
    return 1 if together == 1 else math.ceil(math.log(MOST_UNMET) / math.log1p(-together))


def least_likeness(similarity: float, values: int) -> float:
    """The share of equal sketch values that pairs of this similarity reach as they should."""
    hidden = 0.0
    for equal in range(values + 1):
        hidden += math.comb(values, equal) * similarity**equal * (1 - similarity) ** (values - equal)
        if hidden > MOST_HIDDEN:
            break
    return equal / values


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of several texts as sorted 64-bit hashes, and where each text's begin."""
    starts, ends = runs(IN_WORD[data], offsets)
    hashes = run_hashes(LOWER[data], starts, ends)
    first = np.searchsorted(starts, offsets)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = mix64(rolled * np.uint64(3) + hashes[k : k + len(rolled)])
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(distinct(rolled[a : b - words + 1]))
        else:  # too short: the whole sequence is one shingle, and no words are none
            whole = np.zeros(min(1, b - a), np.uint64)
            for h in hashes[a:b]:
                whole = mix64(whole * np.uint64(5) + h)
            sets.append(whole)
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def least_values(shingles: np.ndarray, begins: np.ndarray, count: int, seed: int) -> np.ndarray:
    """For each set its least value under each of ``count`` hashes; 0 for an empty set."""
    draw = np.random.default_rng(seed)
    factors, shifts = draw.integers(0, 1 << 31, count, np.uint32) * np.uint32(2) + np.uint32(1), draw.integers(0, 1 << 32, count, np.uint32)
    out = np.zeros((len(begins) - 1, count), np.uint32)
    full = np.flatnonzero(np.diff(begins))
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    if len(full):
        for k in range(count):
            out[full, k] = np.minimum.reduceat((values ^ shifts[k]) * factors[k], begins[full])
    return out


def _sketched(batches: Iterator[pa.RecordBatch], words: int, trees: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_passes(batch.column(1)):
            shingles, begins = shingle_sets(data, offsets, words)
            least = least_values(shingles, begins, trees * LAST_DEPTH + SKETCH, seed)
            mixed = mix64(least.astype(np.uint64))
            paths, n = np.ascontiguousarray(least[:, : trees * LAST_DEPTH]), end - row
            sketch = (mixed[:, trees * LAST_DEPTH :] & np.uint64(255)).astype(np.uint8)
            # two sums over the scrambled shingles name a set
            sums = [np.add.reduceat(np.append(mix64(shingles ^ np.uint64(s)), np.uint64(0)), begins[:-1]) if n else np.zeros(0, np.uint64) for s in (0, 0x5555)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, n), pa.array(np.diff(begins)), *(pa.array(s.view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * paths.shape[1], pa.array(paths.ravel().view(np.int32))),
                    pa.array([s.tobytes() for s in sketch], pa.binary()),
                ],
                ["id", "n", "one", "two", "path", "sketch"],
            )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_passes(batch.column(1)):
            shingles, begins = shingle_sets(data, offsets, words)
            lists = pa.ListArray.from_arrays(begins.astype(np.int32), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), lists], ["id", "shingles"])


def likeness(sketches: np.ndarray, sizes: np.ndarray, row: int, similarity: float) -> np.ndarray:
    """The share of sketch values that each row has in common with one; 0 where the sizes of the sets rule a link out."""
    alike = (sketches == sketches[row]).mean(axis=1)
    alike[np.minimum(sizes, sizes[row]) < np.maximum(sizes, sizes[row]) * (similarity - 1e-9)] = 0
    return alike


def promising(sketches: np.ndarray, sizes: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """A forest of pairs of greatest total likeness, which connects all rows that any chain of promising pairs connects."""
    least = least_likeness(similarity, sketches.shape[1])
    left, nearest, best = np.arange(1, len(sketches)), np.zeros(len(sketches) - 1, np.int64), likeness(sketches, sizes, 0, similarity)[1:]
    while len(left):
        k = int(best.argmax())
        row = int(left[k])
        if best[k] >= least:
            yield int(nearest[k]), row
        alike = likeness(sketches, sizes, row, similarity)
        left, nearest, best = np.delete(left, k), np.delete(nearest, k), np.delete(best, k)
        nearest, best = np.where(alike[left] > best, row, nearest), np.maximum(best, alike[left])


def _paired(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    seen: set[tuple[int, int]] = set()  # most nodes of different trees hold the same documents
    for table, at in whole_groups(batches, ["node", "_one", "_two"]):
        ids, sizes = table["id"].to_numpy(), table["n"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
        pairs = set()
        for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
            order = start + np.argsort(ids[start:end])
            found = promising(sketches[order], sizes[order], similarity)
            pairs.update((int(ids[order[min(i, j)]]), int(ids[order[max(i, j)]])) for i, j in found)
        pairs -= seen
        seen = seen | pairs if len(seen) < 1_000_000 else pairs
        yield _links(pairs)


def _links(pairs) -> pa.RecordBatch:
    one, two = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(two, pa.int64())], ["one", "two"])


def joining(shingles: np.ndarray, begins: np.ndarray, parts: np.ndarray, percent: int, seed: int) -> Iterator[tuple[int, int]]:
    """Links between rows of different parts, each of which joins two parts that were apart until then.

    All pairs of rows in different parts are looked at: by their sizes, by long sketches, and by their sets if neither rules
    the pair out. Only pairs that a link found before has connected are left out.
    """
    similarity, sizes = percent / 100, np.diff(begins)
    sketches = (mix64(least_values(shingles, begins, FINE_SKETCH, seed).astype(np.uint64)) & np.uint64(255)).astype(np.uint8)
    names, part, held = np.unique(parts, return_inverse=True, return_counts=True)
    least = least_likeness(similarity, FINE_SKETCH)
    place = np.where(part == held.argmax(), -1, np.arange(len(parts)))  # each pair has a row outside the largest part
    for row in np.flatnonzero(place >= 0).tolist():
        others = np.flatnonzero((part != part[row]) & (place < row))
        fits = np.minimum(sizes[others], sizes[row]) >= np.maximum(sizes[others], sizes[row]) * (similarity - 1e-9)
        others = others[fits]
        alike = (sketches[others] == sketches[row]).mean(axis=1)
        others = others[np.argsort(-alike, kind="stable")][: int((alike >= least).sum())]
        own = shingles[begins[row] : begins[row + 1]]
        for other in others.tolist():
            if part[other] == part[row]:
                continue
            both = np.sort(np.concatenate((own, shingles[begins[other] : begins[other + 1]])))
            shared = int((both[1:] == both[:-1]).sum())
            if shared * 100 >= (len(both) - shared) * percent:
                part[part == part[row]] = part[other]
                yield min(row, other), max(row, other)


def _joined(batches: Iterator[pa.RecordBatch], percent: int, seed: int) -> Iterator[pa.RecordBatch]:
    for table, at in whole_groups(batches, ["node", "_one", "_two"]):
        ids, parts, pairs = table["id"].to_numpy(), table["part"].to_numpy(), set()
        for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
            if (parts[start:end] == parts[start]).all():
                continue
            sets = table["shingles"].slice(start, end - start).combine_chunks()
            begins = np.concatenate(([0], np.cumsum(sets.value_lengths().to_numpy())))
            found = joining(sets.flatten().to_numpy().view(np.uint64), begins, parts[start:end], percent, seed)
            pairs.update(tuple(sorted((int(ids[start + i]), int(ids[start + j])))) for i, j in found)
        yield _links(pairs)


def _nodes(classes: DataFrame, trees: int) -> DataFrame:
    """``(node, id)`` for the nodes in which documents meet: small ones, and the crowded ones of the last branching."""
    tree = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.slice("path", t * LAST_DEPTH + 1, LAST_DEPTH))).alias("tree", "path")
    rows = classes.where("n > 0").select("id", tree)
    node = F.xxhash64("tree", F.slice("path", 1, FIRST_DEPTH))
    rows, met = rows.select("id", node.alias("node"), F.slice("path", FIRST_DEPTH + 1, LAST_DEPTH).alias("path")), []
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("held")).where("held > 1")
        placed = saved(rows.join(sizes, "node"))
        if depth == LAST_DEPTH:
            met.append(placed.select("node", "id"))
            break
        met.append(placed.where(F.col("held") <= CROWDED).select("node", "id"))
        crowded = placed.where(F.col("held") > CROWDED)
        if crowded.isEmpty():
            break
        rows = crowded.select("id", F.xxhash64("node", F.element_at("path", depth - FIRST_DEPTH + 1)).alias("node"), "path")
    nodes = met[0]
    for more in met[1:]:
        nodes = nodes.unionByName(more)
    return nodes


def _candidates(nodes: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs that meet in a node and are worth a look at their full sets."""
    keys = ["node", "_one", "_two"]
    met = in_blocks(nodes, "node", F.col("id"), BLOCK).join(sketches.select("id", "n", "sketch"), "id")
    return (
        met.select(*keys, "id", "n", "sketch").repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(partial(_paired, similarity=similarity), "one long, two long").distinct()
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets of shingles are as similar as asked for."""
    wanted = pairs.select(F.explode(F.array("one", "two")).alias("id")).distinct()
    sets = saved(texts.join(wanted, "id", "left_semi").mapInArrow(partial(_sets, words=words), "id long, shingles array<bigint>"))
    shared = F.size(F.array_intersect("a", "b"))
    return saved(
        pairs.join(sets.select(F.col("id").alias("one"), F.col("shingles").alias("a")), "one")
        .join(sets.select(F.col("id").alias("two"), F.col("shingles").alias("b")), "two")
        .where(shared * 100 >= (F.size("a") + F.size("b") - shared) * percent).select("one", "two")
    )


def _still_apart(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``(id, part)`` of all documents in parts that one of the pairs would have joined to another.

    No other part can have an untried pair: the pairs tried in a node connect all that its promising pairs connect, so a
    way from one part to another leads over a tried pair that was not confirmed.
    """
    ends = pairs.join(parts.select(F.col("id").alias("one"), F.col("part").alias("a")), "one").join(parts.select(F.col("id").alias("two"), F.col("part").alias("b")), "two")
    return parts.join(ends.where("a != b").select(F.explode(F.array("a", "b")).alias("part")).distinct(), "part", "left_semi").select("id", "part")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", seed: int = 5) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (the least id reachable over links) and ``kept``.

    Documents are linked when the shingles they share are at least ``percent`` of those that either has. A shingle is
    ``words`` consecutive words between ASCII white space, A to Z in lower case; a shorter text is one shingle. Every link
    used is confirmed on the full sets. Of the pairs exactly at ``percent``, at most 1 in 1,000 is missed, and fewer of closer
    ones; this takes 13 trees at 85, 20 at 80 and 240 at 50, and time and space grow with them. A text that is null or has no words is linked with nothing, nor is a row with a
    null id; such rows are kept. Ids are whole numbers and distinct. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    similarity = percent / 100
    trees = trees_for(similarity)
    sketched = saved(texts.mapInArrow(partial(_sketched, words=words, trees=trees, seed=seed), "id long, n long, one long, two long, path array<int>, sketch binary"))
    # equal sets are compared as one
    classes = saved(
        sketched.where("n > 0 and id is not null").groupBy("n", "one", "two")
        .agg(F.min("id").alias("id"), F.min_by("path", "id").alias("path"), F.min_by("sketch", "id").alias("sketch"))
    )
    nodes = _nodes(classes, trees)
    pairs = saved(_candidates(nodes, classes, similarity))
    links = _confirmed(pairs, texts, words, percent)
    reached = components(links, "one", "two")
    parts = pairs.select(F.explode(F.array("one", "two")).alias("id")).distinct().join(reached, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("part"))
    apart = saved(_still_apart(pairs, saved(parts)))
    if not apart.isEmpty():
        sets = saved(texts.join(apart, "id", "left_semi").mapInArrow(partial(_sets, words=words), "id long, shingles array<bigint>"))
        placed = nodes.join(apart, "id").join(sets.select("id", F.size("shingles").alias("n")), "id")
        keys = ["node", "_one", "_two"]
        more = saved(
            in_blocks(placed, "node", F.col("id"), BLOCK_SHINGLES, F.col("n")).join(sets, "id")
            .select(*keys, "id", "part", "shingles").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(partial(_joined, percent=percent, seed=seed + 1), "one long, two long")
        )
        if not more.isEmpty():
            reached = components(links.unionByName(more), "one", "two")
    known = saved(
        classes.select("n", "one", "two", "id").join(reached, F.col("id") == F.col("node"), "left")
        .select("n", "one", "two", F.coalesce("component", "id").alias("component_id"))
    )
    return sketched.select("id", "n", "one", "two").join(known, ["n", "one", "two"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the document of least id of each group of near copies, all columns as they were."""
    gone = near_copies(docs, words, percent, id_column, text_column).where(~F.col("kept")).select(id_column)
    return docs.join(gone, id_column, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
