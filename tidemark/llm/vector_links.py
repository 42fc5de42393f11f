"""Near-equal vectors, linked through cross-polytope hashes and confirmed by their cosine."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.groups import in_blocks, whole_groups
from tidemark.llm.workspace import saved

#: Vectors of a bucket that one block holds.
BLOCK = 1000
STRIP = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    width = 1
    while width < x.shape[1]:
        x = x.reshape(len(x), -1, 2, width)
        x = np.concatenate((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2).reshape(len(x), -1)
        width *= 2
    return x / np.sqrt(x.shape[1])


def bucket_keys(vectors: np.ndarray, tables: int, seed: int) -> np.ndarray:
    """For each vector and table its own bucket and two neighbouring ones.

    A table turns the vectors twice at random. The nearest signed axis after each turn gives the bucket; taking the
    second nearest after either turn gives the neighbours.
    """
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    draw, keys = np.random.default_rng([seed, size]), []
    for table in range(tables):
        axes = []
        for _ in range(2):
            turned = padded
            for signs in draw.choice([-1.0, 1.0], (3, size)):
                turned = hadamard(turned * signs)
            away = np.abs(turned)
            nearest = away.argmax(axis=1)[:, None]
            np.put_along_axis(away, nearest, -1, axis=1)
            both = np.concatenate((nearest, away.argmax(axis=1)[:, None]), axis=1)
            axes.append(2 * both + (np.take_along_axis(turned, both, axis=1) < 0))
        (a, a2), (b, b2) = axes[0].T, axes[1].T
        keys.append(np.stack([a * 2 * size + b, a2 * 2 * size + b, a * 2 * size + b2], axis=1) + table * 4 * size * size)
    return np.stack(keys, axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _keyed(batches: Iterator[pa.RecordBatch], tables: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
            keys = bucket_keys(_matrix(rows.column(2), np.float64), tables, seed).reshape(len(rows), -1)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.ravel() + (int(length) << 40)))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "keys"])


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least bucket in which two vectors meet, be it their own or a neighbouring one."""
    a, b = a.reshape(len(a), a.shape[1] // 3, 3), b.reshape(len(b), b.shape[1] // 3, 3)
    none = np.iinfo(np.int64).max
    met = [np.where(a[:, :, i] == b[:, :, j], a[:, :, i], none).min(axis=1) for i in range(3) for j in range(3)]
    return np.minimum.reduce(met)


def _linked(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For each vector of a bucket: how many vectors it is linked with there first of all buckets, and one end of its links."""
    for table, at in whole_groups(batches, ["bucket", "_one", "_two"]):
        ids, copies, bucket, own = (table[c].to_numpy() for c in ("id", "copies", "bucket", "_own"))
        vectors, keys = table["vector"].combine_chunks(), table["keys"].combine_chunks()
        split = (table["_one"].to_numpy() != table["_two"].to_numpy())
        for start, end in zip(at[:-1], at[1:]):
            if end - start < 2:
                continue
            here = slice(start, end)
            x, k = _matrix(vectors[here], np.float64), _matrix(keys[here], np.int64)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            links, label = np.zeros(end - start, np.int64), np.arange(end - start)
            found = []
            for strip in range(0, end - start, STRIP):
                i, j = np.nonzero(x[strip : strip + STRIP] @ x.T >= least)
                i += strip
                new = (i < j) & (own[here][i] != own[here][j] if split[start] else True)
                i, j = i[new], j[new]
                first = _first_meeting(k[i], k[j]) == bucket[start]
                found.append((i[first], j[first]))
            i, j = map(np.concatenate, zip(*found))
            if not len(i):
                continue
            np.add.at(links, i, copies[here][j])
            np.add.at(links, j, copies[here][i])
            while True:  # the least row reachable
                before = label.copy()
                np.minimum.at(label, i, label[j])
                np.minimum.at(label, j, label[i])
                label = label[label]
                if (label == before).all():
                    break
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[here][some]), pa.array(ids[here][label[some]]), pa.array(links[some])], ["id", "other", "links"])


def linked_vectors(vectors: DataFrame, least: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding", tables: int = 8, seed: int = 11) -> DataFrame:
    """One row per vector: ``n_links`` (other vectors with a cosine of at least ``least``), ``component_id`` (the least id
    reachable over links, its own included) and ``kept`` (whether that is its own).

    Every link found is confirmed in double precision. With 8 tables, about 997 of 1,000 pairs at a cosine of 0.9 meet in
    a bucket, and more of closer ones; beyond some ten million vectors, buckets grow and take longer. Equal vectors are
    compared as one. A vector that is null, empty, zero or holds null or non-finite components has no links, nor has one
    with a null id. Ids are whole numbers and distinct. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    sound = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    classes = rows.where(sound).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "vector")
    kind = classes.schema["vector"].dataType.simpleString()
    keyed = saved(classes.mapInArrow(partial(_keyed, tables=tables, seed=seed), f"id long, copies long, vector {kind}, keys array<bigint>"))
    met = in_blocks(keyed.select("*", F.explode("keys").alias("bucket")), "bucket", F.col("id"), BLOCK)
    found = saved(met.mapInArrow(partial(_linked, least=least), "id long, other long, links long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found, "id", "other")
    known = saved(
        keyed.select("id", "copies", "vector").join(links, "id", "left").join(reached, F.col("id") == F.col("node"), "left")
        .select(F.col("vector").alias("_of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.withColumn("_vector", F.when(sound, F.col("vector"))).join(known, F.col("_vector") == F.col("_of"), "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )
