"""Exact copies of documents, found by comparing recipes of content-defined chunks.

A text is cut where its own bytes say so, so equal passages give equal chunks in every document. Each distinct chunk
gets one identifier, and documents are equal when their ordered lists of identifiers are. Only identifiers and digests
are shuffled, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.buffers import mix64, text_passes
from tidemark.llm.workspace import saved

#: Bytes before a cut that decide on it.
CONTEXT = 8
#: A chunk without a cut of its own ends after so many bytes.
LONGEST_CHUNK = 1 << 14


def normalised(text: bytes) -> bytes:
    """``text`` with every run of ASCII white space replaced by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def chunk_ends(data: np.ndarray, offsets: np.ndarray, mean_bytes: int) -> np.ndarray:
    """Where the chunks of several texts end: at each text's end and after contexts whose hash is small."""
    ends = [offsets[1:]]
    if len(data) >= CONTEXT:
        words = data.astype(np.uint64)
        for width in (1, 2, 4):
            words = words[:-width] | (words[width:] << np.uint64(8 * width))
        cuts = np.flatnonzero(mix64(words) < np.uint64((1 << 64) // mean_bytes)) + CONTEXT
        # a context must lie within one text
        ends.append(cuts[cuts - CONTEXT >= offsets[np.searchsorted(offsets, cuts, "left") - 1]])
    ends = np.unique(np.concatenate(ends))
    lengths = np.diff(ends, prepend=0)
    for k in np.flatnonzero(lengths > LONGEST_CHUNK):
        ends = np.append(ends, np.arange(ends[k] - lengths[k] + LONGEST_CHUNK, ends[k], LONGEST_CHUNK))
    ends = np.unique(ends)
    return ends[ends > 0]


def chunked(batches: Iterator[pa.RecordBatch], mean_bytes: int) -> Iterator[pa.RecordBatch]:
    """The last column of each batch, a text, becomes its digest and the digests of its chunks."""
    for batch in batches:
        for row, end, data, offsets in text_passes(batch.column(batch.num_columns - 1)):
            whole = data.tobytes()
            texts = [normalised(whole[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            joined = b"".join(texts)
            offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
            ends = chunk_ends(np.frombuffer(joined, np.uint8), offsets, mean_bytes)
            starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
            digests = [hashlib.sha256(joined[a:b]).digest() for a, b in zip(starts, ends)]
            lists = pa.ListArray.from_arrays(np.searchsorted(ends, offsets, "right").astype(np.int32), pa.array(digests, pa.binary()))
            shas = pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())
            kept = [batch.column(k).slice(row, end - row) for k in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, shas, lists], [*batch.schema.names[:-1], "text_sha256", "chunks"])


def _identified(recipes: DataFrame) -> DataFrame:
    """Each row's chunks as identifiers: the first 8 bytes of the digest, and a number that tells apart those that share them."""
    chunks = recipes.select("_row", F.posexplode("chunks").alias("place", "digest"))
    short = F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long")
    verified = chunks.select("digest").distinct().select(
        "digest", short.alias("short"), F.row_number().over(Window.partitionBy(short).orderBy("digest")).alias("number")
    )
    lists = (
        chunks.join(verified, "digest")
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("place", "short", "number"))).alias("parts"))
        .select("_row", F.transform("parts", lambda p: F.struct(p["short"], p["number"])).alias("recipe"))
    )
    # an empty text has no chunks
    return recipes.drop("chunks").join(lists, "_row", "left").withColumn(
        "recipe", F.coalesce("recipe", F.array().cast("array<struct<short:bigint,number:int>>"))
    )


def row_digest(id_column: str, text_column: str) -> Column:
    """The same for rows with the same id and text, null told from empty."""
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in (id_column, text_column)]
    return F.sha2(F.concat(parts[0], F.lit("\0"), parts[1]), 256)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", mean_chunk_bytes: int = 2048) -> DataFrame:
    """One row per document with the copy that stays.

    Texts are equal when they are the same after each run of ASCII white space is replaced by one space; null counts as
    empty. Of equal texts the row with the least id stays, a null id after all others; of rows that repeat an id and
    text, one stays. Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_digest`` (see
    ``row_digest``). An empty table gives an empty result.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_column).alias("_id"),
        row_digest(id_column, text_column).alias("row_digest"), F.col(text_column).cast("string").alias("_text"),
    )
    id_type = rows.schema["_id"].dataType.simpleString()
    schema = f"_row long, _id {id_type}, row_digest string, text_sha256 string, chunks array<binary>"
    recipes = saved(rows.mapInArrow(lambda batches: chunked(batches, mean_chunk_bytes), schema))
    found = saved(_identified(recipes))
    order = F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_row").alias("row"))
    groups = saved(
        found.groupBy("recipe").agg(F.min(order).alias("first"), F.count("*").alias("group_size")).where("group_size > 1")
    )
    # saved, so that a recipe which many rows share is dealt to several tasks here
    return found.join(groups, "recipe", "left").select(
        F.col("_id").alias(id_column), F.when(F.col("first").isNull(), F.col("_id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_row") == F.col("first.row"), F.lit(True)).alias("kept"), "text_sha256", "row_digest",
    )


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns as they were."""
    stays = exact_copies(docs, id_column, text_column).where("kept").select(F.col("row_digest").alias("_digest"))
    marked = docs.withColumn("_digest", row_digest(id_column, text_column)).join(stays, "_digest", "left_semi")
    repeats = Window.partitionBy("_digest").orderBy("_digest")
    return marked.withColumn("_nth", F.row_number().over(repeats)).where("_nth = 1").drop("_nth", "_digest")
