"""Documents packed into fixed-length token sequences that follow the sources' shares all along.

Each source has a queue of documents. In every window a source earns credit in proportion to its tokens and spends it on
pieces of its next documents; what it can't spend yet, or has overspent, carries over to the next window. Windows are
packed in lanes, which run in parallel: a lane starts where the one before it left each queue, with the credit left there.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.buffers import text_passes
from tidemark.llm.pre_tokens import PieceTable
from tidemark.llm.workspace import saved

#: Windows in a lane; its last window may stay partly empty.
LANE_WINDOWS = 256
#: A source saves credit until it can take so many tokens at once, so that documents aren't cut too finely.
LEAST_PIECE = 256
#: Rows of per-partition totals up to which they are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST_ROWS = 100_000


#: Pieces that the tokenizer encodes in one call.
PIECES_AT_ONCE = 1 << 14


def _encoded(tokenizer: Tokenizer, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids of each piece, and all ids."""
    numbers, ids = [], []
    for k in range(0, len(pieces), PIECES_AT_ONCE):
        some = pieces[k : k + PIECES_AT_ONCE]
        encoding = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
        numbers.append(np.bincount(encoding.word_ids, minlength=len(some)))
        ids.append(np.array(encoding.ids, np.uint32))
    return np.concatenate(numbers), np.concatenate(ids)


@lru_cache(maxsize=1)
def _piece_table(tokenizer_file: str) -> PieceTable:
    """One table for all tasks that a worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return PieceTable(tokenizer, partial(_encoded, tokenizer))


def tokenized(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Each document's ids with ``end_id`` after them, and the tokens of its source before it in this partition."""
    table = _piece_table(tokenizer_file)
    width = np.uint16 if max(table.vocabulary_size, end_id) < 1 << 16 else np.uint32
    before: dict[str | None, int] = defaultdict(int)
    for batch in batches:
        sources = batch.column(2).to_pylist()
        for row, end, data, offsets in text_passes(batch.column(3)):
            entries, first = table.look_up(data, offsets)
            numbers = table.numbers[entries].astype(np.int64)
            upto = np.cumsum(numbers)
            ids = table.ids[np.arange(int(numbers.sum())) + np.repeat(table.first[entries] - upto + numbers, numbers)].astype(width)
            upto = np.concatenate(([0], upto))[first]
            texts = [ids[a:b].tobytes() + width(end_id).tobytes() for a, b in zip(upto[:-1], upto[1:])]
            lengths = np.diff(upto) + 1
            places = []
            for source, n in zip(sources[row:end], lengths.tolist()):
                places.append(before[source])
                before[source] += n
            kept = [batch.column(k).slice(row, end - row) for k in range(3)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(places, pa.int64()), pa.array(lengths, pa.int64()), pa.array(texts, pa.binary())], ["part", "id", "source", "place", "tokens", "ids"])


def fill(queues: dict, credit: dict[object, float], earned: dict[object, float], tokens: int, window: int) -> Iterator[tuple[int, int, int]]:
    """``(document, start, length)`` in the order in which the sources' turns come.

    ``queues`` maps each source to its ``(document, length)``; ``earned`` is a source's credit for each window.
    """
    queues, at = {s: deque(q) for s, q in queues.items()}, dict.fromkeys(queues, 0)
    turns = -(-tokens // window)
    for turn in range(turns + 1):
        for source in [*queues]:
            queue = queues[source]
            # after the last window's turn, what is left of overlong documents follows
            credit[source] = credit[source] + earned[source] if turn < turns else float("inf")
            while queue:
                document, length = queue[0]
                rest = length - at[source]
                if credit[source] < min(rest, LEAST_PIECE):
                    break
                taken = int(min(rest, credit[source]))
                yield document, at[source], taken
                credit[source] -= taken
                at[source] += taken
                if taken == rest:
                    queue.popleft()
                    at[source] = 0
            if not queue:
                del queues[source]


def pack_lane(key: tuple, rows: pa.Table, window: int, total: int, lanes: int) -> pa.Table:
    """The pieces of one lane with their sequence and place."""
    lane = key[0].as_py()
    rows = rows.sort_by("start")
    ids, lengths = rows["ids"].combine_chunks(), rows["tokens"].to_pylist()
    queues, credit, earned = {}, {}, {}
    for k, (source, start, size) in enumerate(zip(*(rows[c].to_pylist() for c in ("source", "start", "source_tokens")))):
        if source not in queues:
            # the lanes before this one have taken the queue up to ``start``, more or less than its share
            queues[source], credit[source], earned[source] = [], lane * size / lanes - start, window * size / total
        queues[source].append((k, lengths[k]))
    out, filled = [], 0
    for document, start, length in fill(queues, credit, earned, sum(lengths), window):
        while length:
            here = min(length, window - filled % window)
            out.append((document, start, here, (lane << 32) + filled // window, filled % window))
            start, length, filled = start + here, length - here, filled + here
    document, start, length, sequence, offset = np.array(out, np.int64).reshape(-1, 5).T
    texts = [np.frombuffer(b, np.uint16 if len(b) == 2 * n else np.uint32) for b, n in zip(ids.to_pylist(), lengths)]
    pieces = [texts[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(document, start, length)]
    return pa.table({
        "id": rows["id"].take(document), "start": start, "length": length, "ids": pa.array(pieces, pa.binary()),
        "doc_tokens": rows["tokens"].take(document), "sequence_id": sequence, "offset": offset,
    })


def packed(
    docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1,
    id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
) -> DataFrame:
    """Pieces of all documents, laid end to end in sequences of at most ``window`` tokens.

    A document's ids are those of the tokenizer without added special tokens, then ``end_id``; a null or empty text has
    that id alone. Null is a source like any other, and a repeated row is packed each time. Columns: the id, ``start``
    (ids of the document before the piece), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence. Only the last sequence of a lane can be short. The executors read
    ``tokenizer_file``. An empty table gives an empty result.
    """
    rows = docs.select(
        F.spark_partition_id().alias("part"), F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"), F.col(text_column).cast("string").alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    tokens = saved(rows.mapInArrow(
        partial(tokenized, tokenizer_file=tokenizer_file, end_id=end_id),
        f"part int, id {id_type}, source string, place long, tokens long, ids binary",
    ))
    # where each partition's stretch of a source's queue begins
    of_source = Window.partitionBy("of")
    earlier = of_source.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    stretches = saved(
        tokens.groupBy(F.col("part").alias("at"), F.col("source").alias("of"))
        .agg(F.sum("tokens").alias("n"))
        .select("at", "of", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"), F.sum("n").over(of_source).alias("source_tokens"))
    )
    rows_of, total = stretches.agg(F.count("*"), F.sum("n")).first()
    lanes = max(1, round((total or 0) / (window * LANE_WINDOWS)))
    placed = tokens.join(
        F.broadcast(stretches) if rows_of <= MOST_BROADCAST_ROWS else stretches,
        (F.col("part") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")),
    ).withColumn("start", F.col("begin") + F.col("place"))
    lane = F.floor(F.col("start") * F.lit(float(lanes)) / F.col("source_tokens")).cast("long")
    pieces = placed.select(F.least(lane, F.lit(lanes - 1)).alias("lane"), "id", "source", "source_tokens", "start", "tokens", "ids").groupBy("lane").applyInArrow(
        lambda key, table: pack_lane(key, table, window, total, lanes),
        f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
    return pieces.withColumnRenamed("id", id_column)
