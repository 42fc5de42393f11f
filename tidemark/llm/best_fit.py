"""Documents packed whole into as few token sequences as possible.

Each partition packs its own documents by best fit, longest first, and holds its number of sequences against lower bounds
from dual feasible functions. Where they meet, no packing of these documents is better. A partition that falls short gives
documents away, as does every partition with its emptiest sequence; those meet in new partitions and are packed again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buffers import mix64
from tidemark.llm.packing import tokenized
from tidemark.llm.workspace import saved

#: Tokens that are packed together; a partition with more packs them in several lots.
LOT_TOKENS = 1 << 22
#: Times that documents are exchanged at most; the last time, all are kept where they are.
MOST_ROUNDS = 6
#: Pieces in a batch that goes back to Spark.
BATCH_PIECES = 1000
#: For each sequence more than the bound, a lot gives away the documents of so many of its emptiest ones, but of no more
#: than this share of all.
GIVEN_FOR_EACH, MOST_GIVEN = 8, 0.25
COLUMNS = ["id", "piece", "start", "length", "ids", "sequence_id", "offset", "deal"]


def least_sequences(lengths: np.ndarray, window: int) -> int:
    """The highest of several lower bounds on the sequences that hold pieces of these lengths (1 to ``window``).

    A dual feasible function changes lengths so that what fits together still does; the sum of the changed lengths then
    bounds the number of sequences. One kind takes long pieces for whole sequences and leaves out as short ones, the other
    rounds lengths to a few steps.
    """
    if not len(lengths):
        return 0
    held = np.bincount(lengths, minlength=window + 1)
    sizes = np.arange(window + 1)
    number, total = np.append(np.cumsum(held[::-1])[::-1], 0), np.append(np.cumsum((held * sizes)[::-1])[::-1], 0)
    short = np.arange(window // 2 + 1)  # pieces longer than window - short count as whole, those shorter than short as nothing
    whole = number[window - short + 1]
    bounds = [int((whole - (-(total[short] - total[window - short + 1]) // window)).max())]
    for steps in range(1, 101):
        scaled = (steps + 1) * sizes
        # in units of 1 / (window * steps) of a sequence
        changed = np.where(scaled % window == 0, sizes * steps, scaled // window * window)
        bounds.append(-(-int((held * changed).sum()) // (window * steps)))
    return max(bounds)


def best_fit(lengths: np.ndarray, window: int) -> np.ndarray:
    """The sequence of each piece: from the longest on, each goes where it leaves the least room."""
    sequence_of, with_room, count = np.zeros(len(lengths), np.int64), [[] for _ in range(window + 1)], 0
    rooms = 0  # bit r is set while a sequence has room for r more tokens
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence, count = window, count, count + 1
        sequence_of[k] = sequence
        if room > length:
            with_room[room - length].append(sequence)
            rooms |= 1 << (room - length)
    return sequence_of


def pack_lot(pieces: pa.Table, window: int, number: int, last: bool) -> pa.Table:
    """The pieces with their sequence and place in it; those that are given away have neither.

    ``number`` tells lots apart, in their sequence ids and in where their pieces are dealt to. The ``last`` lots give nothing.
    """
    lengths = pieces["length"].to_numpy()
    sequence = best_fit(lengths, window)
    filled = np.bincount(sequence, lengths).astype(np.int64)
    given = np.zeros(len(filled), bool)
    if not last:
        above = len(filled) - least_sequences(lengths, window)
        emptiest = np.argsort(filled, kind="stable")[: 1 + min(GIVEN_FOR_EACH * above, int(MOST_GIVEN * len(filled)))]
        given[emptiest[filled[emptiest] < window]] = True
    order = np.argsort(sequence, kind="stable")
    upto = np.cumsum(lengths[order])
    first = np.flatnonzero(np.diff(sequence[order], prepend=-1))
    offset = upto - lengths[order] - np.repeat((upto - lengths[order])[first], np.diff(first, append=len(order)))
    away = given[sequence[order]]
    deal = mix64(np.arange(len(order), dtype=np.uint64) + (np.uint64(number) << np.uint64(32))) >> np.uint64(1)
    placed = [pa.array((number << 32) + sequence[order], mask=away), pa.array(offset, mask=away), pa.array(deal.astype(np.int64))]
    return pa.Table.from_arrays([*pieces.take(order).columns, *placed], COLUMNS)


def _pieces(batch: pa.RecordBatch, window: int) -> pa.Table:
    """Documents longer than a window in pieces, of which only the first can be shorter."""
    tokens, ids = batch["tokens"].to_numpy(), batch["ids"]
    numbers = -(-tokens // window)
    document = np.repeat(np.arange(len(tokens)), numbers)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(numbers) - numbers, numbers)
    end = tokens[document] - (numbers[document] - 1 - piece) * window
    start = np.maximum(end - window, 0)
    if len(document) > len(tokens):
        texts = ids.to_pylist()
        width = np.array([*map(len, texts)]) // tokens
        ids = pa.array([texts[d][a * w : b * w] for d, a, b, w in zip(document.tolist(), start.tolist(), end.tolist(), width[document].tolist())], pa.binary())
    return pa.table([batch["id"].take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start), pa.array(end - start), ids], COLUMNS[:5])


def _packed_at_first(batches: Iterator[pa.RecordBatch], tokenizer_file: str, window: int, end_id: int) -> Iterator[pa.RecordBatch]:
    held, tokens, lots, part = [], 0, 0, 0
    for batch in tokenized(batches, tokenizer_file, end_id):
        if batch.num_rows:
            part = batch["part"][0].as_py()
            held.append(_pieces(batch, window))
            tokens += int(held[-1]["length"].to_numpy().sum())
        if tokens >= LOT_TOKENS:
            yield from pack_lot(pa.concat_tables(held), window, (part << 10) + lots % 1024, False).to_batches(BATCH_PIECES)
            held, tokens, lots = [], 0, lots + 1
    if held:
        yield from pack_lot(pa.concat_tables(held), window, (part << 10) + lots % 1024, False).to_batches(BATCH_PIECES)


def _again(window: int, turn: int, last: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    def pack(key: tuple, pieces: pa.Table) -> pa.Table:
        return pack_lot(pieces.drop(["lot"]), window, (turn << 27) + key[0].as_py(), last)

    return pack


def _wide(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Ids in 32 bits, whatever width they were kept in."""
    for batch in batches:
        ids = [np.frombuffer(b, np.uint16 if len(b) == 2 * n else np.uint32).astype("<u4").tobytes() for b, n in zip(batch["ids"].to_pylist(), batch["length"].to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(ids, pa.binary()), *batch.columns[5:7]], names)


def packed_whole(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents in few sequences of at most ``window`` tokens, each in one piece if it fits.

    A document's ids are those of the tokenizer without added special tokens, then ``end_id``; a null or empty text has that
    id alone. A longer document is cut into pieces of ``window`` tokens, of which the first may be shorter. Columns: the id,
    ``piece`` (from 0), ``start`` (the document's ids before the piece), ``length``, ``ids`` (little-endian 32-bit), ``sequence_id``
    and ``offset`` in the sequence. A repeated row is packed each time. An empty table gives an empty result. The executors
    read ``tokenizer_file``.
    """
    rows = docs.select(
        F.spark_partition_id().alias("part"), F.col(id_column).alias("id"),
        F.lit(None).cast("string").alias("source"), F.col(text_column).cast("string").alias("text"),
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary, sequence_id long, offset long, deal long"
    at_first = partial(_packed_at_first, tokenizer_file=tokenizer_file, window=window, end_id=end_id)
    packed = saved(rows.mapInArrow(at_first, schema))
    placed = packed.where("sequence_id is not null")
    for turn in range(1, MOST_ROUNDS + 1):
        given = packed.where("sequence_id is null")
        lots = -(-(given.agg(F.sum("length")).first()[0] or 0) // LOT_TOKENS)
        if not lots:
            break
        last = lots == 1 or turn == MOST_ROUNDS
        dealt = given.select(F.pmod("deal", F.lit(lots)).alias("lot"), *COLUMNS[:5])
        packed = saved(dealt.groupBy("lot").applyInArrow(_again(window, turn, last), schema))
        placed = placed.unionByName(packed.where("sequence_id is not null"))
        if last:
            break
    names = [id_column, *COLUMNS[1:7]]
    return placed.drop("deal").mapInArrow(partial(_wide, names=names), schema.rpartition(",")[0].replace("id ", f"`{id_column}` ", 1))
