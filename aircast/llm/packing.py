"""Best-fit packing of token pieces into sequences, by minimum bin slack.

Sequences are filled one pattern at a time: the longest piece left, and beside it the set of
lengths that leaves the least room, found by subset sums in the bits of one integer. The plan
needs only how many pieces have each length, so it is made once for any number of pieces;
which piece takes which place follows from its number among those of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.llm.encoding import default_tokenizer, library_encoder
from aircast.session import materialize

SEQUENCE, END_ID = 2048, 0
_NUMBERS, _NUMBER_SCHEMA = ("pack_task", "pack_number"), "pack_task int, pack_number long"


def _pieces(batches: Iterator[pa.RecordBatch], path: str, most: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    end = end_id.to_bytes(4, "little")
    for batch in batches:
        names, numbers, starts, sizes, checks, parts = [], [], [], [], [], []
        for name, ids in zip(batch.column(0), library_encoder(path).encode_all(t.as_py() or "" for t in batch.column(1))):
            ids += end
            total, at = len(ids) // 4, 0
            stop = total % most or most
            for number in range(-(-total // most)):
                part = ids[at * 4:stop * 4]
                names.append(name)
                numbers.append(number)
                starts.append(at)
                sizes.append(stop - at)
                checks.append(zlib.crc32(part))
                if with_ids:
                    parts.append(part)
                at, stop = stop, stop + most
        columns = [pa.array([n.as_py() for n in names], batch.schema.field(0).type), pa.array(numbers, pa.int32()),
                   pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(checks, pa.int64())]
        fields = ["id", "piece", "start", "length", "ids_crc32"]
        if with_ids:
            columns.append(pa.array(parts, pa.binary()))
            fields.append("ids")
        yield pa.record_batch(columns, names=fields)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task and each piece's number among the task's pieces of its length."""
    task, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        numbers = []
        for length in batch.column(batch.schema.get_field_index("length")).to_pylist():
            numbers.append(seen[length])
            seen[length] += 1
        yield pa.record_batch([*batch.columns, pa.array([task] * len(numbers), pa.int32()), pa.array(numbers, pa.int64())],
                              names=[*batch.schema.names, *_NUMBERS])


def _numbered_pieces(batches: Iterator[pa.RecordBatch], **how) -> Iterator[pa.RecordBatch]:
    return _numbered(_pieces(batches, **how))


def token_pieces(docs: DataFrame, tokenizer: str | None = None, most: int = SEQUENCE, end_id: int = END_ID,
                 with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text", numbered: bool = False) -> DataFrame:
    """(id, piece, start, length, ids_crc32, ids) of every document: its ids with ``end_id`` behind them.

    Documents of more than ``most`` tokens are cut into pieces of that length, of which the
    first may be shorter. Null and empty texts give one piece that holds only the end id.
    ``ids`` are little-endian unsigned 32-bit integers; they are left out on request.
    ``numbered`` adds the numbers that ``pack`` would otherwise give in a second Python process
    beside each one that holds a tokenizer. Pack such pieces all together, none left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    work = partial(_numbered_pieces if numbered else _pieces, path=tokenizer or default_tokenizer(), most=most, end_id=end_id, with_ids=with_ids)
    return rows.mapInArrow(work, schema + ", ids binary" * with_ids + f", {_NUMBER_SCHEMA}" * numbered)


def fullest(counts: Counter, room: int) -> list[int]:
    """Lengths, none used more often than ``counts`` has it, that leave the least of ``room``.

    Bit s of ``sums`` says that some set of the lengths tried so far has the sum s.
    """
    sums, steps = 1, []
    within = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room and counts[n] > 0), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = sums | sums << length & within
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
        if sums >> room:
            break
    total, used = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            used.append(length)
            total -= length
    return used


def plan_sequences(counts: dict[int, int], room: int) -> dict[int, np.ndarray]:
    """Where the pieces of each length go.

    Gives per length rows of (number of the first piece, first sequence, pieces of this length
    in each sequence, offset of the first of them). A pattern is repeated as long as its
    lengths last, so there are far fewer patterns than sequences, however many pieces
    there are.
    """
    left, sequence = Counter({n: c for n, c in counts.items() if c > 0}), 0
    given: Counter = Counter()
    places: dict[int, list] = {n: [] for n in left}
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = Counter([longest, *fullest(left, room - longest)])
        left[longest] += 1
        repeats = min(left[n] // times for n, times in pattern.items())
        offset = 0
        for length, times in pattern.items():
            places[length].append((given[length], sequence, times, offset))
            given[length] += repeats * times
            left[length] -= repeats * times
            offset += length * times
            if not left[length]:
                del left[length]
        sequence += repeats
    return {n: np.array(rows, dtype=np.int64) for n, rows in places.items()}


def _placed(batches: Iterator[pa.RecordBatch], places: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length = batch.column(batch.schema.get_field_index("length")).to_numpy()
        number = batch.column(batch.schema.get_field_index("pack_number")).to_numpy()
        sequence, offset = np.empty(len(length), dtype=np.int64), np.empty(len(length), dtype=np.int64)
        order = np.argsort(length, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
            if len(rows):
                first, start, times, shift = places[int(length[rows[0]])].T
                at = np.searchsorted(first, number[rows], side="right") - 1
                turn = number[rows] - first[at]
                sequence[rows] = start[at] + turn // times[at]
                offset[rows] = shift[at] + turn % times[at] * length[rows]
        names = batch.schema.names[:-1]
        yield pa.record_batch([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])


def pack(spark: SparkSession, pieces: DataFrame, room: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: places in sequences of at most ``room`` tokens.

    ``pieces`` needs a ``length`` of 1 to ``room``; its other columns pass through, but columns
    named like the two results are replaced. Places in a sequence have no gaps. Equal rows
    get places of their own. An empty table gives no rows.
    """
    pieces = pieces.drop("sequence_id", "offset").withColumn("length", F.col("length").cast("long"))
    kept = [f for f in pieces.schema if f.name not in _NUMBERS]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    if len(pieces.columns) < len(kept) + len(_NUMBERS):
        pieces = pieces.drop(*_NUMBERS).mapInArrow(_numbered, f"{schema}, {_NUMBER_SCHEMA}")
    rows = materialize(spark, pieces, "pieces")
    counts = rows.groupBy("length", "pack_task").agg(F.count("*").alias("pack_count"))
    totals = {length: count for length, count in counts.groupBy("length").agg(F.sum("pack_count")).collect()}
    if any(length is None or not 0 < length <= room for length in totals):
        raise ValueError(f"pieces must have 1 to {room} tokens")
    earlier = Window.partitionBy("length").orderBy("pack_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "pack_task", F.coalesce(F.sum("pack_count").over(earlier), F.lit(0)).alias("pack_before"))
    numbered = rows.join(before, ["length", "pack_task"]).withColumn("pack_number", F.col("pack_number") + F.col("pack_before"))
    names = [f"`{f.name}`" for f in kept]
    return numbered.select(*names, "pack_number").mapInArrow(
        partial(_placed, places=plan_sequences(totals, room)), f"{schema}, sequence_id long, offset long")
