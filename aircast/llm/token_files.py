"""Token ids in Arrow files of equal-length sequences, and reading documents back.

A file holds record batches of two fixed-size-list columns: ``ids``, and ``mask``, whose bit is 0
where the last sequence is filled up. Equal lengths put every token at a computable place, so
a reader maps the file into memory and takes any sequence without copying or parsing. Beside
each file lies a small one that says where its documents start.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.llm.encoding import default_tokenizer, library_encoder
from aircast.session import materialize

SEQUENCE, END_ID = 2048, 0
BATCH_SEQUENCES = 256
#: Tokens after which a task starts another file.
FILE_TOKENS = 8_000_000
_FILES = "part int, file int, path string, tokens long, documents long"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder on a shared disk or in an object store."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


class _Writer:
    """One file of sequences and its index, written batch by batch."""

    def __init__(self, store: fs.FileSystem, path: str, sequence: int, width: np.dtype, id_type: pa.DataType):
        self.store, self.path, self.sequence, self.width = store, path, sequence, width
        self.index = {"id": [], "start": [], "tokens": []}
        self.id_type, self.total, self.held = id_type, 0, []
        self.kept = 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(width), sequence)), ("mask", pa.list_(pa.bool_(), sequence))])
        self.sink = store.open_output_stream(path)
        self.writer = ipc.new_file(self.sink, self.schema)

    def add(self, name: object, ids: np.ndarray) -> None:
        for column, value in zip(self.index.values(), (name, self.total, len(ids))):
            column.append(value)
        self.total += len(ids)
        self.held.append(ids.astype(self.width))
        self.kept += len(ids)
        if self.kept >= BATCH_SEQUENCES * self.sequence:
            ids = np.concatenate(self.held)
            whole = len(ids) // self.sequence * self.sequence
            for start in range(0, whole, BATCH_SEQUENCES * self.sequence):
                self._write(ids[start:min(whole, start + BATCH_SEQUENCES * self.sequence)])
            self.held, self.kept = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        filled = np.zeros(-(-len(ids) // self.sequence) * self.sequence, dtype=self.width)
        filled[:len(ids)] = ids
        mask = np.arange(len(filled)) < len(ids)
        self.writer.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.sequence) for x in (filled, mask)], schema=self.schema))

    def close(self) -> tuple[str, int, int]:
        if self.kept:
            self._write(np.concatenate(self.held))
        self.writer.close()
        self.sink.close()
        index = pa.table({"id": pa.array(self.index["id"], self.id_type), "start": self.index["start"], "tokens": self.index["tokens"]})
        with self.store.open_output_stream(self.path + ".index") as sink, ipc.new_file(sink, index.schema) as writer:
            writer.write_table(index)
        return self.path, self.total, len(self.index["id"])


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, sequence: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write the rows of a task to files; their names are new for each attempt."""
    store, root = _store(folder)
    store.create_dir(root)
    context = TaskContext.get()
    part, files, writer = context.partitionId(), [], None
    encoder = library_encoder(tokenizer)
    width = np.dtype("<u2" if encoder.largest_id < 2**16 and end_id < 2**16 else "<u4")
    for batch in batches:
        for name, ids in zip(batch.column(0), encoder.encode_all(t.as_py() or "" for t in batch.column(1))):
            if writer is None:
                path = f"{root}/{part:06d}-{len(files):04d}-{context.taskAttemptId()}.arrow"
                writer = _Writer(store, path, sequence, width, batch.schema.field(0).type)
            writer.add(name.as_py(), np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)))
            if writer.total >= FILE_TOKENS:
                files.append(writer.close())
                writer = None
    if writer is not None:
        files.append(writer.close())
    scheme = folder.split("://")[0] + "://" if "://" in folder and not folder.startswith("file:") else ""
    yield pa.record_batch([pa.array([part] * len(files), pa.int32()), pa.array(range(len(files)), pa.int32()),
                           pa.array([scheme + f[0] for f in files], pa.string()), pa.array([f[1] for f in files], pa.int64()),
                           pa.array([f[2] for f in files], pa.int64())], names=["part", "file", "path", "tokens", "documents"])


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str | None = None, sequence: int = SEQUENCE,
                      end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents to ``folder`` in ascending id order; returns the table of files.

    Each document's ids are followed by ``end_id``. Null and empty texts have only that. Rows
    without an id come first; rows that repeat an id are ordered by text. The returned table
    names the files of finished tasks, so what a lost task left behind is never read.
    An empty table gives no files.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return materialize(spark, ordered.mapInArrow(partial(_write, folder=folder, tokenizer=tokenizer or default_tokenizer(),
                                                         sequence=sequence, end_id=end_id), _FILES), "token-files")


def open_sequences(path: str) -> ipc.RecordBatchFileReader:
    """Random access to a file's batches; on a disk the file is mapped, not read."""
    store, at = _store(path)
    return ipc.open_file(pa.memory_map(at) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(at))


def _read(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            index = open_sequences(path + ".index").read_all()
            found = []
            for ids in _documents(open_sequences(path), index["tokens"].to_pylist()):
                found.append(ids if with_ids else zlib.crc32(ids))
            starts = np.asarray(index["start"].to_numpy()) + first
            values = pa.array(found, pa.binary() if with_ids else pa.int64())
            table = pa.table({"id": index["id"], "start": starts, "n_tokens": index["tokens"], "value": values})
            yield from table.combine_chunks().to_batches(max_chunksize=2000)


def _documents(file: ipc.RecordBatchFileReader, sizes: list[int]) -> Iterator[bytes]:
    """Ids of documents that lie one behind the other, as little-endian unsigned 32-bit integers."""
    parts, at, block = (file.get_batch(k).column(0).flatten().to_numpy() for k in range(file.num_record_batches)), 0, np.empty(0)
    for size in sizes:
        taken = []
        while size:
            if at == len(block):
                block, at = next(parts), 0
            taken.append(block[at:at + size].astype("<u4"))
            at += len(taken[-1])
            size -= len(taken[-1])
        yield b"".join(part.tobytes() for part in taken)


def read_token_files(files: DataFrame, id_type: str = "long", with_ids: bool = True) -> DataFrame:
    """(id, start, n_tokens, value) of every document in ``files``, the table that writing returned.

    ``start`` counts the tokens of all documents before. ``value`` holds the ids, or on request
    only their unsigned crc32.
    """
    tasks = files.groupBy("part").agg(F.sum("tokens").alias("sum"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tasks.select("part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(offsets, "part")
    tasks = max(1, min(files.count(), 10_000))
    return placed.select("path", (F.col("before") + F.col("offset")).alias("first")).repartition(tasks, "path").mapInArrow(
        partial(_read, with_ids=with_ids), f"id {id_type}, start long, n_tokens long, value {'binary' if with_ids else 'long'}")
