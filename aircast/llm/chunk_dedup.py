"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own content says so, equal chunks get one verified identifier, and
texts are compared by their short, ordered lists of identifiers. Chunk contents move once, to
be verified; long documents never travel to be compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.session import materialize

SHORTEST, MEAN, LONGEST = 1024, 4096, 65536
_SPACE = b" \t\n\r\x0b\x0c"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normalised(text: bytes) -> bytes:
    """The text with each run of ASCII white space replaced by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * (text[:1] in _SPACE) + b" ".join(words) + b" " * (text[-1:] in _SPACE)


def chunks(text: bytes) -> list[bytes]:
    """Cut a text after the 8-byte windows whose hash is small.

    Equal passages are cut alike wherever they stand. Chunks have ``SHORTEST`` to ``LONGEST``
    bytes, but for the last. An empty text is one empty chunk.
    """
    if len(text) <= SHORTEST:
        return [text]
    windows = np.ndarray(len(text) - 7, dtype="<u8", buffer=text, strides=(1,)) * _MIX
    marks = np.flatnonzero(windows < np.uint64(2**64 // MEAN)) + 8
    cuts, last = [], 0
    for mark in [*marks.tolist(), len(text)]:
        while mark - last > LONGEST:
            last += LONGEST
            cuts.append(last)
        if mark - last >= SHORTEST and mark < len(text):
            last = mark
            cuts.append(mark)
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)]) if b > a]


def digest(chunk: bytes) -> int:
    """64 bits that name a chunk until its content is verified, as a signed integer."""
    return xxhash.xxh3_64_intdigest(chunk) - 2**63


def _contents(batches: Iterator[pa.RecordBatch], named: Callable[[bytes], int]) -> Iterator[pa.RecordBatch]:
    """Each distinct chunk of a batch with its digest."""
    for batch in batches:
        seen = {c for text in batch.column(0) for c in chunks(normalised(text.as_py() or b""))}
        yield pa.record_batch([pa.array([named(c) for c in seen], pa.int64()), pa.array(list(seen), pa.binary())],
                              names=["digest", "chunk"])


def _recipes(batches: Iterator[pa.RecordBatch], named: Callable[[bytes], int],
             clashes: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per row the ordered chunk identifiers, and the digest of the whole normalised text.

    An identifier is the chunk's digest, followed by which content of that digest it is if any
    digest has several.
    """
    for batch in batches:
        lists, whole = [], []
        for text in batch.column(1):
            clean = normalised(text.as_py() or b"")
            whole.append(sha256(clean).hexdigest())
            parts = chunks(clean)
            lists.append([x for c in parts for x in (named(c), clashes.get(c, 0))] if clashes else [named(c) for c in parts])
        yield pa.record_batch([batch.column(0), pa.array(lists, pa.list_(pa.int64())), pa.array(whole)],
                              names=["id", "recipe", "text_sha256"])


def clashing_chunks(docs: DataFrame, named: Callable[[bytes], int] = digest) -> dict[bytes, int]:
    """Chunks whose digest another content shares, numbered within the digest.

    Every distinct chunk's content is compared. With 64-bit digests the result is empty up to
    billions of chunks and holds n*n / 2**64 of them beyond, so it fits the driver.
    """
    contents = docs.mapInArrow(partial(_contents, named=named), "digest long, chunk binary").distinct()
    twice = materialize(docs.sparkSession, contents.groupBy("digest").count().where("count > 1"), "clashes")
    if twice.isEmpty():
        return {}
    shared = contents.join(twice, "digest", "left_semi").groupBy("digest").agg(F.collect_list("chunk").alias("chunks"))
    return {bytes(c): k for row in shared.collect() for k, c in enumerate(sorted(row["chunks"]))}


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     named: Callable[[bytes], int] = digest) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every row of ``docs``.

    Texts are equal when identical after each run of ASCII white space became one space. Of
    equal texts the smallest id stays. Null texts count as empty and equal each other. Rows
    that repeat an id are decided alike: all stay or all go. Rows without an id count in
    ``group_size`` but never stay; ``keep_id`` is null if no row of the group has an id. An
    empty table gives no rows. ``named`` gives chunks their 64-bit digests.
    """
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    clashes = clashing_chunks(texts, named)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    recipes = materialize(spark, rows.mapInArrow(partial(_recipes, named=named, clashes=clashes),
                                                 f"id {kind}, recipe array<long>, text_sha256 string"), "recipes")
    groups = recipes.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "id", "keep_id", "group_size", F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")
