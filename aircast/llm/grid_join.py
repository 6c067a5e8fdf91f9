"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of c lie sqrt(2 - 2c) apart; call that epsilon. Vectors are put in
order of their cells in a grid of that width on the leading principal axes, and the
order is cut into blocks. Blocks meet only where their cells touch and their extents come
within epsilon; two blocks are then halved again and again, and halves that are provably
too far apart are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.components import connected_components, spanning_forest
from aircast.session import materialize

BLOCK_ROWS, LEAF_ROWS = 4096, 512
#: Principal axes of the order and of the extents. Blocks meet by their cells on the first two.
AXES, JOINED_AXES = 8, 2
_BLOCKS = "block long, low array<double>, high array<double>, ids binary, weights binary, vectors binary"


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _padded(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def _moments(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Sums of products of the components; the last row and column hold the plain sums."""
    total = np.zeros((width + 1, width + 1))
    for batch in batches:
        rows = np.column_stack([_unit(_padded(batch.column(0), width)), np.ones(batch.num_rows)])
        total += rows.T @ rows
    yield pa.record_batch([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "sum"])


def leading_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The principal axes with the most variance over all vectors, as columns."""
    cells = vectors.select("vector").mapInArrow(partial(_moments, width=width), "cell int, sum double").groupBy("cell").agg(F.sum("sum"))
    total = np.zeros((width + 1) ** 2)
    for cell, value in cells.collect():
        total[cell] = value
    total = total.reshape(width + 1, width + 1)
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    return np.linalg.eigh(total[:-1, :-1] / max(total[-1, -1], 1) - np.outer(mean, mean))[1][:, ::-1][:, :AXES]


def _cells(batches: Iterator[pa.RecordBatch], axes: np.ndarray, reach: float) -> Iterator[pa.RecordBatch]:
    """Add the grid cell of each vector."""
    for batch in batches:
        at = np.floor(_unit(_padded(batch.column(2), len(axes))) @ axes / reach).astype(np.int32)
        cells = pa.FixedSizeListArray.from_arrays(pa.array(at.ravel()), at.shape[1]).cast(pa.list_(pa.int32()))
        yield pa.record_batch([*batch.columns, cells], names=["id", "weight", "vector", "cell"])


def _blocks(batches: Iterator[pa.RecordBatch], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut the ordered vectors of a task into blocks with their extents on the axes."""
    held: list[pa.RecordBatch] = []

    def block(rows: pa.Table) -> pa.RecordBatch:
        ids = rows["id"].to_numpy()
        vectors = _unit(_padded(rows["vector"].combine_chunks(), len(axes)))
        at = vectors @ axes
        return pa.record_batch([pa.array([int(ids.min())], pa.int64()), pa.array([at.min(axis=0)], pa.list_(pa.float64())),
                                pa.array([at.max(axis=0)], pa.list_(pa.float64())), pa.array([ids.astype("<i8").tobytes()]),
                                pa.array([rows["weight"].to_numpy().astype("<i8").tobytes()]), pa.array([vectors.tobytes()])],
                               names=["block", "low", "high", "ids", "weights", "vectors"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            rows = pa.Table.from_batches(held)
            for start in range(0, rows.num_rows - BLOCK_ROWS + 1, BLOCK_ROWS):
                yield block(rows.slice(start, BLOCK_ROWS))
            rest = rows.num_rows % BLOCK_ROWS
            held = rows.slice(rows.num_rows - rest).combine_chunks().to_batches() if rest else []
    if sum(b.num_rows for b in held):
        yield block(pa.Table.from_batches(held))


def _gap(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> float:
    """Least distance between two boxes."""
    return float(np.sqrt((np.maximum(0, np.maximum(low_a - high_b, low_b - high_a)) ** 2).sum()))


class _Pair:
    """The join of two blocks (or of one with itself) by halving."""

    def __init__(self, a: dict, b: dict, same: bool, axes: np.ndarray, cosine: float, reach: float):
        self.same, self.cosine, self.reach = same, cosine, reach
        self.ids = [np.frombuffer(x["ids"], "<i8") for x in (a, b)]
        self.weights = [np.frombuffer(x["weights"], "<i8").astype(float) for x in (a, b)]
        self.vectors = [np.frombuffer(x["vectors"]).reshape(len(i), -1) for x, i in zip((a, b), self.ids)]
        self.at = [v @ axes for v in self.vectors]
        self.links = [np.zeros(len(i)) for i in self.ids]
        self.edges: list[tuple[int, int]] = []

    def join(self, a: slice, b: slice) -> None:
        if self.same and b.stop <= a.start:
            return
        one, two = self.at[0][a], self.at[1][b]
        if _gap(one.min(axis=0), one.max(axis=0), two.min(axis=0), two.max(axis=0)) > self.reach:
            return
        if max(len(one), len(two)) > LEAF_ROWS:
            larger = a if len(one) >= len(two) else b
            middle = larger.start + max(len(one), len(two)) // 2
            for half in (slice(larger.start, middle), slice(middle, larger.stop)):
                self.join(*((half, b) if larger is a else (a, half)))
            return
        near = self.vectors[0][a] @ self.vectors[1][b].T >= self.cosine
        if self.same:
            near &= np.arange(a.start, a.stop)[:, None] < np.arange(b.start, b.stop)
        if near.any():
            self.links[0][a] += near @ self.weights[1][b]
            self.links[1][b] += self.weights[0][a] @ near
            self._connect(near, self.ids[0][a], self.ids[1][b])

    def _connect(self, near: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> None:
        """Keep one edge for each vector that has a link: to the smallest id it is joined with."""
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        near, most = near[np.ix_(rows, columns)], np.iinfo(np.int64).max
        low_a, low_b = ids_a[rows], ids_b[columns]
        while True:
            new_b = np.minimum(low_b, np.where(near, low_a[:, None], most).min(axis=0))
            new_a = np.minimum(low_a, np.where(near, new_b, most).min(axis=1))
            if (new_a == low_a).all() and (new_b == low_b).all():
                break
            low_a, low_b = new_a, new_b
        self.edges += [*zip(ids_a[rows].tolist(), low_a.tolist()), *zip(ids_b[columns].tolist(), low_b.tolist())]


def _joined(batches: Iterator[pa.RecordBatch], axes: np.ndarray, cosine: float, reach: float) -> Iterator[pa.RecordBatch]:
    """Link counts (id, null, links) and the edges (id, root, 0) that keep vectors connected."""
    for batch in batches:
        for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
            pair = _Pair(row["a"], row["b"], row["a"]["block"] == row["b"]["block"], axes, cosine, reach)
            pair.join(slice(0, len(pair.ids[0])), slice(0, len(pair.ids[1])))
            edges = spanning_forest(iter(pair.edges))
            found = [np.flatnonzero(n) for n in pair.links]
            ids = np.concatenate([i[f] for i, f in zip(pair.ids, found)])
            counts = np.concatenate([n[f] for n, f in zip(pair.links, found)]).astype(np.int64)
            yield pa.record_batch([pa.array([*ids.tolist(), *(a for a, _ in edges)], pa.int64()),
                                   pa.array([*[None] * len(ids), *(b for _, b in edges)], pa.int64()),
                                   pa.array([*counts.tolist(), *[0] * len(edges)], pa.int64())], names=["id", "root", "links"])


def near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.95,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component) of every row of ``vectors``.

    Vectors link if their cosine, in double precision, is at least ``cosine``; ``component`` is
    the smallest id reachable. Vectors that are null, empty, all zero, or hold a null or
    non-finite component link with nothing. Shorter vectors count as filled up with zeros.
    Equal vectors are compared once and counted as often as they occur. Rows without an id
    are left out of the links and have a null component. An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.col("id").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = materialize(spark, rows.where("vector is not null").groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")).select("id", "weight", "vector"), "vectors")
    width = distinct.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    axes, reach = leading_axes(distinct, width), float(np.sqrt(2 - 2 * cosine)) + 1e-9
    cells = distinct.mapInArrow(partial(_cells, axes=axes, reach=reach), "id long, weight long, vector array<double>, cell array<int>")
    order = [F.col("cell")[k] for k in range(min(AXES, width))]
    ordered = materialize(spark, cells, "cells").repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = materialize(spark, ordered.select("id", "weight", "vector").mapInArrow(partial(_blocks, axes=axes), _BLOCKS), "blocks")
    found = materialize(spark, _block_pairs(blocks, min(JOINED_AXES, width), reach).mapInArrow(
        partial(_joined, axes=axes, cosine=cosine, reach=reach), "id long, root long, links long"), "vector-links")
    links = found.where("root is null").groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(spark, found.where("root is not null").select("id", "root"))
    classes = distinct.join(links, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return rows.join(classes, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def _block_pairs(blocks: DataFrame, joined_axes: int, reach: float) -> DataFrame:
    """Pairs of blocks whose cells touch and whose extents come within reach, with their vectors."""
    extents = blocks.select("block", "low", "high")

    def covered(axis: int, margin: int) -> F.Column:
        cell = lambda side: F.floor(F.col(side)[axis] / reach).cast("int")
        return F.sequence(cell("low") - margin, cell("high") + margin)

    left, right = extents.select("block", "low", "high"), extents.select("block", "low", "high")
    for axis in range(joined_axes):
        left = left.withColumn(f"cell{axis}", F.explode(covered(axis, 0)))
        right = right.withColumn(f"cell{axis}", F.explode(covered(axis, 1)))
    right = right.select(F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"),
                         *(f"cell{axis}" for axis in range(joined_axes)))
    gaps = F.zip_with(F.zip_with("low", "other_high", lambda a, b: a - b), F.zip_with("other_low", "high", lambda a, b: a - b),
                      lambda a, b: F.greatest(a, b, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = left.join(right, [f"cell{axis}" for axis in range(joined_axes)]).where(F.col("block") <= F.col("other")).where(
        apart <= reach * reach).select("block", "other").distinct()
    whole = blocks.select("block", F.struct("block", "ids", "weights", "vectors").alias("content"))
    return pairs.join(whole.withColumnRenamed("content", "a"), "block").join(
        whole.select(F.col("block").alias("other"), F.col("content").alias("b")), "other").select("a", "b")
