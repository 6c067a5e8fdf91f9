"""Connected components of a link table, in rounds of joins and aggregates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.session import materialize

_EDGES = "src long, dst long"
FOREST_EDGES = 200_000


def spanning_forest(pairs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """(node, smallest node of its tree) for nodes that the pairs link to a smaller one."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [(x, root(x)) for x in list(parent)]


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each run of links by its spanning forest: same components, fewer links."""
    held: list[tuple[int, int]] = []

    def forest() -> pa.RecordBatch:
        trees = spanning_forest(iter(held))
        return pa.record_batch([pa.array([a for a, _ in trees], pa.int64()),
                                pa.array([b for _, b in trees], pa.int64())], names=["src", "dst"])

    for batch in batches:
        held.extend(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        if len(held) >= FOREST_EDGES:
            yield forest()
            held = []
    yield forest()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node that some link joins to another node.

    ``links`` has two long columns; either order, repeats and loops are fine, and links with
    a null end are ignored. ``component`` is the smallest node reachable. Each round moves
    every node to the smallest neighbour of its neighbours (large star) and then of its
    smaller neighbours (small star), so a long chain takes few rounds and no neighbour list
    is ever gathered in one task. Rounds end when every node hangs on its component's
    smallest node.
    """
    a, b = links.columns
    edges = links.select(F.col(a).alias("src"), F.col(b).alias("dst")).where("src != dst")
    edges = materialize(spark, edges.mapInArrow(_reduce, _EDGES), "links")
    while _unfinished(edges):
        both = edges.union(edges.select("dst", "src"))
        least = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("low", "src"))
        large = both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        large = large.where("src != dst").distinct()
        least = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        edges = materialize(spark, small.where("src != dst").union(
            least.select("src", F.col("low").alias("dst"))).distinct(), "links")
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        edges.select("dst", "dst")).distinct()


def _unfinished(edges: DataFrame) -> bool:
    """Whether some node has two parents, or is both a parent and a child."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("dst", F.lit(0), F.lit(1)).distinct())
    totals = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not totals.where("up > 1 or (up = 1 and down = 1)").isEmpty()
