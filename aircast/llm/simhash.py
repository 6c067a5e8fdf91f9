"""Near-duplicate documents by SimHash, searched with the generalised pigeonhole principle.

Fingerprints within ``max_bits`` bits must agree almost fully on at least one part of their
bits. Correlated bits go to one part, and each part gets its own threshold: a dynamic
programme spends the allowance where it is estimated to bring the fewest candidates. Rows
then meet by equal part values in ordinary equi-joins and are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb, exp, log1p

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.components import connected_components
from aircast.session import materialize

BITS = 64
#: Fingerprints that share a part value are compared pair by pair up to this many. Beyond it,
#: each is spread over its neighbouring bit patterns instead, whose number is fixed.
CROWD = 4096
_BLOCK = 200_000


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text, as a signed integer.

    A-Z count as lower case, words are cut at ASCII white space, and each run of ``shingle``
    words counts as often as it occurs (a shorter text counts as one run). A bit is 1 if
    more than half of the runs' hashes have it. No words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs = iter([tuple(words)])
        total = 1
    else:
        runs = zip(*(words[k:] for k in range(shingle)))
        total = len(words) - shingle + 1
    ones = np.zeros(BITS, dtype=np.int64)
    hashed, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, _BLOCK):
        size = min(_BLOCK, total - start)
        values = np.fromiter((hashed(join(next(runs)), 42) for _ in range(size)), dtype="<u8", count=size)
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py() or b"", shingle) for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["id", "bits"])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, bits) of every row of ``docs``; a null text counts as empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(partial(_fingerprints, shingle=shingle), "id long, bits long")


def _bit_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    both = np.zeros((BITS, BITS), dtype=np.int64)
    for batch in batches:
        values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8"))
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        both += (bits.T @ bits).astype(np.int64)
    yield pa.record_batch([pa.array(np.arange(BITS * BITS), pa.int32()), pa.array(both.ravel(), pa.int64())],
                          names=["cell", "ones"])


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of fingerprints, share of ones per bit and correlation of bits, over all rows."""
    cells = prints.select("bits").mapInArrow(_bit_sums, "cell int, ones long").groupBy("cell").agg(F.sum("ones").alias("ones"))
    both = np.zeros(BITS * BITS)
    for cell, ones in cells.collect():
        both[cell] = ones
    count = prints.count()
    share = both.reshape(BITS, BITS) / max(count, 1)
    ones = np.diag(share).copy()
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    return count, ones, np.clip((share - np.outer(ones, ones)) / np.outer(spread, spread), -1, 1)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of nearly equal size, keeping correlated bits together."""
    strength, free, groups = np.abs(correlation), set(range(BITS)), []
    for k in range(parts, 0, -1):
        size = -(-len(free) // k)
        group = [max(sorted(free), key=lambda b: strength[b, sorted(free)].sum())]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: strength[b, group].sum()))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def estimated_cost(count: int, ones: np.ndarray, correlation: np.ndarray, bits: list[int], threshold: int) -> float:
    """Rows probed and candidates met when a part may differ in up to ``threshold`` bits.

    Two fingerprints differ in bit b with chance 2p(1-p). Correlated bits tell less apart, so
    the part counts as fewer, independent bits.
    """
    if threshold < 0:
        return 0.0
    differ = np.clip(2 * ones[bits] * (1 - ones[bits]), 1e-6, 0.5)
    width = len(bits) ** 2 / (correlation[np.ix_(bits, bits)] ** 2).sum()
    rate = float(differ.mean())
    alike = sum(exp(width * log1p(-rate)) * comb(len(bits), k) * (rate / (1 - rate)) ** k for k in range(threshold + 1))
    probes = sum(comb(len(bits), k) for k in range(threshold + 1))
    return 50.0 * count * probes + count * count / 2 * min(alike, 1.0)


def plan_search(count: int, ones: np.ndarray, correlation: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the bits and the threshold of each, with the least estimated cost.

    If every part differed by more than its threshold, all parts together would differ by at
    least the sum of (threshold + 1). Keeping that sum at ``max_bits`` + 1 loses no pair. A
    part may get -1, which means that it is not searched.
    """
    best_cost, best = float("inf"), []
    for parts in range(1, max_bits + 2):
        groups = group_bits(correlation, parts)
        found = {0: (0.0, [])}
        for group in groups:
            cost = [estimated_cost(count, ones, correlation, group, t) for t in range(-1, max_bits + 1)]
            found = {total: min(((found[total - spent][0] + cost[spent], [*found[total - spent][1], spent - 1])
                                 for spent in range(total + 1) if total - spent in found), key=lambda x: x[0])
                     for total in range(max_bits + 2)}
        cost, thresholds = found[max_bits + 1]
        if cost < best_cost:
            best_cost, best = cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return best


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _masks(bits: list[int], most: int) -> list[int]:
    """Bit patterns with up to ``most`` of the given bits set."""
    return [_signed(sum(1 << b for b in some)) for k in range(most + 1) for some in combinations(bits, k)]


def near_links(spark: SparkSession, prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints with ``max_bits`` or fewer different bits.

    ``prints`` has one row per fingerprint: ``bits`` and ``id``. The links join the same
    components as all such pairs would.
    """
    plan = plan_search(*bit_statistics(prints), max_bits)
    probes = [F.struct(F.lit(part).alias("part"), F.col("bits").bitwiseAND(F.lit(_signed(sum(1 << b for b in group))))
                       .bitwiseXOR(F.lit(change)).alias("value"), F.lit(change == 0).alias("own"))
              for part, (group, threshold) in enumerate(plan) for change in _masks(group, threshold)]
    keyed = prints.select("bits", "id", F.explode(F.array(*probes)).alias("key")).select("bits", "id", "key.*")
    crowds = materialize(spark, keyed.groupBy("part", "value").count().where(F.col("count") > CROWD), "crowds")
    crowded = not crowds.isEmpty()
    sparse = keyed.join(crowds, ["part", "value"], "left_anti") if crowded else keyed
    left = sparse.where("own").select("part", "value", F.col("bits").alias("bits_a"), F.col("id").alias("a"))
    right = sparse.select("part", "value", F.col("bits").alias("bits_b"), F.col("id").alias("b"))
    near = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= max_bits
    links = left.join(right, (left["part"] == right["part"]) & (left["value"] == right["value"]) &
                      (F.col("bits_a") < F.col("bits_b")) & near).select("a", "b")
    if crowded:
        members = keyed.join(crowds, ["part", "value"], "left_semi").select("bits", "id").distinct()
        links = links.union(_crowd_links(members, max_bits))
    return links


def _crowd_links(members: DataFrame, max_bits: int) -> DataFrame:
    """Links through shared neighbouring bit patterns, for crowds too large to pair up.

    Two fingerprints within 2r bits both lie within r bits of some pattern between them, and
    any two within r bits of one pattern are within 2r bits of each other. So each pattern
    links all its members to one of them. For an odd allowance one end may lie one bit
    further out; such members are linked only to one that is nearer.
    """
    inner = max_bits // 2
    patterns = F.array(*(F.struct(F.lit(_signed(mask)).alias("change"), F.lit(mask.bit_count() <= inner).alias("inner"))
                         for mask in (m & (2**64 - 1) for m in _masks(list(range(BITS)), max_bits - inner))))
    around = members.select("id", "bits", F.explode(patterns).alias("near")).select(
        "id", F.col("bits").bitwiseXOR(F.col("near.change")).alias("pattern"), F.col("near.inner").alias("inner"))
    centres = around.where("inner").groupBy("pattern").agg(F.min("id").alias("centre"))
    return around.join(centres, "pattern").where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, bits, component) of every row of ``docs``.

    ``component`` is the smallest id reachable through fingerprints that differ in at most
    ``max_bits`` bits. Null texts count as empty; empty texts share the fingerprint 0. Rows
    that repeat an id give a row each. A row without an id can't be named: it belongs to its
    group, but links nothing by itself, and its component is null if no row of it has an id.
    An empty table gives no rows.
    """
    prints = materialize(spark, fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = materialize(spark, prints.groupBy("bits").agg(F.min("id").alias("id")), "distinct-fingerprints")
    named = distinct.where("id is not null")
    parts = connected_components(spark, near_links(spark, named, max_bits))
    groups = distinct.join(parts, distinct["id"] == parts["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component"))
    return prints.join(groups, "bits").select("id", "bits", "component")
