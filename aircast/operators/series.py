"""Row-offset windows over time series that stay balanced when one series is huge.

A plain ``Window.partitionBy(series_id)`` sends a whole series to one task;
if one site holds a large share of all rows, that task holds it too. These
operators never do that:

* ``with_positions`` numbers rows per series (0-based) from per-(series,
  day) counts and a prefix sum over the small counts table, so each
  task sorts only one block.
* ``row_window`` cuts each series into chunks of ``chunk_rows`` positions and
  copies the last ``behind`` rows of a chunk into the next one (and the first
  ``ahead`` rows into the previous one). Window expressions evaluated per
  chunk then see exactly the rows a whole-series window would see within
  that reach, and only home rows are kept.
* ``fill_nulls`` and ``prior_max`` carry values across blocks through a
  per-block summary, again without a whole-series partition.

All offsets count rows, not hours: a gap between readings stretches them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
# Time span of one numbering block, in units of the order column: one day of
# epoch seconds. Each (series, block) is one sort task when rows are numbered,
# so the block bounds the largest task; the per-block table stays far smaller
# than the rows for hourly data.
DEFAULT_BLOCK = 24 * 3600
# Positions per window chunk; a series shorter than this is one chunk.
DEFAULT_CHUNK_ROWS = 100_000

WindowExprs = Callable[[Window], dict[str, Column]]


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_positions(df: DataFrame, key, order: str, block: int = DEFAULT_BLOCK, total: str | None = None) -> DataFrame:
    """Add ``_pos``: 0-based position of each row within its series by ``order``.

    ``order`` must be unique within a series. Rows are numbered inside
    (series, block) partitions; block sizes and their prefix sums come from
    the numbered rows. The per-block table has one row per (series, block), so
    it is small; adaptive execution broadcasts it when its measured size
    allows and shuffles it otherwise. With ``total`` the series' row count is
    added under that name.
    """
    keys = _keys(key)
    blk = F.floor(F.col(order) / F.lit(block)).cast("long")
    in_block = Window.partitionBy(*keys, "_blk").orderBy(order)
    numbered = df.withColumn("_blk", blk).withColumn("_r", F.row_number().over(in_block))
    counts = numbered.groupBy(*keys, "_blk").agg(F.max("_r").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_n").over(Window.partitionBy(*keys)).alias(total)] if total else []
    offsets = counts.select(*keys, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"), *extra)
    return (numbered.join(offsets, [*keys, "_blk"])
            .withColumn(POS, (F.col("_off") + F.col("_r") - 1).cast("long"))
            .drop("_blk", "_r", "_off"))


def row_window(df: DataFrame, key, order: str, exprs: WindowExprs, behind: int = 0, ahead: int = 0,
               chunk_rows: int | None = DEFAULT_CHUNK_ROWS, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Evaluate row-frame window expressions per series without whole-series tasks.

    ``exprs(w)`` receives a window ordered by position within the series and
    returns new columns; frames must reach at most ``behind`` rows back and
    ``ahead`` rows forward. The result has one row per input row, with
    ``_pos`` (0-based position in the series) kept for callers that need it.
    With ``chunk_rows=None`` the window is a plain per-series window.
    """
    keys = _keys(key)
    if chunk_rows is None:
        w = Window.partitionBy(*keys).orderBy(order)
        out = df.withColumn(POS, F.row_number().over(w) - 1)
        return out.withColumns(exprs(w))
    if chunk_rows < max(behind, ahead, 1):
        raise ValueError("chunk_rows must cover the window reach")
    pos = with_positions(df, keys, order, block)
    chunk = F.floor(F.col(POS) / F.lit(chunk_rows)).cast("long")
    offset = F.col(POS) - chunk * F.lit(chunk_rows)
    copies = [F.struct(chunk.alias("c"), F.lit(True).alias("home"))]
    if behind > 0:
        copies.append(F.when(offset >= chunk_rows - behind,
                             F.struct((chunk + 1).alias("c"), F.lit(False).alias("home"))))
    if ahead > 0:
        copies.append(F.when((offset < ahead) & (chunk > 0),
                             F.struct((chunk - 1).alias("c"), F.lit(False).alias("home"))))
    spread = (pos.withColumn("_copy", F.explode(F.array_compact(F.array(*copies))))
              .withColumn("_chunk", F.col("_copy.c")).withColumn("_home", F.col("_copy.home")).drop("_copy"))
    w = Window.partitionBy(*keys, "_chunk").orderBy(POS)
    out = spread.withColumns(exprs(w))
    return out.where(F.col("_home")).drop("_chunk", "_home")


def fill_nulls(df: DataFrame, key, order: str, columns: Sequence[str], block: int = DEFAULT_BLOCK) -> DataFrame:
    """Fill each NULL from the next non-NULL value of its column, else the previous.

    Per series ordered by ``order``. Non-NULL values never change and a column
    with no value in a series stays NULL. Values are carried across time
    blocks through a per-block summary of first and last non-NULL values.
    """
    keys = _keys(key)
    o = F.col(order)
    rows = df.withColumn("_blk", F.floor(o / F.lit(block)).cast("long"))
    summary = rows.groupBy(*keys, "_blk").agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(f"_first_{c}") for c in columns],
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(f"_last_{c}") for c in columns],
    )
    later = Window.partitionBy(*keys).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, "_blk",
        *[F.last(f"_first_{c}", ignorenulls=True).over(later).alias(f"_next_{c}") for c in columns],
        *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_prev_{c}") for c in columns],
    )
    down = Window.partitionBy(*keys, "_blk").orderBy(o.desc()).rowsBetween(Window.unboundedPreceding, 0)
    up = Window.partitionBy(*keys, "_blk").orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.select(
        "*",
        *[F.last(c, ignorenulls=True).over(down).alias(f"_in_next_{c}") for c in columns],
    ).select(
        "*",
        *[F.last(c, ignorenulls=True).over(up).alias(f"_in_prev_{c}") for c in columns],
    ).join(carry, [*keys, "_blk"])
    for c in columns:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.col(f"_in_next_{c}"), F.col(f"_next_{c}"),
                                                 F.col(f"_in_prev_{c}"), F.col(f"_prev_{c}")))
    helpers = [f"{p}{c}" for c in columns for p in ("_in_next_", "_next_", "_in_prev_", "_prev_")]
    return filled.drop("_blk", *helpers)


def prior_max(df: DataFrame, key, order: str, value: str, out: str, block: int) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the series by ``order``.

    NULL for a series' first row. ``order`` must be unique within a series.
    """
    keys = _keys(key)
    rows = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)).cast("long"))
    summary = rows.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_blk", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_in", F.max(value).over(inside))
            .join(carry, [*keys, "_blk"])
            .withColumn(out, F.greatest("_in", "_carry"))
            .drop("_blk", "_in", "_carry"))


def carry_last(df: DataFrame, key, order: str, mapping: dict[str, str], block: int = DEFAULT_BLOCK) -> DataFrame:
    """For each ``out: src`` pair add ``out``: the last non-NULL ``src`` strictly before the row.

    Per series ordered by ``order`` (unique within a series). Values cross
    block boundaries through a per-block summary, never a whole-series task.
    """
    keys = _keys(key)
    o = F.col(order)
    rows = df.withColumn("_blk", F.floor(o / F.lit(block)).cast("long"))
    summary = rows.groupBy(*keys, "_blk").agg(
        *[F.max_by(F.col(src), F.when(F.col(src).isNotNull(), o)).alias(f"_bl_{out}") for out, src in mapping.items()])
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_blk", *[F.last(f"_bl_{out}", ignorenulls=True).over(earlier).alias(f"_cr_{out}")
                                            for out in mapping])
    inside = Window.partitionBy(*keys, "_blk").orderBy(o).rowsBetween(Window.unboundedPreceding, -1)
    out_df = rows.select("*", *[F.last(src, ignorenulls=True).over(inside).alias(f"_in_{out}")
                                for out, src in mapping.items()]).join(carry, [*keys, "_blk"])
    for out in mapping:
        out_df = out_df.withColumn(out, F.coalesce(F.col(f"_in_{out}"), F.col(f"_cr_{out}")))
    return out_df.drop("_blk", *[f"_in_{o_}" for o_ in mapping], *[f"_cr_{o_}" for o_ in mapping])
