"""Per-series ordered windows that do not put a whole series into one task.

A plain ``Window.partitionBy(meter).orderBy(ts)`` sends every row of a meter
to one task; a main meter holding a third of the fleet's rows would then be a
single straggler (or an out-of-memory task).  The helpers here keep the exact
semantics of row frames (lag by n rows, the last n rows) while bounding the
work per task:

1. ``with_position`` numbers the rows of each series 0, 1, 2, ... in order.  It
   counts rows per (series, bucket), where the bucket is a coarse, order-
   preserving key such as the UTC date, turns the counts into running offsets
   (a small table: series x buckets) and adds a row number within each
   (series, bucket).  No task ever holds more than one bucket of one series.
2. ``blocked`` cuts each series into blocks of ``block`` consecutive positions
   and copies the last ``lookback`` rows of every block into the next one as
   halo rows.  A window partitioned by (series, block) and ordered by position
   then sees every row a frame of ``lookback`` preceding rows needs; the halo
   rows are dropped afterwards.

For a time-range frame, ``time_blocked`` does the same with fixed time blocks
and a halo of one window length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1_000_000
POS = "_pos"
BLK = "_blk"
HALO = "_halo"


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column,
                  name: str = POS) -> DataFrame:
    """Add a 0-based position per series in ``order``.

    ``bucket`` must not decrease along ``order`` within a series (for a time
    order, the UTC date of the time is a good bucket).  Keys must be non-null.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*_cols(order))
    return (b.join(offsets, [*keys, "_bucket"])
            .withColumn(name, F.col("_off") + F.row_number().over(within) - 1)
            .drop("_off", "_bucket"))


def blocked(df: DataFrame, lookback: int, block: int = DEFAULT_BLOCK, pos: str = POS) -> DataFrame:
    """Assign each row to its block and copy the last ``lookback`` rows of a block into the next.

    Adds ``_blk`` (the block a copy belongs to) and ``_halo`` (true for the
    copies).  Partition windows by (series keys, ``_blk``), order by the
    position, then keep ``~_halo``.
    """
    if lookback > block:
        raise ValueError("lookback must not exceed the block size")
    own = F.floor(F.col(pos) / block)
    in_tail = (F.col(pos) % block) >= (block - lookback) if lookback > 0 else F.lit(False)
    return (df.withColumn(BLK, F.explode(F.when(in_tail, F.array(own, own + 1)).otherwise(F.array(own))))
            .withColumn(HALO, F.col(BLK) != own))


def series_window(keys: Sequence[str], pos: str = POS) -> Window:
    """The window of one block of one series, in position order."""
    return Window.partitionBy(*keys, BLK).orderBy(pos)


def apply_row_frames(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column,
                     lookback: int, columns: dict[str, "callable"], block: int = DEFAULT_BLOCK,
                     keep_position: bool = False) -> DataFrame:
    """Add columns computed over row frames reaching at most ``lookback`` rows back.

    ``columns`` maps a name to a function of the block window that returns a
    column, e.g. ``lambda w: F.lag("x", 24).over(w)`` or
    ``lambda w: F.avg("x").over(w.rowsBetween(-29, 0))``.
    """
    staged = blocked(with_position(df, keys, order, bucket), lookback, block)
    w = series_window(keys)
    out = staged.select("*", *[fn(w).alias(name) for name, fn in columns.items()])
    out = out.filter(~F.col(HALO)).drop(BLK, HALO)
    return out if keep_position else out.drop(POS)


def join_per_series(rows: DataFrame, per_series: DataFrame, keys: Sequence[str], spread: str, parts: int = 32) -> DataFrame:
    """Left-join a table of one row for each series to the rows of the series.

    The rows of a series are dealt over ``parts`` join keys by a hash of ``spread``, so that a series with
    a third of all rows doesn't meet in one task.  A small enough table is broadcast all the same.
    """
    dealt = per_series.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    own = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    return own.join(dealt, [*keys, "_part"], "left").drop("_part")


def time_blocked(df: DataFrame, ts: str, window_micros: int, block_micros: int) -> DataFrame:
    """Fixed time blocks with a halo of one window length, for time-range frames.

    Rows within ``window_micros`` of the end of their block are copied into the
    next block.  Partition by (keys, ``_blk``), order by ``unix_micros(ts)``, use
    ``rangeBetween``, then keep ``~_halo``.
    """
    if window_micros > block_micros:
        raise ValueError("the window must not exceed the block length")
    u = F.unix_micros(F.col(ts))
    own = F.floor(u / block_micros)
    in_tail = (u - own * block_micros) >= (block_micros - window_micros)
    return (df.withColumn(BLK, F.explode(F.when(in_tail, F.array(own, own + 1)).otherwise(F.array(own))))
            .withColumn(HALO, F.col(BLK) != own))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column,
                  weight: Column, name: str) -> DataFrame:
    """Add the running sum of ``weight`` per series in ``order`` (current row included).

    NULL weights count as 0.

    Same scheme as ``with_position``: per-(series, bucket) totals become
    offsets, and the running sum is only taken within one bucket of one series.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket).withColumn("_w", F.coalesce(weight, F.lit(0)))
    totals = b.groupBy(*keys, "_bucket").agg(F.sum("_w").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    return (b.join(offsets, [*keys, "_bucket"])
            .withColumn(name, F.col("_off") + F.sum("_w").over(within))
            .drop("_off", "_bucket", "_w"))
