"""Exact order statistics per group without gathering a group in one task.

``percentile`` and ``median`` keep every distinct value of a group in one
aggregation buffer, and a value-ordered window sends a whole group to one
task.  For per-meter statistics over a fleet where one meter may hold a third
of the rows, both are unbounded.  Here a group's values are first counted per
distinct value (a partial aggregate), then placed on the group's sorted axis:

* each distinct value falls in an order-preserving bucket, a fine logarithmic
  bin about 0.02% wide (``order_bucket``);
* bucket totals give running offsets (a table of groups x buckets);
* inside a bucket, a running sum over its distinct values gives each value's
  first position.

``value_ranks`` places every distinct value (the load-duration curve needs
them all).  ``exact_percentiles`` and ``values_at_positions`` need only a few
positions: they count per bucket once, locate each wanted position in its
bucket and rank only the distinct values of those buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BINS_PER_OCTAVE = 4096
_OFFSET = 1100 * _BINS_PER_OCTAVE  # keeps positive buckets above zero for all doubles


def order_bucket(v: Column) -> Column:
    """A bucket id that never decreases as ``v`` increases.

    For |v| > 0 it is the piecewise-linear interpolation of log2|v| scaled by
    4096; it is continuous across powers of two, so rounding in the exponent
    cannot break the order.
    """
    a = F.abs(v)
    e = F.floor(F.log2(a))
    g = F.floor(F.lit(_BINS_PER_OCTAVE) * (e + a / F.pow(F.lit(2.0), e) - 1))
    pos = F.lit(_OFFSET) + g
    return (F.when(v > 0, pos).when(v < 0, -pos).otherwise(F.lit(0))).cast("bigint")


def value_ranks(df: DataFrame, keys: Sequence[str], value: str, descending: bool = False) -> DataFrame:
    """Distinct values per group with their count and first position in sorted order.

    Returns ``keys..., value, _c (count), _start (0-based first position), _n
    (group size), _b (bucket)``.  NULL values are ignored.
    """
    keys = list(keys)
    vc = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    b = order_bucket(F.col(value))
    vc = vc.withColumn("_b", -b if descending else b)
    totals = vc.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    totals = totals.select(*keys, "_b", "_bc",
                           F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_boff"),
                           F.sum("_bc").over(whole).alias("_n"))
    vorder = F.col(value).desc() if descending else F.col(value).asc()
    inner = Window.partitionBy(*keys, "_b").orderBy(vorder).rowsBetween(Window.unboundedPreceding, -1)
    ranked = vc.join(totals.select(*keys, "_b", "_boff", "_n"), [*keys, "_b"])
    return ranked.select(*keys, value, "_c", "_b", "_n",
                         (F.col("_boff") + F.coalesce(F.sum("_c").over(inner), F.lit(0))).alias("_start"))


def bucket_offsets(df: DataFrame, keys: Sequence[str], value: str, descending: bool = False) -> DataFrame:
    """Per group and bucket: the bucket's first position and size (small table)."""
    keys = list(keys)
    b = order_bucket(F.col(value))
    t = (df.filter(F.col(value).isNotNull())
         .groupBy(*keys, (-b if descending else b).alias("_b")).agg(F.count(F.lit(1)).alias("_bc")))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return t.select(*keys, "_b", "_bc", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_boff"),
                    F.sum("_bc").over(Window.partitionBy(*keys)).alias("_n"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact percentiles per group with linear interpolation between closest ranks.

    The value for probability p sits at position p * (n - 1) of the ascending
    order (0-based), as in the usual 'linear' method.  Returns ``keys..., n``
    and one column per entry of ``probs``; groups without non-null values are
    absent.

    Only the buckets holding a wanted position are opened: one counting pass
    gives per-bucket sizes and offsets (groups x buckets), each wanted position
    is located in its bucket, and only that bucket's distinct values (a band of
    about 0.02% of the value) are counted and ranked.
    """
    keys = list(keys)
    offsets = bucket_offsets(df, keys, value)
    sizes = offsets.groupBy(*keys).agg(F.max("_n").alias("n"))
    wanted = []
    for name, p in probs.items():
        r = F.lit(float(p)) * (F.col("n") - 1)
        for side, pos in (("lo", F.floor(r)), ("hi", F.ceil(r))):
            wanted.append(F.struct(F.lit(name).alias("_name"), F.lit(side).alias("_side"), r.alias("_r"), pos.cast("bigint").alias("_q")))
    targets = sizes.select(*keys, "n", F.inline(F.array(*wanted)))  # one pass, however many percentiles
    found = values_at_positions(df, keys, value, targets, offsets).withColumnRenamed("_val", "_v")
    pair = found.groupBy(*keys, "n", "_name").agg(
        F.max("_r").alias("_r"), F.min("_q").alias("_lo_pos"),
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_lo_val"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_hi_val"))
    frac = F.col("_r") - F.col("_lo_pos")
    interp = F.when(frac == 0, F.col("_lo_val")).otherwise(F.col("_lo_val") + frac * (F.col("_hi_val") - F.col("_lo_val")))
    return pair.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("_name") == name, interp)).alias(name) for name in probs])


def values_at_positions(df: DataFrame, keys: Sequence[str], value: str, targets: DataFrame,
                        offsets: DataFrame | None = None) -> DataFrame:
    """The value at 0-based ascending position ``_q`` for each target row (``keys..., _q, ...``).

    Adds ``_val``.  Each position is located in its bucket through the bucket
    offsets; only the distinct values of those buckets are counted and ranked.
    """
    keys = list(keys)
    offsets = offsets if offsets is not None else bucket_offsets(df, keys, value)
    x = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_val"),
                                                   order_bucket(F.col(value)).alias("_b"))
    located = targets.join(offsets.select(*keys, "_b", "_bc", "_boff"), keys).filter(
        (F.col("_q") >= F.col("_boff")) & (F.col("_q") < F.col("_boff") + F.col("_bc")))
    wanted = located.select(*keys, "_b").distinct()
    band = x.join(wanted, [*keys, "_b"], "left_semi").groupBy(*keys, "_b", "_val").agg(F.count(F.lit(1)).alias("_c"))
    inner = Window.partitionBy(*keys, "_b").orderBy("_val").rowsBetween(Window.unboundedPreceding, -1)
    band = band.withColumn("_in", F.coalesce(F.sum("_c").over(inner), F.lit(0)))
    found = located.join(band, [*keys, "_b"]).filter(
        (F.col("_q") >= F.col("_boff") + F.col("_in")) & (F.col("_q") < F.col("_boff") + F.col("_in") + F.col("_c")))
    return found.drop("_b", "_bc", "_boff", "_in", "_c")
