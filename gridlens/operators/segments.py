"""Cadence, gaps, unbroken segments and completeness of meter series.

Consecutive-row logic (steps, gaps, segment starts) uses the blocked ordered
windows of ``gridlens.operators.ordered``; segment ids are skew-safe running
totals.  Per-meter medians go through ``gridlens.operators.ranks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.calendar import weekday
from gridlens.operators import ordered, ranks

TS = "timestamp_utc"
GAP_MINUTES = 90


def _with_previous(series: DataFrame, order: list, ts: str, prev: str) -> DataFrame:
    return ordered.apply_row_frames(series, ["meter_id"], order, F.to_date(ts), 1,
                                    {prev: lambda w: F.lag(ts, 1).over(w)})


def gap_report(series: DataFrame) -> DataFrame:
    """Per meter: rows, gaps over 90 minutes between consecutive rows and the largest gap (hours)."""
    x = _with_previous(series.select("meter_id", "time", "startTime"), ["time", "startTime"], "time", "_prev")
    d = (F.unix_micros("time") - F.unix_micros("_prev")) / 3_600_000_000
    is_gap = d > GAP_MINUTES / 60
    return x.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(is_gap).alias("gap_count"),
                                     F.max(F.when(is_gap, d)).alias("largest_gap_hours"))


def continuous_segments(series: DataFrame, min_rows: int = 72) -> DataFrame:
    """Rows of unbroken segments (split at gaps over 90 minutes) with at least ``min_rows`` rows.

    Segment ids count from 1 per meter in (time, startTime) order and stay
    unchanged when short segments are dropped.
    """
    order = ["time", "startTime", "import"]
    x = _with_previous(series.select("meter_id", "time", "startTime", "import"), order, "time", "_prev")
    starts = F.col("_prev").isNull() | ((F.unix_micros("time") - F.unix_micros("_prev")) > GAP_MINUTES * 60_000_000)
    x = ordered.running_total(x, ["meter_id"], order, F.to_date("time"), starts.cast("int"), "segment_id")
    sizes = x.groupBy("meter_id", "segment_id").agg(F.count(F.lit(1)).alias("segment_rows"))
    out = x.join(sizes.filter(F.col("segment_rows") >= min_rows), ["meter_id", "segment_id"])
    return out.select("meter_id", "time", "startTime", "import", F.col("segment_id").cast("int").alias("segment_id"),
                      "segment_rows")


def largest_segment(segments: DataFrame) -> DataFrame:
    """Rows of each meter's longest segment (ties to the smallest id)."""
    sizes = segments.select("meter_id", "segment_id", "segment_rows").distinct()
    best = sizes.groupBy("meter_id").agg(
        F.min_by("segment_id", F.struct(-F.col("segment_rows"), F.col("segment_id"))).alias("segment_id"))
    return segments.join(best, ["meter_id", "segment_id"], "left_semi").select(segments.columns)


def best_covered_meter(segments: DataFrame) -> DataFrame:
    """Rows of the meter with the most retained rows (ties to the smallest meter id)."""
    per_meter = segments.groupBy("meter_id").agg(F.count(F.lit(1)).alias("_n"))
    top = per_meter.orderBy(F.col("_n").desc(), F.col("meter_id").asc()).limit(1).select("meter_id")
    return segments.join(top, "meter_id", "left_semi")


def cadence_histogram(series: DataFrame, bins: int = 50) -> DataFrame:
    """Per meter, a histogram of minutes between consecutive hourly rows in ``bins`` equal bins."""
    x = _with_previous(series.select("meter_id", "time", "startTime"), ["time", "startTime"], "time", "_prev")
    x = x.filter(F.col("_prev").isNotNull()).select(
        "meter_id", ((F.unix_micros("time") - F.unix_micros("_prev")) / 60_000_000).alias("delta"))
    rng = x.groupBy("meter_id").agg(F.min("delta").alias("_lo"), F.max("delta").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    y = x.join(rng, "meter_id")
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("delta") - F.col("_lo")) / width), F.lit(bins - 1))).cast("int")
    counts = y.groupBy("meter_id", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("meter_id", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["meter_id", "bin"], "left")
    return out.select("meter_id", "bin", (F.col("_lo") + F.col("bin") * width).alias("bin_low"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def infer_cadence(clean: DataFrame, ts: str = TS) -> DataFrame:
    """Per meter: smallest, median and largest step (seconds) and whether it is regular and sub-hourly."""
    x = _with_previous(clean.select("meter_id", ts), [ts], ts, "_prev")
    steps = x.select("meter_id", ((F.unix_micros(ts) - F.unix_micros("_prev")) / 1e6).alias("step"))
    g = steps.groupBy("meter_id").agg(F.min("step").alias("min_step"), F.max("step").alias("max_step"))
    med = ranks.exact_percentiles(steps, ["meter_id"], "step", {"median_step": 0.5}).drop("n")
    out = g.join(med, "meter_id", "left")
    return out.select("meter_id", "min_step", "median_step", "max_step",
                      (F.col("min_step") == F.col("max_step")).alias("is_regular"),
                      (F.col("median_step") < 3600).alias("sub_hourly"))


def complete_days(clean: DataFrame, min_rows: int = 1152, value: str = "active_power_W", ts: str = TS) -> DataFrame:
    """Readings of meter-days with at least ``min_rows`` readings (NULL power included)."""
    d = clean.select("meter_id", ts, F.to_date(ts).alias("date"), value)
    full = d.groupBy("meter_id", "date").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows)
    return d.join(full.select("meter_id", "date"), ["meter_id", "date"], "left_semi") \
        .select("meter_id", ts, "date", value)


def day_completeness(clean: DataFrame, min_rows: int = 1152, ts: str = TS) -> DataFrame:
    d = clean.groupBy("meter_id", F.to_date(ts).alias("date")).agg(F.count(F.lit(1)).alias("_n"))
    g = d.groupBy("meter_id").agg(F.count(F.lit(1)).alias("observed_days"),
                                  F.count_if(F.col("_n") >= min_rows).alias("complete_days"))
    return g.select("meter_id", "observed_days", "complete_days",
                    (F.col("observed_days") - F.col("complete_days")).alias("dropped_days"))


__all__ = ["gap_report", "continuous_segments", "largest_segment", "best_covered_meter", "cadence_histogram",
           "infer_cadence", "complete_days", "day_completeness", "weekday"]
