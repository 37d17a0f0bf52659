"""Statistical spike flags on clean readings and their summaries.

All flags of a reading are computed in one pass: one blocked ordered window
per meter (the last 30 readings reach furthest back) and one exact per-meter
percentile of the step changes, joined back as a small per-meter table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import is_weekend
from gridlens.operators import ordered, ranks

P = "active_power_W"
TS = "timestamp_utc"


def _frame_stats(w: Window, rows: int, value: str):
    f = w.rowsBetween(-(rows - 1), 0)
    return F.avg(value).over(f), F.stddev_samp(value).over(f)


def spike_flags(clean: DataFrame, rows: int = 30, k: float = 3.0, short_rows: int = 5,
                percentile: float = 0.99, step_changes: bool = True) -> DataFrame:
    """Per clean reading: rolling statistics, spike flags and step-change flags.

    * ``is_spike``: power above mean + k * sample deviation of the current and
      previous ``rows - 1`` readings (NULLs ignored; false when any term is NULL).
    * ``anomaly_mild`` / ``anomaly_extreme``: the same at 2 and 3 deviations over
      ``short_rows`` readings.  With the current reading in a frame of at most
      five, a z-score cannot exceed (n - 1) / sqrt(n) < 2, so both stay false.
    * ``is_rapid_increase`` / ``is_rapid_change``: the signed / absolute change
      from the previous reading above the meter's exact 99th percentile
      (computed only with ``step_changes``; otherwise those columns are NULL / false).
    """
    lookback = max(rows, short_rows) - 1
    cols = {
        "rolling_mean": lambda w: _frame_stats(w, rows, P)[0],
        "rolling_std": lambda w: _frame_stats(w, rows, P)[1],
        "_m5": lambda w: _frame_stats(w, short_rows, P)[0],
        "_s5": lambda w: _frame_stats(w, short_rows, P)[1],
        "_prev": lambda w: F.lag(P, 1).over(w),
    }
    x = ordered.apply_row_frames(clean.select("meter_id", TS, P), ["meter_id"], [TS], F.to_date(TS), lookback, cols)
    x = x.withColumn("change", F.col(P) - F.col("_prev")).withColumn("abs_change", F.abs(F.col("change")))
    if step_changes:
        # Both thresholds in one pass: the signed and absolute changes are stacked under a kind key.
        stacked = x.select("meter_id", F.explode(F.array(
            F.struct(F.lit("inc").alias("kind"), F.col("change").alias("v")),
            F.struct(F.lit("chg").alias("kind"), F.col("abs_change").alias("v")))).alias("s"))
        q = ranks.exact_percentiles(stacked.select("meter_id", "s.kind", "s.v"), ["meter_id", "kind"], "v",
                                    {"t": percentile})
        thr = q.groupBy("meter_id").agg(F.max(F.when(F.col("kind") == "inc", F.col("t"))).alias("inc_threshold"),
                                        F.max(F.when(F.col("kind") == "chg", F.col("t"))).alias("chg_threshold"))
        x = ordered.join_per_series(x, thr, ["meter_id"], TS)
    else:
        x = x.withColumn("inc_threshold", F.lit(None).cast("double")) \
            .withColumn("chg_threshold", F.lit(None).cast("double"))
    p = F.col(P)

    def above(mean, std, kk):
        # Without spread every value of the frame is equal; the mean may then lie a rounding error below it.
        return F.coalesce((std > 0) & (p > mean + F.lit(kk) * std), F.lit(False))

    return x.select(
        "meter_id", TS, p.alias("power"), "rolling_mean", "rolling_std",
        above(F.col("rolling_mean"), F.col("rolling_std"), k).alias("is_spike"),
        above(F.col("_m5"), F.col("_s5"), 2.0).alias("anomaly_mild"),
        above(F.col("_m5"), F.col("_s5"), 3.0).alias("anomaly_extreme"),
        "change", F.col("inc_threshold"),
        F.coalesce(F.col("change") > F.col("inc_threshold"), F.lit(False)).alias("is_rapid_increase"),
        "abs_change", F.col("chg_threshold"),
        F.coalesce(F.col("abs_change") > F.col("chg_threshold"), F.lit(False)).alias("is_rapid_change"),
    )


def rolling_spikes(flags: DataFrame) -> DataFrame:
    return flags.select("meter_id", TS, "power", "rolling_mean", "rolling_std", "is_spike")


def tiered_spikes(flags: DataFrame) -> DataFrame:
    return flags.select("meter_id", TS, "power", "anomaly_mild", "anomaly_extreme")


def rapid_increases(flags: DataFrame) -> DataFrame:
    return flags.select("meter_id", TS, "change", F.col("inc_threshold").alias("threshold"), "is_rapid_increase")


def rapid_changes(flags: DataFrame) -> DataFrame:
    return flags.select("meter_id", TS, "abs_change", F.col("chg_threshold").alias("threshold"), "is_rapid_change")


def daily_p95_outliers(clean: DataFrame, p: float = 0.95) -> DataFrame:
    """Readings above their meter-day's exact 95th percentile (linear interpolation).

    ``percentile`` per meter-day is bounded by one day of one meter.
    """
    d = clean.select("meter_id", F.to_date(TS).alias("date"), TS, F.col(P).alias("power"))
    q = d.groupBy("meter_id", "date").agg(F.percentile("power", p).alias("p95"))
    return d.join(q, ["meter_id", "date"]).filter(F.col("power") > F.col("p95")) \
        .select("meter_id", "date", TS, "power", "p95")


def approx_daily_p95(clean: DataFrame, p: float = 0.95, accuracy: int = 10_000) -> DataFrame:
    """Approximate 95th percentile per meter-day with a fixed-size sketch, exact counts."""
    d = clean.filter(F.col(P).isNotNull())
    return d.groupBy("meter_id", F.to_date(TS).alias("date")).agg(
        F.count(P).alias("n_values"), F.percentile_approx(P, p, accuracy).alias("p95_approx"))


def spikes_by_hour(flags: DataFrame) -> DataFrame:
    return flags.groupBy("meter_id", F.hour(TS).alias("hour"), is_weekend(TS).alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_spike").alias("spike_count"),
        F.count_if("anomaly_mild").alias("mild_count"), F.count_if("anomaly_extreme").alias("extreme_count"),
        F.count_if("is_rapid_change").alias("rapid_change_count"))


def spike_totals(flags: DataFrame) -> DataFrame:
    we = is_weekend(TS)
    g = flags.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_spike").alias("spike_count"),
        F.count_if("anomaly_mild").alias("mild_count"), F.count_if("anomaly_extreme").alias("extreme_count"),
        F.count_if("is_rapid_increase").alias("rapid_increase_count"),
        F.count_if("is_rapid_change").alias("rapid_change_count"),
        F.count_if(F.col("is_spike") & ~we).alias("weekday_spikes"),
        F.count_if(F.col("is_spike") & we).alias("weekend_spikes"))
    return g.select("meter_id", "n_rows", "spike_count", (100.0 * F.col("spike_count") / F.col("n_rows")).alias("spike_pct"),
                    "mild_count", "extreme_count", "rapid_increase_count", "rapid_change_count",
                    "weekday_spikes", "weekend_spikes")


def top_anomaly_days(flags: DataFrame, k: int = 5) -> DataFrame:
    """Per meter, the ``k`` dates with most spike flags (ties to the earlier date), zero-flag days included."""
    d = flags.groupBy("meter_id", F.to_date(TS).alias("date")).agg(F.count_if("is_spike").alias("spike_count"))
    w = Window.partitionBy("meter_id").orderBy(F.col("spike_count").desc(), F.col("date").asc())
    return d.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("meter_id", F.col("rank").cast("int").alias("rank"), "date", "spike_count")
