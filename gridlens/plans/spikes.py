"""Spike and outlier jobs over clean readings, and the per-meter load report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import anomalies, profiles
from gridlens.plans import inputs
from gridlens.plans.minute import CLEAN_READINGS_SQL


def _flags(spark: SparkSession, root: str, step_changes: bool = True) -> DataFrame:
    return anomalies.spike_flags(inputs.clean(spark, root), step_changes=step_changes)


def rolling_spikes(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.rolling_spikes(_flags(spark, root, step_changes=False))


def tiered_spikes(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.tiered_spikes(_flags(spark, root, step_changes=False))


def rapid_increases(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.rapid_increases(_flags(spark, root))


def rapid_changes(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.rapid_changes(_flags(spark, root))


def daily_p95_outliers(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.daily_p95_outliers(inputs.clean(spark, root))


def approx_daily_p95(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.approx_daily_p95(inputs.clean(spark, root))


def spikes_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.spikes_by_hour(_flags(spark, root))


def spike_totals(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.spike_totals(_flags(spark, root))


def top_anomaly_days(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return anomalies.top_anomaly_days(_flags(spark, root, step_changes=False), k)


def minute_load_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per meter: period and coverage, load summary, top peak hours, weekend behaviour, spikes."""
    clean = inputs.clean(spark, root)
    cov = profiles.minute_coverage(clean).select("meter_id", "first_ts", "last_ts", "missing_pct")
    load = profiles.load_summary(clean)
    top = profiles.top_peak_hours(profiles.daily_peaks(clean)).groupBy("meter_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "peak_hour"))), lambda s: s["peak_hour"])
        .alias("top_hours"))
    wk = profiles.weekend_ratio(clean)
    sp = anomalies.spike_totals(anomalies.spike_flags(clean, step_changes=False)).select(
        "meter_id", "spike_count", "spike_pct")
    out = load.join(cov, "meter_id").join(top, "meter_id", "left").join(wk, "meter_id", "left") \
        .join(sp, "meter_id", "left")
    return out.select("meter_id", "first_ts", "last_ts", "missing_pct", "peak_load", "mean_load", "base_load",
                      "peak_to_average", F.coalesce("top_hours", F.array().cast("array<int>")).alias("top_hours"),
                      "weekday_mean", "weekend_mean", "weekend_ratio", "spike_count", "spike_pct")


# Reference SQL (DuckDB) over the clean readings.
ROLLING_SPIKES_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), w AS (
  SELECT meter_id, timestamp_utc, active_power_W AS power,
         avg(active_power_W) OVER f AS rolling_mean, stddev_samp(active_power_W) OVER f AS rolling_std
  FROM clean WINDOW f AS (PARTITION BY meter_id ORDER BY timestamp_utc ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT *, coalesce(power > rolling_mean + 3 * rolling_std, false) AS is_spike FROM w
"""

DAILY_P95_OUTLIERS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), d AS (
  SELECT meter_id, CAST(timestamp_utc AS DATE) AS date, timestamp_utc, active_power_W AS power FROM clean),
q AS (SELECT meter_id, date, quantile_cont(power, 0.95) AS p95 FROM d GROUP BY 1, 2)
SELECT d.meter_id, d.date, d.timestamp_utc, d.power, q.p95 FROM d JOIN q USING (meter_id, date) WHERE d.power > q.p95
"""

_FLAGS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), w AS (
  SELECT meter_id, timestamp_utc, active_power_W AS power,
         avg(active_power_W) OVER f30 AS m30, stddev_samp(active_power_W) OVER f30 AS s30,
         avg(active_power_W) OVER f5 AS m5, stddev_samp(active_power_W) OVER f5 AS s5,
         active_power_W - lag(active_power_W) OVER o AS change
  FROM clean
  WINDOW o AS (PARTITION BY meter_id ORDER BY timestamp_utc),
         f30 AS (PARTITION BY meter_id ORDER BY timestamp_utc ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         f5 AS (PARTITION BY meter_id ORDER BY timestamp_utc ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
t AS (SELECT meter_id, quantile_cont(change, 0.99) AS inc_t, quantile_cont(abs(change), 0.99) AS chg_t FROM w GROUP BY 1)
SELECT w.meter_id, w.timestamp_utc, coalesce(power > m30 + 3 * s30, false) AS is_spike,
       coalesce(power > m5 + 2 * s5, false) AS anomaly_mild, coalesce(power > m5 + 3 * s5, false) AS anomaly_extreme,
       coalesce(change > inc_t, false) AS is_rapid_increase, coalesce(abs(change) > chg_t, false) AS is_rapid_change
FROM w JOIN t USING (meter_id)
"""

SPIKE_TOTALS_SQL = f"""
WITH f AS ({_FLAGS_SQL})
SELECT meter_id, count(*) AS n_rows, count(*) FILTER (WHERE is_spike) AS spike_count,
       100.0 * count(*) FILTER (WHERE is_spike) / count(*) AS spike_pct,
       count(*) FILTER (WHERE anomaly_mild) AS mild_count, count(*) FILTER (WHERE anomaly_extreme) AS extreme_count,
       count(*) FILTER (WHERE is_rapid_increase) AS rapid_increase_count,
       count(*) FILTER (WHERE is_rapid_change) AS rapid_change_count,
       count(*) FILTER (WHERE is_spike AND isodow(timestamp_utc) <= 5) AS weekday_spikes,
       count(*) FILTER (WHERE is_spike AND isodow(timestamp_utc) >= 6) AS weekend_spikes
FROM f GROUP BY meter_id
"""

SPIKES_BY_HOUR_SQL = f"""
WITH f AS ({_FLAGS_SQL})
SELECT meter_id, hour(timestamp_utc) AS hour, isodow(timestamp_utc) >= 6 AS is_weekend, count(*) AS n_rows,
       count(*) FILTER (WHERE is_spike) AS spike_count, count(*) FILTER (WHERE anomaly_mild) AS mild_count,
       count(*) FILTER (WHERE anomaly_extreme) AS extreme_count, count(*) FILTER (WHERE is_rapid_change) AS rapid_change_count
FROM f GROUP BY 1, 2, 3
"""

TOP_ANOMALY_DAYS_SQL = f"""
WITH f AS ({_FLAGS_SQL}), d AS (
  SELECT meter_id, CAST(timestamp_utc AS DATE) AS date, count(*) FILTER (WHERE is_spike) AS spike_count FROM f GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY spike_count DESC, date) AS rank FROM d)
SELECT meter_id, CAST(rank AS INTEGER) AS rank, date, spike_count FROM r WHERE rank <= 5
"""

_FLAG_VALUES_SQL = _FLAGS_SQL.replace(
    "SELECT w.meter_id, w.timestamp_utc, coalesce(",
    "SELECT w.meter_id, w.timestamp_utc, w.power, w.change, abs(w.change) AS abs_change, t.inc_t, t.chg_t, coalesce(")

TIERED_SPIKES_SQL = f"SELECT meter_id, timestamp_utc, power, anomaly_mild, anomaly_extreme FROM ({_FLAG_VALUES_SQL})"

RAPID_INCREASES_SQL = f"""
SELECT meter_id, timestamp_utc, change, inc_t AS threshold, is_rapid_increase FROM ({_FLAG_VALUES_SQL})
"""

RAPID_CHANGES_SQL = f"""
SELECT meter_id, timestamp_utc, abs_change, chg_t AS threshold, is_rapid_change FROM ({_FLAG_VALUES_SQL})
"""
