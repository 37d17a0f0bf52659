"""Jobs of the peak forecasters: decomposition, features and forecasts.

The instants and days that drive "what is upcoming" are explicit ``as_of``
arguments; nothing reads the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import decompose, features, forecast, readings
from gridlens.plans import inputs
from gridlens.plans.minute import (CLEAN_READINGS_SQL, ENRICH_MINUTE_TEMPERATURE_SQL, FULL_SLOT_DAYS_SQL,
                                   HOURLY_TEMPERATURE_DATASET_SQL, MODEL_HOURS_SQL)

AS_OF = "2026-04-06 10:30:00"


def _normalized(spark: SparkSession, root: str, min_rows: int = 1152) -> DataFrame:
    return decompose.normalize_profiles(decompose.hourly_profiles_of_complete_days(inputs.clean(spark, root), min_rows))


def normalize_profiles(spark: SparkSession, root: str, min_rows: int = 1152) -> DataFrame:
    return _normalized(spark, root, min_rows)


def mean_normalized_profile(spark: SparkSession, root: str) -> DataFrame:
    return decompose.mean_normalized_profile(_normalized(spark, root))


def profile_extrema(spark: SparkSession, root: str) -> DataFrame:
    return decompose.profile_extrema(decompose.mean_normalized_profile(_normalized(spark, root)))


def daily_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return decompose.daily_decomposition(_normalized(spark, root))


def daily_temperature_join(spark: SparkSession, root: str) -> DataFrame:
    temps = decompose.daily_temperature(inputs.hourly_temperature(spark, root))
    return decompose.daily_temperature_join(daily_decomposition(spark, root), temps)


def daily_lag_features(spark: SparkSession, root: str) -> DataFrame:
    return decompose.daily_lag_features(daily_temperature_join(spark, root))


def _full_slots(spark: SparkSession, root: str, step_seconds: int = 900) -> DataFrame:
    clean = inputs.clean(spark, root)
    return readings.full_slot_days(readings.resample_mean(clean, step_seconds), step_seconds)


def morphological_imfs(spark: SparkSession, root: str) -> DataFrame:
    return decompose.morphological_imfs(_full_slots(spark, root)).drop("date")


def signed_branches(spark: SparkSession, root: str) -> DataFrame:
    imfs = decompose.morphological_imfs(_full_slots(spark, root))
    return decompose.signed_branches(imfs).drop("date", "power")


def daily_component_features(spark: SparkSession, root: str) -> DataFrame:
    branches = decompose.signed_branches(decompose.morphological_imfs(_full_slots(spark, root)))
    enriched = readings.asof_temperature(inputs.clean(spark, root), inputs.weather(spark, root),
                                         inputs.registry(spark, root))
    return decompose.daily_component_features(branches, decompose.slot_temperature(enriched))


def component_lag_features(spark: SparkSession, root: str) -> DataFrame:
    return decompose.component_lag_features(daily_component_features(spark, root))


def time_intervals(spark: SparkSession, root: str, day_end: int = 23, pooled: bool = False) -> DataFrame:
    return features.time_intervals(inputs.model_hours(spark, root), day_end, pooled)


def base_peak_split(spark: SparkSession, root: str, pooled: bool = False) -> DataFrame:
    hours = inputs.model_hours(spark, root)
    return features.base_peak_split(hours, features.base_thresholds(hours, pooled=pooled))


def assign_interval(spark: SparkSession, root: str) -> DataFrame:
    return inputs.assigned_hours(spark, root)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return features.lag_features(inputs.assigned_hours(spark, root))


def peak_hour_label(spark: SparkSession, root: str) -> DataFrame:
    return features.peak_hour_label(inputs.assigned_hours(spark, root))


def training_table(spark: SparkSession, root: str, day_end: int = 23,
                   pooled: bool = False) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(model hours, intervals, thresholds, training features) of the interval forecaster.

    ``pooled`` learns one set of intervals and one threshold over all meters.
    """
    hours = inputs.model_hours(spark, root)
    intervals = features.time_intervals(hours, day_end, pooled)
    thresholds = features.base_thresholds(hours, pooled=pooled)
    assigned = inputs.assigned_hours(spark, root, day_end, pooled)
    return hours, intervals, thresholds, features.training_features(assigned, thresholds)


def training_features(spark: SparkSession, root: str) -> DataFrame:
    return training_table(spark, root)[3]


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    return features.scale_features(training_features(spark, root))


def upcoming_interval_features(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    _, intervals, _, training = training_table(spark, root)
    return features.upcoming_interval_features(training, intervals, as_of)


def statistical_forecast(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    hours = inputs.model_hours(spark, root)
    intervals = features.time_intervals(hours)
    thresholds = features.base_thresholds(hours)
    return features.statistical_forecast(inputs.assigned_hours(spark, root), intervals, thresholds, as_of)


def holdout_split(spark: SparkSession, root: str, seed: int = 42, test_fraction: float = 0.2,
                  mode: str = "random") -> DataFrame:
    return forecast.holdout_split(daily_lag_features(spark, root), seed, test_fraction, mode)


# Reference SQL (DuckDB): each meter's median consumption splits its hours into base and peak.
BASE_PEAK_SPLIT_SQL = f"""
WITH h AS ({MODEL_HOURS_SQL}), t AS (SELECT meter_id, quantile_cont("import", 0.5) AS threshold FROM h GROUP BY meter_id)
SELECT h.meter_id, h.time, h."import", t.threshold, coalesce(h."import" > t.threshold, false) AS is_peak,
       CASE WHEN coalesce(h."import" > t.threshold, false) THEN h."import" - t.threshold ELSE 0.0 END AS peak_amount
FROM h LEFT JOIN t USING (meter_id)
"""

TIME_INTERVALS_SQL = f"""
WITH h AS ({MODEL_HOURS_SQL}), m AS (SELECT DISTINCT meter_id FROM h),
p AS (SELECT m.meter_id, g.hour, (SELECT avg("import") FROM h WHERE h.meter_id = m.meter_id AND h.hour = g.hour) AS mean
      FROM m, (SELECT unnest(range(24)) AS hour) g),
v AS (SELECT meter_id, hour, mean, lag(mean) OVER w AS prv, lead(mean) OVER w AS nxt
      FROM p WINDOW w AS (PARTITION BY meter_id ORDER BY hour)),
b AS (SELECT meter_id, hour AS b FROM v WHERE hour BETWEEN 1 AND 22 AND mean < prv AND mean < nxt
      UNION SELECT meter_id, 0 FROM m UNION SELECT meter_id, 23 FROM m),
i AS (SELECT meter_id, b AS start, lead(b) OVER (PARTITION BY meter_id ORDER BY b) AS "end",
             row_number() OVER (PARTITION BY meter_id ORDER BY b) - 1 AS interval_id FROM b)
SELECT meter_id, CAST(interval_id AS INTEGER) AS interval_id, CAST(start AS INTEGER) AS start,
       CAST("end" AS INTEGER) AS "end", 'Interval ' || CAST(interval_id + 1 AS VARCHAR) AS label
FROM i WHERE "end" IS NOT NULL
"""

ASSIGN_INTERVAL_SQL = f"""
WITH h AS ({MODEL_HOURS_SQL}), i AS ({TIME_INTERVALS_SQL})
SELECT h.meter_id, h.time, h.hour, i.interval_id, h."import", h.air_temperature
FROM h JOIN i ON i.meter_id = h.meter_id AND h.hour >= i.start AND h.hour < i."end"
"""

LAG_FEATURES_SQL = f"""
WITH a AS ({ASSIGN_INTERVAL_SQL})
SELECT meter_id, time, interval_id,
       lag("import", 24) OVER w AS lag1_import, lag("import", 48) OVER w AS lag2_import,
       lag("import", 72) OVER w AS lag3_import, lag("import", 168) OVER w AS lag7_import,
       lag(air_temperature, 24) OVER w AS lag1_temp, lag(air_temperature, 48) OVER w AS lag2_temp,
       lag(air_temperature, 168) OVER w AS lag7_temp
FROM a WINDOW w AS (PARTITION BY meter_id ORDER BY time)
"""

PEAK_HOUR_LABEL_SQL = f"""
WITH a AS ({ASSIGN_INTERVAL_SQL}), g AS (
  SELECT meter_id, CAST(time AS DATE) AS d, interval_id,
         arg_min(hour, (-"import", time)) FILTER (WHERE "import" IS NOT NULL) AS label, max(hour) AS last_hour
  FROM a GROUP BY 1, 2, 3),
anyl AS (SELECT count(label) > 0 AS has FROM g)
SELECT a.meter_id, a.time, a.interval_id, CAST(CASE WHEN anyl.has THEN g.label ELSE g.last_hour END AS INTEGER) AS peak_hour
FROM a JOIN g ON g.meter_id = a.meter_id AND g.d = CAST(a.time AS DATE) AND g.interval_id = a.interval_id, anyl
"""

STATISTICAL_FORECAST_SQL = f"""
WITH a AS ({ASSIGN_INTERVAL_SQL}), i AS ({TIME_INTERVALS_SQL}), b AS ({BASE_PEAK_SPLIT_SQL}),
t AS (SELECT DISTINCT meter_id, threshold FROM b),
g AS (SELECT meter_id, interval_id, avg("import") AS predicted_total, arg_min(hour, (-"import", time)) AS predicted_hour
      FROM a WHERE "import" IS NOT NULL GROUP BY 1, 2)
SELECT i.meter_id, i.interval_id, i.label, g.predicted_total, CAST(g.predicted_hour AS INTEGER) AS predicted_hour,
       greatest(0.0, g.predicted_total - t.threshold) AS predicted_amount, 'low' AS reliability
FROM i JOIN g USING (meter_id, interval_id) LEFT JOIN t USING (meter_id)
WHERE hour(TIMESTAMP '{AS_OF}') <= i."end"
"""

NORMALIZE_PROFILES_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
full_days AS (SELECT meter_id, CAST(timestamp_utc AS DATE) AS date FROM clean GROUP BY 1, 2 HAVING count(*) >= 1152),
means AS (SELECT c.meter_id, CAST(c.timestamp_utc AS DATE) AS date, hour(c.timestamp_utc) AS hour, avg(c.active_power_W) AS raw
          FROM clean c JOIN full_days f ON f.meter_id = c.meter_id AND f.date = CAST(c.timestamp_utc AS DATE) GROUP BY 1, 2, 3),
grid AS (SELECT f.meter_id, f.date, g.hour FROM full_days f, (SELECT unnest(range(24)) AS hour) g),
x AS (SELECT grid.*, means.raw, max(means.raw) OVER d AS m, count(means.raw) OVER d AS k
      FROM grid LEFT JOIN means USING (meter_id, date, hour) WINDOW d AS (PARTITION BY grid.meter_id, grid.date))
SELECT meter_id, date, CAST(hour AS INTEGER) AS hour, raw, CASE WHEN k = 24 AND m > 0 THEN raw / m ELSE raw END AS value,
       k = 24 AND m > 0 AS is_normalized
FROM x
"""

MEAN_NORMALIZED_PROFILE_SQL = f"""
SELECT meter_id, hour, avg(value) AS mean_value FROM ({NORMALIZE_PROFILES_SQL}) GROUP BY 1, 2
"""

DAILY_DECOMPOSITION_SQL = f"""
WITH n AS ({NORMALIZE_PROFILES_SQL}), b AS (
  SELECT meter_id, date, quantile_cont(value, 0.5) AS b, count(value) AS k, count(*) AS r FROM n GROUP BY 1, 2),
g AS (SELECT n.meter_id, n.date, b.k, b.r, sum(least(n.value, b.b)) AS base, sum(greatest(n.value - b.b, 0)) AS peak,
             arg_min(n.hour, (-(n.value - b.b), n.hour)) AS h
      FROM n JOIN b USING (meter_id, date) GROUP BY 1, 2, 3, 4)
SELECT meter_id, date, CASE WHEN k = 24 AND r = 24 THEN base END AS total_base_load,
       CASE WHEN k = 24 AND r = 24 THEN peak END AS total_peak_load,
       CAST(CASE WHEN k = 24 AND r = 24 THEN h END AS INTEGER) AS peak_load_hour
FROM g
"""

DAILY_TEMPERATURE_JOIN_SQL = f"""
WITH d AS ({DAILY_DECOMPOSITION_SQL}), t AS ({HOURLY_TEMPERATURE_DATASET_SQL}),
temps AS (SELECT CAST(time AS DATE) AS date, avg(air_temperature) AS temperature FROM t GROUP BY 1)
SELECT d.*, temps.temperature FROM d LEFT JOIN temps USING (date)
"""

DAILY_LAG_FEATURES_SQL = f"""
WITH d AS ({DAILY_TEMPERATURE_JOIN_SQL}), l AS (
  SELECT *, lag(total_peak_load, 1) OVER w AS lag1, lag(total_peak_load, 2) OVER w AS lag2,
         lag(total_peak_load, 7) OVER w AS lag7
  FROM d WINDOW w AS (PARTITION BY meter_id ORDER BY date))
SELECT meter_id, date, lag1, lag2, lag7, temperature, total_peak_load, peak_load_hour FROM l
WHERE lag1 IS NOT NULL AND lag2 IS NOT NULL AND lag7 IS NOT NULL AND temperature IS NOT NULL
  AND total_peak_load IS NOT NULL AND peak_load_hour IS NOT NULL
"""

_LAG_NAMES = "lag1_import, lag2_import, lag3_import, lag7_import, lag1_temp, lag2_temp, lag7_temp"

TRAINING_FEATURES_SQL = f"""
WITH a AS ({ASSIGN_INTERVAL_SQL}), l AS ({LAG_FEATURES_SQL}), p AS ({PEAK_HOUR_LABEL_SQL}),
t AS (SELECT DISTINCT meter_id, threshold FROM ({BASE_PEAK_SPLIT_SQL}))
SELECT a.meter_id, a.time, a.hour, a.interval_id, a."import", a.air_temperature,
       l.lag1_import, l.lag2_import, l.lag3_import, l.lag7_import, l.lag1_temp, l.lag2_temp, l.lag7_temp,
       p.peak_hour, t.threshold, coalesce(a."import" > t.threshold, false) AS is_peak,
       CASE WHEN coalesce(a."import" > t.threshold, false) THEN a."import" - t.threshold ELSE 0.0 END AS peak_amount
FROM a JOIN l USING (meter_id, time) JOIN p USING (meter_id, time) LEFT JOIN t USING (meter_id)
WHERE l.lag1_import IS NOT NULL AND l.lag2_import IS NOT NULL AND l.lag3_import IS NOT NULL
  AND l.lag7_import IS NOT NULL AND l.lag1_temp IS NOT NULL AND l.lag2_temp IS NOT NULL AND l.lag7_temp IS NOT NULL
"""

SCALE_FEATURES_SQL = f"""
WITH f AS ({TRAINING_FEATURES_SQL})
SELECT meter_id, time, interval_id,
""" + ",\n".join(
    f"  CASE WHEN stddev_pop({c}) OVER i = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER i) / stddev_pop({c}) OVER i END AS {c}"
    for c in _LAG_NAMES.split(", ")) + """
FROM f WINDOW i AS (PARTITION BY interval_id)
"""

UPCOMING_INTERVAL_FEATURES_SQL = f"""
WITH f AS ({TRAINING_FEATURES_SQL}), i AS ({TIME_INTERVALS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY meter_id, interval_id ORDER BY time DESC) AS rn
      FROM f WHERE time <= TIMESTAMP '{AS_OF}')
SELECT i.meter_id, i.interval_id, i.start, i."end", r.time, {_LAG_NAMES}, r.threshold
FROM i JOIN r ON r.meter_id = i.meter_id AND r.interval_id = i.interval_id AND r.rn = 1
WHERE hour(TIMESTAMP '{AS_OF}') < i."end"
"""

MORPHOLOGICAL_IMFS_SQL = f"""
WITH x AS ({FULL_SLOT_DAYS_SQL}),
r1 AS (SELECT *, (max(power) OVER w + min(power) OVER w) / 2 AS m1 FROM x
       WINDOW w AS (PARTITION BY meter_id, date ORDER BY slot_start ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)),
r2 AS (SELECT *, (max(m1) OVER w + min(m1) OVER w) / 2 AS m2 FROM r1
       WINDOW w AS (PARTITION BY meter_id, date ORDER BY slot_start ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)),
r3 AS (SELECT *, (max(m2) OVER w + min(m2) OVER w) / 2 AS m3 FROM r2
       WINDOW w AS (PARTITION BY meter_id, date ORDER BY slot_start ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING))
SELECT meter_id, slot_start, power, power - m1 AS imf1, m1 - m2 AS imf2, m2 - m3 AS imf3, m3 AS residual FROM r3
"""

SIGNED_BRANCHES_SQL = f"""
SELECT meter_id, slot_start, greatest(imf1, 0) AS c0, greatest(imf2, 0) AS c1, greatest(imf3, 0) AS c2,
       greatest(-imf1, 0) AS c3, greatest(-imf2, 0) AS c4, greatest(-imf3, 0) AS c5
FROM ({MORPHOLOGICAL_IMFS_SQL})
"""


DAILY_COMPONENT_FEATURES_SQL = f"""
WITH b AS ({SIGNED_BRANCHES_SQL}), x AS ({FULL_SLOT_DAYS_SQL}), e AS ({ENRICH_MINUTE_TEMPERATURE_SQL}),
st AS (SELECT meter_id, time_bucket(INTERVAL 15 MINUTE, timestamp_utc) AS slot_start, avg(air_temperature) AS slot_temp
       FROM e GROUP BY 1, 2),
j AS (SELECT b.*, x.date, x.power, st.slot_temp FROM b JOIN x USING (meter_id, slot_start)
      LEFT JOIN st USING (meter_id, slot_start))
SELECT meter_id, date, max(c0) AS c0, max(c1) AS c1, max(c2) AS c2, max(c3) AS c3, max(c4) AS c4, max(c5) AS c5,
       sum(c5) AS base, hour(arg_min(slot_start, (-power, slot_start))) + minute(arg_min(slot_start, (-power, slot_start))) / 60.0
       AS peak_hr, avg(slot_temp) AS temp
FROM j GROUP BY 1, 2
"""

COMPONENT_LAG_FEATURES_SQL = f"""
WITH d AS ({DAILY_COMPONENT_FEATURES_SQL}), l AS (
  SELECT meter_id, date, lag(c0, 1) OVER w AS lag1_c0, lag(c0, 2) OVER w AS lag2_c0, lag(c0, 7) OVER w AS lag7_c0,
         temp, c0, peak_hr
  FROM d WINDOW w AS (PARTITION BY meter_id ORDER BY date))
SELECT * FROM l WHERE lag1_c0 IS NOT NULL AND lag2_c0 IS NOT NULL AND lag7_c0 IS NOT NULL AND temp IS NOT NULL
  AND c0 IS NOT NULL AND peak_hr IS NOT NULL
"""
