"""Jobs over minute readings: ingest, clean, enrich and profile.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
landed Parquet tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import profiles, readings
from gridlens.plans import inputs
from gridlens.sources import payloads
from gridlens.sources.tables import read_table


def ingest_minute_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw landed minute records as typed, renamed readings (one row per landed row)."""
    return inputs.standardized(spark, root)


def merge_minute_batches(spark: SparkSession, root: str) -> DataFrame:
    """The clean readings table: one row per meter and instant, latest landing wins."""
    return inputs.clean_plan(spark, root)


def parse_minute_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_minute_payloads(read_table(spark, root, "meter_payloads"))


def parse_hourly_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_hourly_payloads(read_table(spark, root, "meter_payloads"))


def ingest_hourly_measures(spark: SparkSession, root: str) -> DataFrame:
    return inputs.hourly(spark, root)


def parse_weather(spark: SparkSession, root: str) -> DataFrame:
    return inputs.weather(spark, root)


def enrich_minute_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Every clean reading with the latest temperature at or before it at its station."""
    return readings.asof_temperature(inputs.clean(spark, root), inputs.weather(spark, root),
                                     inputs.registry(spark, root))


def hourly_temperature_dataset(spark: SparkSession, root: str) -> DataFrame:
    return inputs.hourly_temperature(spark, root)


def model_hours(spark: SparkSession, root: str) -> DataFrame:
    return inputs.model_hours(spark, root)


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return inputs.rollup(spark, root)


def resample_mean(spark: SparkSession, root: str, step_seconds: int = 900) -> DataFrame:
    return readings.resample_mean(inputs.clean(spark, root), step_seconds)


def full_slot_days(spark: SparkSession, root: str, step_seconds: int = 900) -> DataFrame:
    return readings.full_slot_days(readings.resample_mean(inputs.clean(spark, root), step_seconds), step_seconds)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return profiles.calendar_features(inputs.clean(spark, root))


def power_factor(spark: SparkSession, root: str) -> DataFrame:
    return profiles.power_factor(inputs.clean(spark, root))


def describe_power(spark: SparkSession, root: str) -> DataFrame:
    return profiles.describe_power(inputs.clean(spark, root))


def meter_statistics(spark: SparkSession, root: str) -> DataFrame:
    return profiles.meter_statistics(inputs.clean(spark, root))


def minute_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.minute_of_day_profile(inputs.clean(spark, root))


def day_of_week_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.day_of_week_profile(inputs.clean(spark, root))


def weekday_weekend_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.weekday_weekend_profile(inputs.clean(spark, root))


def daily_profile_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profiles.daily_profile_matrix(inputs.rollup(spark, root))


def daily_peaks(spark: SparkSession, root: str) -> DataFrame:
    return profiles.daily_peaks(inputs.clean(spark, root))


def peak_hour_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiles.peak_hour_distribution(daily_peaks(spark, root))


def daily_base_load(spark: SparkSession, root: str) -> DataFrame:
    return profiles.daily_base_load(inputs.clean(spark, root))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiles.load_summary(inputs.clean(spark, root))


def weekend_ratio(spark: SparkSession, root: str) -> DataFrame:
    return profiles.weekend_ratio(inputs.clean(spark, root))


def minute_coverage(spark: SparkSession, root: str) -> DataFrame:
    return profiles.minute_coverage(inputs.clean(spark, root))


def load_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    return profiles.load_duration_curve(inputs.clean(spark, root))


def load_duration_markers(spark: SparkSession, root: str) -> DataFrame:
    return profiles.load_duration_markers(inputs.clean(spark, root))


def top_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return profiles.top_peak_hours(daily_peaks(spark, root))


def representative_days(spark: SparkSession, root: str, min_rows: int = 1380) -> DataFrame:
    return profiles.representative_days(inputs.clean(spark, root), min_rows)


def latest_reading(spark: SparkSession, root: str, as_of: str = "2026-04-05 12:00:00") -> DataFrame:
    """Each meter's newest reading of the five minutes up to ``as_of``; only the dates of those minutes are read."""
    until = dt.datetime.fromisoformat(as_of)
    return profiles.latest_reading(inputs.clean(spark, root, str((until - dt.timedelta(minutes=5)).date()), str(until.date())), as_of)


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.hour_of_day_profile(inputs.hourly(spark, root))


def historical_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return profiles.historical_peak_hour(hour_of_day_profile(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and day: rows, late landings (over an hour), the largest delay and repeats."""
    s = inputs.standardized(spark, root).filter(F.col("timestamp_utc").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("timestamp_utc")) / 1e6
    per_instant = s.groupBy("meter_id", F.to_date("timestamp_utc").alias("date"), "timestamp_utc").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(delay > 3600).alias("_late"), F.max(delay).alias("_mx"))
    return per_instant.groupBy("meter_id", "date").agg(
        F.sum("_n").alias("n_rows"), F.sum("_late").alias("n_late"), F.max("_mx").alias("max_delay_seconds"),
        (F.sum("_n") - F.count(F.lit(1))).alias("n_repeated"))


def meter_data_freshness(spark: SparkSession, root: str, as_of: str = "2026-04-13 00:00:00") -> DataFrame:
    """Per registered meter: last reading and landing up to ``as_of`` and whether it is stale."""
    t = F.to_timestamp(F.lit(as_of))
    c = inputs.clean(spark, root).filter((F.col("received_at") <= t) & (F.col("timestamp_utc") <= t))
    last = c.groupBy("meter_id").agg(F.max("timestamp_utc").alias("last_reading"),
                                     F.max("received_at").alias("last_received"))
    reg = inputs.registry(spark, root).select("meter_id", "name")
    out = reg.join(last, "meter_id", "left")
    minutes = (F.unix_micros(t) - F.unix_micros("last_reading")) / 60_000_000
    return out.select("meter_id", "name", "last_reading", "last_received", minutes.alias("minutes_since"),
                      (F.col("last_reading").isNull() | (minutes > 60)).alias("is_stale"))


# Reference SQL (DuckDB, tables registered as views under their names); the
# tests compare the jobs above with these statements.

# Clean readings: parse times, NaN to NULL, keep the latest landing per meter and instant.
CLEAN_READINGS_SQL = r"""
WITH std AS (
  SELECT meter_id,
    timezone('UTC', CASE
      WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
        THEN try_cast(time AS TIMESTAMPTZ)
      WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_cast(time || '+00:00' AS TIMESTAMPTZ) END) AS timestamp_utc,
    CASE WHEN isnan(a) THEN NULL ELSE a END AS active_power_W,
    CASE WHEN isnan(an) THEN NULL ELSE an END AS active_power_neg_W,
    CASE WHEN isnan(rp) THEN NULL ELSE rp END AS reactive_power_VAr,
    CASE WHEN isnan(rn) THEN NULL ELSE rn END AS reactive_power_neg_VAr,
    CASE WHEN isnan(i1) THEN NULL ELSE i1 END AS phase1_current_A,
    CASE WHEN isnan(i2) THEN NULL ELSE i2 END AS phase2_current_A,
    CASE WHEN isnan(i3) THEN NULL ELSE i3 END AS phase3_current_A,
    CASE WHEN isnan(u1) THEN NULL ELSE u1 END AS phase1_voltage_V,
    CASE WHEN isnan(u2) THEN NULL ELSE u2 END AS phase2_voltage_V,
    CASE WHEN isnan(u3) THEN NULL ELSE u3 END AS phase3_voltage_V,
    timezone('UTC', received_at) AS received_at, batch_id
  FROM minute_readings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, timestamp_utc
                               ORDER BY received_at DESC, batch_id DESC) AS rn
  FROM std WHERE timestamp_utc IS NOT NULL
)
SELECT meter_id, timestamp_utc, active_power_W, active_power_neg_W, reactive_power_VAr, reactive_power_neg_VAr,
       phase1_current_A, phase2_current_A, phase3_current_A, phase1_voltage_V, phase2_voltage_V, phase3_voltage_V,
       received_at, batch_id
FROM ranked WHERE rn = 1
"""

MERGE_MINUTE_BATCHES_SQL = CLEAN_READINGS_SQL

HOURLY_ROLLUP_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT meter_id, date_trunc('hour', timestamp_utc) AS time, avg(active_power_W) AS active_power_W,
       avg(reactive_power_VAr) AS reactive_power_VAr, count(*) AS n_readings
FROM clean GROUP BY 1, 2
"""

METER_STATISTICS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT meter_id, avg(active_power_W) AS mean_power, max(active_power_W) AS max_power,
       min(active_power_W) AS min_power, stddev_samp(active_power_W) AS std_power, count(*) AS total_readings,
       min(timestamp_utc) AS first_ts, max(timestamp_utc) AS last_ts
FROM clean GROUP BY meter_id
"""

MINUTE_COVERAGE_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), g AS (
  SELECT meter_id, min(timestamp_utc) AS first_ts, max(timestamp_utc) AS last_ts, count(*) AS n_readings
  FROM clean GROUP BY meter_id)
SELECT meter_id, first_ts, last_ts, n_readings,
       CAST(floor(epoch_us(last_ts - first_ts) / 60000000.0) AS BIGINT) AS span_minutes,
       100 * (1 - n_readings / (floor(epoch_us(last_ts - first_ts) / 60000000.0) + 1)) AS missing_pct
FROM g
"""

DAILY_BASE_LOAD_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT meter_id, CAST(timestamp_utc AS DATE) AS date, min(active_power_W) AS base_load
FROM clean WHERE active_power_W IS NOT NULL GROUP BY 1, 2
"""

DAILY_PEAKS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), d AS (
  SELECT meter_id, CAST(timestamp_utc AS DATE) AS date, timestamp_utc, active_power_W,
         row_number() OVER (PARTITION BY meter_id, CAST(timestamp_utc AS DATE)
                            ORDER BY active_power_W DESC, timestamp_utc) AS rn
  FROM clean WHERE active_power_W IS NOT NULL)
SELECT meter_id, date, active_power_W AS daily_max, timestamp_utc AS peak_ts, hour(timestamp_utc) AS peak_hour,
       isodow(date) - 1 AS weekday, isodow(date) >= 6 AS is_weekend
FROM d WHERE rn = 1
"""

WEEKEND_RATIO_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), g AS (
  SELECT meter_id,
         avg(CASE WHEN isodow(timestamp_utc) <= 5 THEN active_power_W END) AS weekday_mean,
         avg(CASE WHEN isodow(timestamp_utc) >= 6 THEN active_power_W END) AS weekend_mean
  FROM clean WHERE active_power_W IS NOT NULL GROUP BY meter_id)
SELECT meter_id, weekday_mean, weekend_mean,
       CASE WHEN weekday_mean <> 0 THEN weekend_mean / weekday_mean END AS weekend_ratio
FROM g
"""

PARSE_WEATHER_SQL = r"""
SELECT station_id,
  timezone('UTC', CASE
    WHEN regexp_full_match(referenceTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
      THEN try_cast(referenceTime AS TIMESTAMPTZ)
    WHEN regexp_full_match(referenceTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN try_cast(referenceTime || '+00:00' AS TIMESTAMPTZ) END) AS time,
  CASE WHEN isnan(observations[1].value) THEN NULL ELSE observations[1].value END AS air_temperature
FROM weather_observations
WHERE time IS NOT NULL
"""

# Hourly series: the hourly export plus the records of valid hourly responses, repeats counted once.
HOURLY_SERIES_SQL = r"""
WITH rec AS (
  SELECT meter_id, unnest(from_json(CAST(body AS JSON),
    '[{"startTime":"VARCHAR","endTime":"VARCHAR","duration":"DOUBLE","startMeasureImport":"DOUBLE",
       "endMeasureImport":"DOUBLE","startMeasureExport":"DOUBLE","endMeasureExport":"DOUBLE",
       "import":"DOUBLE","export":"DOUBLE"}]')) AS r
  FROM meter_payloads
  WHERE kind = 'hourly' AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), parsed AS (
  SELECT meter_id,
    timezone('UTC', CASE
      WHEN regexp_full_match(r.startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
        THEN try_cast(r.startTime AS TIMESTAMPTZ)
      WHEN regexp_full_match(r.startTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_cast(r.startTime || '+00:00' AS TIMESTAMPTZ) END) AS startTime,
    timezone('UTC', CASE
      WHEN regexp_full_match(r.endTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
        THEN try_cast(r.endTime AS TIMESTAMPTZ)
      WHEN regexp_full_match(r.endTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_cast(r.endTime || '+00:00' AS TIMESTAMPTZ) END) AS endTime,
    r.duration, r.startMeasureImport, r.endMeasureImport, r.startMeasureExport, r.endMeasureExport,
    r.import, r.export
  FROM rec
), landed AS (
  SELECT meter_id, timezone('UTC', startTime) AS startTime, timezone('UTC', endTime) AS endTime,
    CASE WHEN isnan(duration) THEN NULL ELSE duration END AS duration,
    CASE WHEN isnan(startMeasureImport) THEN NULL ELSE startMeasureImport END AS startMeasureImport,
    CASE WHEN isnan(endMeasureImport) THEN NULL ELSE endMeasureImport END AS endMeasureImport,
    CASE WHEN isnan(startMeasureExport) THEN NULL ELSE startMeasureExport END AS startMeasureExport,
    CASE WHEN isnan(endMeasureExport) THEN NULL ELSE endMeasureExport END AS endMeasureExport,
    CASE WHEN isnan("import") THEN NULL ELSE "import" END AS "import",
    CASE WHEN isnan(export) THEN NULL ELSE export END AS export
  FROM hourly_measures
), rows AS (
  SELECT DISTINCT * FROM (SELECT * FROM landed UNION ALL SELECT * FROM parsed) WHERE startTime IS NOT NULL
)
SELECT *, date_trunc('hour', startTime) AS time FROM rows
"""

INGEST_HOURLY_MEASURES_SQL = HOURLY_SERIES_SQL

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH s AS ({HOURLY_SERIES_SQL})
SELECT meter_id, hour(time) AS hour, avg("import") AS mean_import, max("import") AS max_import, count(*) AS n_rows
FROM s GROUP BY 1, 2
"""

MINUTE_OF_DAY_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT meter_id, hour(timestamp_utc) * 60 + minute(timestamp_utc) AS minute_of_day, avg(active_power_W) AS mean_power
FROM clean GROUP BY 1, 2
"""

DAY_OF_WEEK_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT meter_id, isodow(timestamp_utc) - 1 AS weekday, hour(timestamp_utc) * 60 + minute(timestamp_utc) AS minute_of_day,
       avg(active_power_W) AS mean_power
FROM clean GROUP BY 1, 2, 3
"""

WEEKDAY_WEEKEND_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT meter_id, hour(timestamp_utc) AS hour,
       avg(active_power_W) FILTER (WHERE isodow(timestamp_utc) <= 5) AS weekday_mean,
       avg(active_power_W) FILTER (WHERE isodow(timestamp_utc) >= 6) AS weekend_mean
FROM clean GROUP BY 1, 2
"""

LOAD_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), x AS (SELECT * FROM clean WHERE active_power_W IS NOT NULL),
daily AS (SELECT meter_id, CAST(timestamp_utc AS DATE) AS date, min(active_power_W) AS mn FROM x GROUP BY 1, 2),
g AS (SELECT meter_id, max(active_power_W) AS peak_load, avg(active_power_W) AS mean_load FROM x GROUP BY 1)
SELECT g.meter_id, peak_load, mean_load, (SELECT avg(mn) FROM daily d WHERE d.meter_id = g.meter_id) AS base_load,
       CASE WHEN mean_load <> 0 THEN peak_load / mean_load END AS peak_to_average
FROM g
"""

PEAK_HOUR_DISTRIBUTION_SQL = f"""
WITH p AS ({DAILY_PEAKS_SQL})
SELECT meter_id, peak_hour, is_weekend, count(*) AS n_days FROM p GROUP BY 1, 2, 3
"""

LATE_ARRIVAL_REPORT_SQL = r"""
WITH std AS (
  SELECT meter_id,
    timezone('UTC', CASE
      WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
        THEN try_cast(time AS TIMESTAMPTZ)
      WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_cast(time || '+00:00' AS TIMESTAMPTZ) END) AS ts,
    timezone('UTC', received_at) AS received_at
  FROM minute_readings
), d AS (SELECT *, epoch_us(received_at - ts) / 1e6 AS delay FROM std WHERE ts IS NOT NULL)
SELECT meter_id, CAST(ts AS DATE) AS date, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600) AS n_late,
       max(delay) AS max_delay_seconds, count(*) - count(DISTINCT ts) AS n_repeated
FROM d GROUP BY 1, 2
"""

DAILY_PROFILE_MATRIX_SQL = f"""
WITH r AS ({HOURLY_ROLLUP_SQL})
SELECT meter_id, CAST(time AS DATE) AS date,
""" + ",\n".join(f"       max(CASE WHEN hour(time) = {i} THEN active_power_W END) AS hour_{i}" for i in range(24)) + """
FROM r GROUP BY 1, 2
"""

POWER_FACTOR_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), p AS (
  SELECT meter_id, timestamp_utc, sqrt(active_power_W * active_power_W + reactive_power_VAr * reactive_power_VAr) AS s,
         active_power_W AS pw FROM clean)
SELECT meter_id, timestamp_utc, s AS apparent_power, CASE WHEN s <> 0 THEN pw / s END AS power_factor,
       avg(CASE WHEN s <> 0 THEN pw / s END) OVER (PARTITION BY meter_id) AS mean_power_factor
FROM p
"""

REPRESENTATIVE_DAYS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), d AS (
  SELECT meter_id, CAST(timestamp_utc AS DATE) AS date, count(*) AS n FROM clean GROUP BY 1, 2)
SELECT meter_id, min(date) FILTER (WHERE n >= 1380 AND isodow(date) <= 5) AS weekday_date,
       min(date) FILTER (WHERE n >= 1380 AND isodow(date) >= 6) AS weekend_date
FROM d GROUP BY meter_id
"""

HOURLY_TEMPERATURE_DATASET_SQL = f"""
WITH s AS ({HOURLY_SERIES_SQL}), w AS ({PARSE_WEATHER_SQL})
SELECT s.*, w.air_temperature
FROM s LEFT JOIN meter_registry r ON r.meter_id = s.meter_id
       LEFT JOIN w ON w.station_id = r.station_id AND w.time = s.time
"""

MODEL_HOURS_SQL = f"""
WITH t AS ({HOURLY_TEMPERATURE_DATASET_SQL}), k AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, time ORDER BY startTime DESC, "import" DESC NULLS LAST) AS rn,
         avg(air_temperature) OVER (PARTITION BY meter_id, time) AS temp
  FROM t)
SELECT meter_id, time, hour(time) AS hour, "import", temp AS air_temperature FROM k WHERE rn = 1
"""

DESCRIBE_POWER_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT meter_id, count(active_power_W) AS n, avg(active_power_W) AS mean, stddev_samp(active_power_W) AS std,
       min(active_power_W) AS min, quantile_cont(active_power_W, 0.25) AS q25,
       quantile_cont(active_power_W, 0.5) AS q50, quantile_cont(active_power_W, 0.75) AS q75,
       max(active_power_W) AS max
FROM clean WHERE active_power_W IS NOT NULL GROUP BY meter_id
"""

LOAD_DURATION_MARKERS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), r AS (
  SELECT meter_id, active_power_W AS p, row_number() OVER (PARTITION BY meter_id ORDER BY active_power_W DESC) - 1 AS pos,
         count(*) OVER (PARTITION BY meter_id) AS n
  FROM clean WHERE active_power_W IS NOT NULL)
SELECT meter_id, n, max(p) FILTER (WHERE pos = floor(0.05 * n)) AS p5_load,
       max(p) FILTER (WHERE pos = floor(0.5 * n)) AS p50_load
FROM r GROUP BY meter_id, n
"""

TOP_PEAK_HOURS_SQL = f"""
WITH p AS ({DAILY_PEAKS_SQL}), c AS (SELECT meter_id, peak_hour, count(*) AS n_days FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY n_days DESC, peak_hour) AS rank FROM c)
SELECT meter_id, CAST(rank AS INTEGER) AS rank, peak_hour, n_days FROM r WHERE rank <= 3
"""

HISTORICAL_PEAK_HOUR_SQL = f"""
WITH p AS ({HOUR_OF_DAY_PROFILE_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY mean_import DESC, hour) AS rn
  FROM p WHERE mean_import IS NOT NULL)
SELECT meter_id, hour AS peak_hour, mean_import AS peak_mean FROM r WHERE rn = 1
"""

LATEST_READING_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY timestamp_utc DESC) AS rn FROM clean
  WHERE timestamp_utc BETWEEN TIMESTAMP '2026-04-05 11:55:00' AND TIMESTAMP '2026-04-05 12:00:00')
SELECT meter_id, timestamp_utc, active_power_W, active_power_neg_W, reactive_power_VAr, reactive_power_neg_VAr, phase1_current_A, phase2_current_A, phase3_current_A, phase1_voltage_V, phase2_voltage_V, phase3_voltage_V FROM r WHERE rn = 1
"""

CALENDAR_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT meter_id, timestamp_utc, active_power_W, CAST(timestamp_utc AS DATE) AS date, hour(timestamp_utc) AS hour,
       minute(timestamp_utc) AS minute, day(timestamp_utc) AS day, month(timestamp_utc) AS month,
       isodow(timestamp_utc) - 1 AS weekday, strftime(timestamp_utc, '%A') AS day_name,
       strftime(timestamp_utc, '%H:%M') AS time_hhmm, hour(timestamp_utc) * 60 + minute(timestamp_utc) AS minute_of_day,
       isodow(timestamp_utc) >= 6 AS is_weekend
FROM clean
"""

ENRICH_MINUTE_TEMPERATURE_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), w AS ({PARSE_WEATHER_SQL}),
obs AS (SELECT station_id, time, avg(air_temperature) AS air_temperature FROM w GROUP BY 1, 2),
c AS (SELECT clean.*, r.station_id FROM clean LEFT JOIN meter_registry r USING (meter_id))
SELECT c.meter_id, c.timestamp_utc, c.active_power_W, c.active_power_neg_W, c.reactive_power_VAr, c.reactive_power_neg_VAr, c.phase1_current_A, c.phase2_current_A, c.phase3_current_A, c.phase1_voltage_V, c.phase2_voltage_V, c.phase3_voltage_V, c.received_at, c.batch_id,
       o.air_temperature
FROM c ASOF LEFT JOIN obs o ON o.station_id = c.station_id AND c.timestamp_utc >= o.time
"""

_TIME_SQL = r"""timezone('UTC', CASE
      WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|[+-]\d{{2}}:\d{{2}})')
        THEN try_cast({c} AS TIMESTAMPTZ)
      WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
        THEN try_cast({c} || '+00:00' AS TIMESTAMPTZ) END)"""

INGEST_MINUTE_READINGS_SQL = "SELECT meter_id, " + _TIME_SQL.format(c="time") + """ AS timestamp_utc,
""" + ",\n".join(f"  CASE WHEN isnan({a}) THEN NULL ELSE {a} END AS {b}" for a, b in [
    ("a", "active_power_W"), ("an", "active_power_neg_W"), ("rp", "reactive_power_VAr"),
    ("rn", "reactive_power_neg_VAr"), ("i1", "phase1_current_A"), ("i2", "phase2_current_A"),
    ("i3", "phase3_current_A"), ("u1", "phase1_voltage_V"), ("u2", "phase2_voltage_V"),
    ("u3", "phase3_voltage_V")]) + """,
  timezone('UTC', received_at) AS received_at, batch_id
FROM minute_readings
"""

PARSE_MINUTE_PAYLOADS_SQL = """
WITH rec AS (
  SELECT request_id, meter_id, unnest(from_json(CAST(body AS JSON),
    '[{"time":"VARCHAR","a":"DOUBLE","an":"DOUBLE","rp":"DOUBLE","rn":"DOUBLE","i1":"DOUBLE","i2":"DOUBLE",
       "i3":"DOUBLE","u1":"DOUBLE","u2":"DOUBLE","u3":"DOUBLE"}]')) AS r,
    unnest(range(CAST(json_array_length(CAST(body AS JSON)) AS BIGINT))) AS record_index
  FROM meter_payloads
  WHERE kind = 'minute' AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
)
SELECT request_id, CAST(record_index AS INTEGER) AS record_index, meter_id, r.time AS time,
  """ + _TIME_SQL.format(c="r.time") + """ AS timestamp_utc,
  r.a AS a, r.an AS an, r.rp AS rp, r.rn AS rn, r.i1 AS i1, r.i2 AS i2, r.i3 AS i3, r.u1 AS u1, r.u2 AS u2, r.u3 AS u3
FROM rec
"""

METER_DATA_FRESHNESS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), t AS (SELECT TIMESTAMP '2026-04-13 00:00:00' AS t),
l AS (SELECT meter_id, max(timestamp_utc) AS last_reading, max(received_at) AS last_received
      FROM clean, t WHERE received_at <= t.t AND timestamp_utc <= t.t GROUP BY meter_id)
SELECT r.meter_id, r.name, l.last_reading, l.last_received,
       epoch_us(t.t - l.last_reading) / 60e6 AS minutes_since,
       l.last_reading IS NULL OR epoch_us(t.t - l.last_reading) / 60e6 > 60 AS is_stale
FROM meter_registry r LEFT JOIN l USING (meter_id), t
"""

LOAD_DURATION_CURVE_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), r AS (
  SELECT meter_id, active_power_W AS power,
         row_number() OVER (PARTITION BY meter_id ORDER BY active_power_W DESC) - 1 AS position,
         count(*) OVER (PARTITION BY meter_id) AS n
  FROM clean WHERE active_power_W IS NOT NULL)
SELECT meter_id, position, power, CASE WHEN n > 1 THEN 100.0 * position / (n - 1) END AS pct_time FROM r
"""

RESAMPLE_MEAN_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
s AS (SELECT meter_id, time_bucket(INTERVAL 15 MINUTE, timestamp_utc) AS slot_start, avg(active_power_W) AS power
      FROM clean GROUP BY 1, 2),
b AS (SELECT meter_id, min(slot_start) AS lo, max(slot_start) AS hi FROM s GROUP BY 1),
g AS (SELECT meter_id, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS slot_start FROM b)
SELECT g.meter_id, g.slot_start, s.power FROM g LEFT JOIN s USING (meter_id, slot_start)
"""

PARSE_HOURLY_PAYLOADS_SQL = """
WITH rec AS (
  SELECT request_id, meter_id, unnest(from_json(CAST(body AS JSON),
    '[{"startTime":"VARCHAR","endTime":"VARCHAR","duration":"DOUBLE","startMeasureImport":"DOUBLE",
       "endMeasureImport":"DOUBLE","startMeasureExport":"DOUBLE","endMeasureExport":"DOUBLE",
       "import":"DOUBLE","export":"DOUBLE"}]')) AS r,
    unnest(range(CAST(json_array_length(CAST(body AS JSON)) AS BIGINT))) AS record_index
  FROM meter_payloads
  WHERE kind = 'hourly' AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
)
SELECT request_id, CAST(record_index AS INTEGER) AS record_index, meter_id,
  """ + _TIME_SQL.format(c="r.startTime") + """ AS startTime,
  """ + _TIME_SQL.format(c="r.endTime") + """ AS endTime,
  r.duration AS duration, r.startMeasureImport AS startMeasureImport, r.endMeasureImport AS endMeasureImport,
  r.startMeasureExport AS startMeasureExport, r.endMeasureExport AS endMeasureExport, r.import AS "import",
  r.export AS export
FROM rec
"""

FULL_SLOT_DAYS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
s AS (SELECT meter_id, time_bucket(INTERVAL 15 MINUTE, timestamp_utc) AS slot_start, avg(active_power_W) AS power
      FROM clean GROUP BY 1, 2),
b AS (SELECT meter_id, min(slot_start) AS lo, max(slot_start) AS hi FROM s GROUP BY 1),
g AS (SELECT meter_id, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS slot_start FROM b),
r AS (SELECT g.meter_id, g.slot_start, s.power FROM g LEFT JOIN s USING (meter_id, slot_start)),
d AS (SELECT meter_id, CAST(slot_start AS DATE) AS date FROM r GROUP BY 1, 2 HAVING count(power) = 96)
SELECT r.meter_id, d.date, r.slot_start, r.power FROM r JOIN d ON d.meter_id = r.meter_id AND d.date = CAST(r.slot_start AS DATE)
"""
