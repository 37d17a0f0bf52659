"""Jobs over the hourly series and the clean readings: quality audit, gaps, segments, completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators import quality, readings, segments
from gridlens.plans import inputs
from gridlens.plans.minute import CLEAN_READINGS_SQL, HOURLY_SERIES_SQL


def detect_nulls(spark: SparkSession, root: str) -> DataFrame:
    return quality.detect_nulls(inputs.hourly(spark, root))


def detect_negatives(spark: SparkSession, root: str) -> DataFrame:
    return quality.detect_negatives(inputs.hourly(spark, root))


def detect_missing_hours(spark: SparkSession, root: str) -> DataFrame:
    return quality.detect_missing_hours(inputs.hourly(spark, root))


def detect_all(spark: SparkSession, root: str) -> DataFrame:
    return quality.detect_all(inputs.hourly(spark, root))


def quality_by_meter(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_by_meter(inputs.hourly(spark, root))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_summary(quality.quality_by_meter(inputs.hourly(spark, root)))


def anomaly_samples(spark: SparkSession, root: str) -> DataFrame:
    return quality.anomaly_samples(quality.detect_all(inputs.hourly(spark, root)))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality audit of minute data: roll up to hours, then per-meter and overall shares."""
    rolled = inputs.rollup(spark, root)
    return quality.quality_with_overall(quality.quality_by_meter(rolled, value="active_power_W"))


def quality_report_findings(spark: SparkSession, root: str) -> DataFrame:
    """The findings table of the rolled-up minute data (its measure reported as ``import``)."""
    return quality.detect_all(inputs.rollup(spark, root), value="active_power_W")


def anomaly_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The plotted data of the audit: each finding's index in time order per type and meter."""
    return quality.anomaly_timeline(quality.detect_all(inputs.hourly(spark, root)))


def distinct_meters(spark: SparkSession, root: str) -> DataFrame:
    """The meters present in the hourly series and their number."""
    return readings.distinct_meters(inputs.hourly(spark, root))


def gap_report(spark: SparkSession, root: str) -> DataFrame:
    return segments.gap_report(inputs.hourly(spark, root))


def continuous_segments(spark: SparkSession, root: str, min_rows: int = 72) -> DataFrame:
    return segments.continuous_segments(inputs.hourly(spark, root), min_rows)


def largest_segment(spark: SparkSession, root: str) -> DataFrame:
    return segments.largest_segment(segments.continuous_segments(inputs.hourly(spark, root), 1))


def best_covered_meter(spark: SparkSession, root: str) -> DataFrame:
    return segments.best_covered_meter(segments.continuous_segments(inputs.hourly(spark, root)))


def cadence_histogram(spark: SparkSession, root: str) -> DataFrame:
    return segments.cadence_histogram(inputs.hourly(spark, root))


def infer_cadence(spark: SparkSession, root: str) -> DataFrame:
    return segments.infer_cadence(inputs.clean(spark, root))


def complete_days(spark: SparkSession, root: str, min_rows: int = 1152) -> DataFrame:
    return segments.complete_days(inputs.clean(spark, root), min_rows)


def day_completeness(spark: SparkSession, root: str, min_rows: int = 1152) -> DataFrame:
    return segments.day_completeness(inputs.clean(spark, root), min_rows)


def register_delta(spark: SparkSession, root: str) -> DataFrame:
    """Hourly register rows as the live view's series: time, power and a rough current."""
    h = inputs.hourly(spark, root)
    cur = (F.col("endMeasureImport") - F.col("startMeasureImport")) / 3600
    return h.select("meter_id", F.col("startTime").alias("timestamp"), F.col("import").alias("active_power"),
                    cur.alias("phase1_current"), cur.alias("phase2_current"), cur.alias("phase3_current"))


def last_n_readings(spark: SparkSession, root: str, n: int = 24, as_of: str | None = None) -> DataFrame:
    """Each meter's last ``n`` hourly rows (at or before ``as_of`` when given), most recent first.

    ``row_number() <= n`` is planned with a partial per-partition group limit
    before the shuffle, so a long series never reaches one task whole.
    """
    h = inputs.hourly(spark, root)
    if as_of is not None:
        h = h.filter(F.col("time") <= F.to_timestamp(F.lit(as_of)))
    w = Window.partitionBy("meter_id").orderBy(F.col("time").desc(), F.col("startTime").desc(),
                                               F.col("import").desc_nulls_last())
    return (h.withColumn("recency", F.row_number().over(w)).filter(F.col("recency") <= n)
            .select("meter_id", F.col("recency").cast("int").alias("recency"), "time", "import"))


# Reference SQL (DuckDB) for day_completeness with its default threshold.
DAY_COMPLETENESS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), d AS (
  SELECT meter_id, CAST(timestamp_utc AS DATE) AS date, count(*) AS n FROM clean GROUP BY 1, 2)
SELECT meter_id, count(*) AS observed_days, count(*) FILTER (WHERE n >= 1152) AS complete_days,
       count(*) - count(*) FILTER (WHERE n >= 1152) AS dropped_days
FROM d GROUP BY meter_id
"""


DETECT_NULLS_SQL = f"""
WITH s AS ({HOURLY_SERIES_SQL})
SELECT meter_id, time, "import", 'null_value' AS anomaly_type, 'high' AS anomaly_severity FROM s WHERE "import" IS NULL
"""

DETECT_NEGATIVES_SQL = f"""
WITH s AS ({HOURLY_SERIES_SQL})
SELECT meter_id, time, "import", 'negative_value' AS anomaly_type, 'high' AS anomaly_severity FROM s WHERE "import" < 0
"""

DETECT_MISSING_HOURS_SQL = f"""
WITH s AS ({HOURLY_SERIES_SQL}), b AS (
  SELECT meter_id, date_trunc('hour', min(time)) AS lo,
         CASE WHEN date_trunc('hour', max(time)) = max(time) THEN max(time)
              ELSE date_trunc('hour', max(time)) + INTERVAL 1 HOUR END AS hi
  FROM s GROUP BY meter_id
), grid AS (
  SELECT meter_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS time FROM b
)
SELECT g.meter_id, g.time, CAST(NULL AS DOUBLE) AS "import", 'missing_hour' AS anomaly_type, 'medium' AS anomaly_severity
FROM grid g ANTI JOIN s ON s.meter_id = g.meter_id AND s.time = g.time
"""

QUALITY_BY_METER_SQL = f"""
WITH s AS ({HOURLY_SERIES_SQL}), g AS (
  SELECT meter_id, count(*) AS total_rows, count(*) FILTER (WHERE "import" IS NULL) AS null_count,
         count(*) FILTER (WHERE "import" < 0) AS negative_count, count(DISTINCT time) AS present,
         date_trunc('hour', min(time)) AS lo,
         CASE WHEN date_trunc('hour', max(time)) = max(time) THEN max(time)
              ELSE date_trunc('hour', max(time)) + INTERVAL 1 HOUR END AS hi
  FROM s GROUP BY meter_id
), e AS (
  SELECT *, CAST((epoch_us(hi) - epoch_us(lo)) / 3600000000 AS BIGINT) + 1 AS expected_hours FROM g
)
SELECT meter_id, total_rows, null_count, negative_count, expected_hours - present AS missing_count, expected_hours,
       100.0 * null_count / total_rows AS null_pct, 100.0 * negative_count / total_rows AS negative_pct,
       100.0 * (expected_hours - present) / expected_hours AS missing_pct
FROM e
"""

QUALITY_SUMMARY_SQL = f"""
WITH q AS ({QUALITY_BY_METER_SQL}), t AS (
  SELECT coalesce(sum(total_rows), 0)::BIGINT AS total_rows, coalesce(sum(null_count), 0)::BIGINT AS null_count,
         coalesce(sum(negative_count), 0)::BIGINT AS negative_count,
         coalesce(sum(missing_count), 0)::BIGINT AS missing_count,
         coalesce(sum(expected_hours), 0)::BIGINT AS expected_hours FROM q)
SELECT *, CASE WHEN total_rows <> 0 THEN 100.0 * null_count / total_rows END AS null_pct,
       CASE WHEN total_rows <> 0 THEN 100.0 * negative_count / total_rows END AS negative_pct,
       CASE WHEN expected_hours <> 0 THEN 100.0 * missing_count / expected_hours END AS missing_pct
FROM t
"""

GAP_REPORT_SQL = f"""
WITH s AS ({HOURLY_SERIES_SQL}), d AS (
  SELECT meter_id, epoch_us(time - lag(time) OVER (PARTITION BY meter_id ORDER BY time)) / 3600000000.0 AS h FROM s)
SELECT meter_id, count(*) AS n_rows, count(*) FILTER (WHERE h > 1.5) AS gap_count,
       max(h) FILTER (WHERE h > 1.5) AS largest_gap_hours
FROM d GROUP BY meter_id
"""

REGISTER_DELTA_SQL = f"""
WITH s AS ({HOURLY_SERIES_SQL})
SELECT meter_id, startTime AS timestamp, "import" AS active_power,
       (endMeasureImport - startMeasureImport) / 3600 AS phase1_current,
       (endMeasureImport - startMeasureImport) / 3600 AS phase2_current,
       (endMeasureImport - startMeasureImport) / 3600 AS phase3_current
FROM s
"""

DETECT_ALL_SQL = f"""
SELECT * FROM ({DETECT_NULLS_SQL}) UNION ALL SELECT * FROM ({DETECT_NEGATIVES_SQL})
UNION ALL SELECT * FROM ({DETECT_MISSING_HOURS_SQL})
"""

ANOMALY_SAMPLES_SQL = f"""
WITH f AS ({DETECT_ALL_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY anomaly_type ORDER BY meter_id, time, "import" NULLS FIRST) AS sample_rank,
         count(*) OVER (PARTITION BY anomaly_type) AS n
  FROM f)
SELECT anomaly_type, sample_rank, meter_id, time, "import", greatest(n - 5, 0) AS remaining FROM r WHERE sample_rank <= 5
"""

COMPLETE_DAYS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), d AS (
  SELECT meter_id, CAST(timestamp_utc AS DATE) AS date FROM clean GROUP BY 1, 2 HAVING count(*) >= 1152)
SELECT c.meter_id, c.timestamp_utc, d.date, c.active_power_W
FROM clean c JOIN d ON d.meter_id = c.meter_id AND d.date = CAST(c.timestamp_utc AS DATE)
"""

_SEGMENTS_SQL = f"""
WITH s AS ({HOURLY_SERIES_SQL}), g AS (
  SELECT meter_id, time, startTime, "import",
         CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > INTERVAL 90 MINUTE THEN 1 ELSE 0 END AS st
  FROM s WINDOW w AS (PARTITION BY meter_id ORDER BY time, startTime, "import")
), i AS (
  SELECT *, sum(st) OVER (PARTITION BY meter_id ORDER BY time, startTime, "import"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment_id FROM g
)
SELECT meter_id, time, startTime, "import", CAST(segment_id AS INTEGER) AS segment_id,
       count(*) OVER (PARTITION BY meter_id, segment_id) AS segment_rows
FROM i
"""

CONTINUOUS_SEGMENTS_SQL = f"SELECT * FROM ({_SEGMENTS_SQL}) WHERE segment_rows >= 72"

LARGEST_SEGMENT_SQL = f"""
WITH s AS ({_SEGMENTS_SQL}), b AS (
  SELECT meter_id, arg_min(segment_id, (-segment_rows, segment_id)) AS best FROM (SELECT DISTINCT meter_id, segment_id,
  segment_rows FROM s) GROUP BY meter_id)
SELECT s.* FROM s JOIN b ON b.meter_id = s.meter_id AND b.best = s.segment_id
"""

BEST_COVERED_METER_SQL = f"""
WITH s AS ({CONTINUOUS_SEGMENTS_SQL}), m AS (
  SELECT meter_id FROM s GROUP BY meter_id ORDER BY count(*) DESC, meter_id LIMIT 1)
SELECT s.* FROM s JOIN m USING (meter_id)
"""

INFER_CADENCE_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), s AS (
  SELECT meter_id, epoch_us(timestamp_utc - lag(timestamp_utc) OVER (PARTITION BY meter_id ORDER BY timestamp_utc)) / 1e6
         AS step FROM clean),
g AS (SELECT meter_id, min(step) AS min_step, quantile_cont(step, 0.5) AS median_step, max(step) AS max_step
      FROM s GROUP BY meter_id)
SELECT meter_id, min_step, median_step, max_step, min_step = max_step AS is_regular, median_step < 3600 AS sub_hourly FROM g
"""

CADENCE_HISTOGRAM_SQL = f"""
WITH s AS ({HOURLY_SERIES_SQL}), d AS (
  SELECT meter_id, epoch_us(time - lag(time) OVER (PARTITION BY meter_id ORDER BY time, startTime)) / 60e6 AS delta FROM s),
x AS (SELECT * FROM d WHERE delta IS NOT NULL),
r AS (SELECT meter_id, min(delta) AS lo, max(delta) AS hi FROM x GROUP BY meter_id),
b AS (SELECT x.meter_id, CASE WHEN r.hi = r.lo THEN 0
                              ELSE least(CAST(floor((x.delta - r.lo) / ((r.hi - r.lo) / 50)) AS INTEGER), 49) END AS bin
      FROM x JOIN r USING (meter_id)),
c AS (SELECT meter_id, bin, count(*) AS n FROM b GROUP BY 1, 2)
SELECT r.meter_id, CAST(g.bin AS INTEGER) AS bin, r.lo + g.bin * (r.hi - r.lo) / 50 AS bin_low, coalesce(c.n, 0) AS count
FROM r CROSS JOIN (SELECT unnest(range(50)) AS bin) g LEFT JOIN c ON c.meter_id = r.meter_id AND c.bin = g.bin
"""

QUALITY_REPORT_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
r AS (SELECT meter_id, date_trunc('hour', timestamp_utc) AS time, avg(active_power_W) AS v FROM clean GROUP BY 1, 2),
g AS (SELECT meter_id, count(*) AS total_rows, count(*) FILTER (WHERE v IS NULL) AS null_count,
             count(*) FILTER (WHERE v < 0) AS negative_count,
             CAST((epoch_us(max(time)) - epoch_us(min(time))) / 3600000000 AS BIGINT) + 1 AS expected_hours
      FROM r GROUP BY meter_id),
m AS (SELECT meter_id, total_rows, null_count, negative_count, expected_hours - total_rows AS missing_count, expected_hours
      FROM g),
a AS (SELECT * FROM m UNION ALL
      SELECT NULL, sum(total_rows), sum(null_count), sum(negative_count), sum(missing_count), sum(expected_hours) FROM m)
SELECT meter_id, CAST(total_rows AS BIGINT) AS total_rows, CAST(null_count AS BIGINT) AS null_count,
       CAST(negative_count AS BIGINT) AS negative_count, CAST(missing_count AS BIGINT) AS missing_count,
       CAST(expected_hours AS BIGINT) AS expected_hours,
       CASE WHEN total_rows <> 0 THEN 100.0 * null_count / total_rows END AS null_pct,
       CASE WHEN total_rows <> 0 THEN 100.0 * negative_count / total_rows END AS negative_pct,
       CASE WHEN expected_hours <> 0 THEN 100.0 * missing_count / expected_hours END AS missing_pct
FROM a
"""

ANOMALY_TIMELINE_SQL = f"""
WITH f AS ({DETECT_ALL_SQL})
SELECT anomaly_type, meter_id, time, "import",
       row_number() OVER (PARTITION BY anomaly_type, meter_id ORDER BY time) - 1 AS "index",
       count(*) OVER (PARTITION BY anomaly_type) AS type_count
FROM f
"""

DISTINCT_METERS_SQL = f"""
WITH s AS ({HOURLY_SERIES_SQL}), m AS (SELECT DISTINCT meter_id FROM s)
SELECT meter_id, (SELECT count(*) FROM m) AS n_meters FROM m
"""
