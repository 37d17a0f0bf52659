"""Jobs over building units, unit catalogs and unit energy series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import hierarchy, variability
from gridlens.plans import inputs
from gridlens.sources import catalog
from gridlens.sources.tables import read_table

AS_OF = "2026-04-13"
PERIOD = ("2026-03-02", "2026-04-13")


def read_unit_catalog(spark: SparkSession, root: str, data_type: str = "Energy") -> DataFrame:
    return catalog.read_unit_catalog(read_table(spark, root, "unit_catalog_files"), data_type)


def parse_energy_series(spark: SparkSession, root: str) -> DataFrame:
    return inputs.unit_series(spark, root)


def catalog_series(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows paired with their series by endpoint, keeping the catalog row's path and line."""
    cat = read_unit_catalog(spark, root)
    s = inputs.unit_series(spark, root)
    return cat.join(s, cat["api_endpoint"] == s["data_href"]).drop("data_href", "request_id")


def unit_series_lookup(spark: SparkSession, root: str) -> DataFrame:
    return catalog_series(spark, root).select("unit_id", "name", "api_endpoint", "start_utc", "start_local", "value")


def variability_query(spark: SparkSession, root: str) -> DataFrame:
    """Population deviation, mean and coefficient of variation per unit endpoint."""
    return variability.variability(inputs.unit_series(spark, root))


def rolling_variability(spark: SparkSession, root: str, window_days: int = 28) -> DataFrame:
    s = inputs.unit_series(spark, root).select("data_href", "start_local", "value")
    return variability.rolling_by_time(s, ["data_href"], "start_local", "value", window_days * 86400) \
        .select("data_href", "start_local", "value", "rolling_mean", "rolling_std", "rolling_coeff_var")


def rolling_variability_rows(spark: SparkSession, root: str, n: int = 168) -> DataFrame:
    s = inputs.unit_series(spark, root).select("data_href", "start_local", "value")
    return variability.rolling_by_rows(s, ["data_href"], "start_local", "value", n)


def last_complete_week(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    s = inputs.unit_series(spark, root)
    return variability.last_complete_week(s, as_of).select("data_href", "week_start", "start_local", "value")


def unit_variability_report(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Weekly variability per catalog unit over the last complete week before ``as_of``."""
    week = variability.last_complete_week(catalog_series(spark, root), as_of)
    v = variability.variability(week, ["path", "line_number", "unit_id", "name", "api_endpoint"])
    return v.select("std_dev", "mean", "coeff_var", "unit_id", "name", "api_endpoint", "path",
                    F.col("line_number").cast("int").alias("line_number"))


def units_without_weekly_data(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """How many catalog units have no value in the reported week (one row)."""
    cat = read_unit_catalog(spark, root)
    rep = unit_variability_report(spark, root, as_of).select("path", "line_number")
    return cat.join(rep, ["path", "line_number"], "left_anti").agg(F.count(F.lit(1)).alias("units_without_data"))


def unit_rolling_variability(spark: SparkSession, root: str, date_from: str = PERIOD[0], date_to: str = PERIOD[1],
                             n: int = 168) -> DataFrame:
    lo = F.to_timestamp_ntz(F.lit(date_from))
    hi = F.to_timestamp_ntz(F.lit(date_to))
    rows = catalog_series(spark, root).filter((F.col("start_local") >= lo) & (F.col("start_local") < hi))
    rows = rows.select("path", "line_number", "unit_id", "name", "api_endpoint", "start_local", "value")
    r = variability.rolling_by_rows(rows, ["path", "line_number"], "start_local", "value", n)
    return r.select("path", "line_number", "unit_id", "name", "api_endpoint", F.col("start_local").alias("timestamp"),
                    "rolling_std", "rolling_mean", "rolling_coeff_var")


def top_variable_units(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return variability.top_names(unit_variability_report(spark, root, as_of), "coeff_var")


def top_rolling_variable_units(spark: SparkSession, root: str) -> DataFrame:
    return variability.top_names(unit_rolling_variability(spark, root), "rolling_coeff_var")


def export_unit_series(spark: SparkSession, root: str, date_from: str = PERIOD[0], date_to: str = PERIOD[1]) -> DataFrame:
    """Each catalog unit's series for a period, with a folder-safe unit name."""
    lo = F.to_timestamp_ntz(F.lit(date_from))
    hi = F.to_timestamp_ntz(F.lit(date_to))
    rows = catalog_series(spark, root).filter((F.col("start_local") >= lo) & (F.col("start_local") < hi))
    return rows.select("unit_id", F.translate("name", " /", "__").alias("safe_name"),
                       F.col("start_local").alias("Time"), F.col("value").alias("Energy"))


def backfill_windows(spark: SparkSession, root: str, date_from: str = "2025-11-03 00:00:00",
                     date_to: str = "2026-04-13 00:00:00", step_seconds: int = 7 * 86400) -> DataFrame:
    """Half-open request windows of ``step_seconds`` per registered meter, the last one clipped."""
    lo = F.unix_micros(F.to_timestamp(F.lit(date_from)))
    hi = F.unix_micros(F.to_timestamp(F.lit(date_to)))
    step = step_seconds * 1_000_000
    count = F.ceil((hi - lo) / step).cast("int")
    reg = inputs.registry(spark, root).select("meter_id")
    w = reg.filter(hi > lo).select("meter_id", F.explode(F.sequence(F.lit(0), count - 1)).alias("window_index"))
    start = lo + F.col("window_index").cast("bigint") * step
    return w.select("meter_id", F.col("window_index").cast("int").alias("window_index"),
                    F.timestamp_micros(start).alias("window_start"),
                    F.timestamp_micros(F.least(start + step, hi)).alias("window_end"))


def _first(spark: SparkSession, root: str) -> DataFrame:
    units = read_table(spark, root, "building_units")
    return hierarchy.first_emissions(hierarchy.descendants(spark, units))


def unit_descendants(spark: SparkSession, root: str, root_id: str | None = None) -> DataFrame:
    """Depth-first listing of every unit below a root (all site roots when ``root_id`` is None)."""
    units = read_table(spark, root, "building_units")
    seeds = None if root_id is None else spark.range(1).select(F.lit(root_id).alias("root_id"))
    d = hierarchy.descendants(spark, units, seeds)
    return d.select("root_id", "seq", "unit_id", "name", "parent_id", "depth")


def unit_hierarchy_export(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.hierarchy_export(_first(spark, root))


def unit_energy_links(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.energy_links(_first(spark, root))


def unit_data_availability(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.data_availability(_first(spark, root))


def unit_annual_usage(spark: SparkSession, root: str, as_of: str = "2026-04-13 00:00:00") -> DataFrame:
    return hierarchy.annual_usage(hierarchy.energy_links(_first(spark, root)), inputs.unit_series(spark, root), as_of)


def priority_units(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.priority_units(unit_annual_usage(spark, root))


def building_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Hourly energy per building unit and per site, summed over the meters registered to them."""
    h = inputs.hourly(spark, root)
    rank = F.struct(F.col("startTime"), F.col("import").isNotNull(), F.col("import"))
    per_meter = h.groupBy("meter_id", "time").agg(F.max_by("import", rank).alias("import"))
    reg = inputs.registry(spark, root).filter(F.col("unit_id").isNotNull()).select("meter_id", "unit_id")
    m = per_meter.join(reg, "meter_id")
    unit_level = m.groupBy("unit_id", "time").agg(F.sum("import").alias("total_import"),
                                                  F.count(F.lit(1)).alias("n_meters"))
    unit_level = unit_level.select(F.lit("unit").alias("level"), F.lit(None).cast("string").alias("root_id"),
                                   "unit_id", "time", "total_import", "n_meters")
    exported = hierarchy.hierarchy_export(_first(spark, root)).select("root_id", "unit_id")
    members = exported.unionByName(hierarchy.roots(read_table(spark, root, "building_units"))
                                   .select("root_id", F.col("root_id").alias("unit_id"))).distinct()
    site = m.join(members, "unit_id").groupBy("root_id", "time").agg(
        F.sum("import").alias("total_import"), F.count_distinct("meter_id").alias("n_meters"))
    site = site.select(F.lit("site").alias("level"), "root_id", F.col("root_id").alias("unit_id"), "time",
                       "total_import", "n_meters")
    return unit_level.unionByName(site)



# Reference SQL (DuckDB) for the unit series and its variability.
UNIT_SERIES_SQL = r"""
WITH e AS (
  SELECT request_id, data_href, fetched_at, date_from, date_to,
         unnest(from_json(CAST(body AS JSON), '[{"Start":"VARCHAR","Value":"DOUBLE"}]')) AS r
  FROM unit_energy_payloads
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), p AS (
  SELECT request_id, data_href, fetched_at,
    CASE WHEN regexp_full_match(r.Start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
         THEN timezone('UTC', try_cast(r.Start AS TIMESTAMPTZ)) END AS start_utc,
    CASE WHEN regexp_full_match(r.Start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
         THEN try_cast(regexp_extract(r.Start, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 1) AS TIMESTAMP) END
      AS start_local,
    r.Value AS value, try_cast(date_from AS DATE) AS lo, try_cast(date_to AS DATE) AS hi
  FROM e
), k AS (
  SELECT *, row_number() OVER (PARTITION BY data_href, start_utc ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM p WHERE start_utc IS NOT NULL AND start_local IS NOT NULL
    AND start_local >= CAST(lo AS TIMESTAMP) AND start_local < CAST(hi AS TIMESTAMP)
)
SELECT data_href, start_utc, start_local, value, request_id FROM k WHERE rn = 1
"""

PARSE_ENERGY_SERIES_SQL = UNIT_SERIES_SQL

VARIABILITY_SQL = f"""
WITH s AS ({UNIT_SERIES_SQL}), g AS (
  SELECT data_href, stddev_pop(value) AS std_dev, avg(value) AS mean FROM s WHERE value IS NOT NULL GROUP BY 1)
SELECT data_href, std_dev, mean, CASE WHEN mean <> 0 THEN std_dev / mean END AS coeff_var FROM g
"""

LAST_COMPLETE_WEEK_SQL = f"""
WITH s AS ({UNIT_SERIES_SQL}), m AS (SELECT CAST(date_trunc('week', DATE '{AS_OF}') AS TIMESTAMP) AS m)
SELECT data_href, CAST(m.m - INTERVAL 7 DAY AS DATE) AS week_start, start_local, value
FROM s, m WHERE start_local >= m.m - INTERVAL 7 DAY AND start_local < m.m
"""

BACKFILL_WINDOWS_SQL = """
WITH p AS (SELECT TIMESTAMP '2025-11-03 00:00:00' AS lo, TIMESTAMP '2026-04-13 00:00:00' AS hi, INTERVAL 7 DAY AS step),
k AS (SELECT r.meter_id, unnest(generate_series(0, CAST(ceil(epoch_us(p.hi - p.lo) / 604800000000.0) AS BIGINT) - 1)) AS k,
             p.lo, p.hi FROM meter_registry r, p WHERE p.hi > p.lo)
SELECT meter_id, CAST(k AS INTEGER) AS window_index, lo + k * INTERVAL 7 DAY AS window_start,
       least(lo + (k + 1) * INTERVAL 7 DAY, hi) AS window_end
FROM k
"""

ROLLING_VARIABILITY_SQL = f"""
WITH s AS ({UNIT_SERIES_SQL}), r AS (
  SELECT data_href, start_local, value, avg(value) OVER w AS rolling_mean, stddev_samp(value) OVER w AS rolling_std
  FROM s WINDOW w AS (PARTITION BY data_href ORDER BY start_local
                      RANGE BETWEEN INTERVAL '28 days' - INTERVAL '1 microsecond' PRECEDING AND CURRENT ROW))
SELECT *, CASE WHEN rolling_mean <> 0 THEN rolling_std / rolling_mean END AS rolling_coeff_var FROM r
"""

ROLLING_VARIABILITY_ROWS_SQL = f"""
WITH s AS ({UNIT_SERIES_SQL}), r AS (
  SELECT data_href, start_local, value, count(value) OVER w AS k, avg(value) OVER w AS m, stddev_samp(value) OVER w AS sd
  FROM s WINDOW w AS (PARTITION BY data_href ORDER BY start_local ROWS BETWEEN 167 PRECEDING AND CURRENT ROW))
SELECT data_href, start_local, value, CASE WHEN k = 168 THEN m END AS rolling_mean,
       CASE WHEN k = 168 THEN sd END AS rolling_std, CASE WHEN k = 168 AND m <> 0 THEN sd / m END AS rolling_coeff_var
FROM r
"""
