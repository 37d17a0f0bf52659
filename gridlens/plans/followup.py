"""Jobs for whoever runs the collection and reads the results: gaps, retries, cross-checks and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators import anomalies, collection, comparisons, quality, readings, sketches
from gridlens.plans import inputs, minute, units
from gridlens.session import checkpoint_root
from gridlens.sources import writers
from gridlens.sources.tables import read_table

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def meter_gap_alerts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Meters that have been silent for more than 90 minutes at ``as_of`` (default: the newest reading)."""
    return collection.open_gaps(inputs.standardized(spark, root), as_of)


def collection_retry_plan(spark: SparkSession, root: str) -> DataFrame:
    """Request windows of the meter and unit services that have to be asked for again."""
    return collection.retry_plan(read_table(spark, root, "meter_payloads"), read_table(spark, root, "unit_energy_payloads"))


def minute_hourly_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy of each meter by minute readings and by hourly registers."""
    return comparisons.reconcile(inputs.rollup(spark, root), inputs.model_hours(spark, root))


def temperature_response(spark: SparkSession, root: str) -> DataFrame:
    """How much each meter's daily use changes with the outdoor temperature."""
    return comparisons.temperature_response(inputs.model_hours(spark, root))


def hourly_mean_measures(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of all minute measures and of the air temperature."""
    means = readings.hourly_rollup(minute.enrich_minute_temperature(spark, root), measures=[*readings.CLEAN_MEASURES, "air_temperature"])
    return means.select("meter_id", "time", *readings.CLEAN_MEASURES, "air_temperature", "n_readings")


def daily_power_sketches(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary of each meter and date (a written table)."""
    return inputs.materialized(spark, "daily-power-sketches", root, ["minute_readings"], lambda: sketches.daily_sketches(inputs.clean(spark, root)))


def weekly_power_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Weekly quartiles and 95th percentiles of power for each meter and the fleet, from the stored daily summaries."""
    return sketches.weekly_percentiles(daily_power_sketches(spark, root), PERCENTILES)


def anomaly_day_readings(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """All readings of each meter's ``k`` days with most spikes, with the bound above which a reading is one."""
    flags = inputs.materialized(spark, "rolling-spikes", root, ["minute_readings"],
                                lambda: anomalies.rolling_spikes(anomalies.spike_flags(inputs.clean(spark, root), step_changes=False)))
    days = anomalies.top_anomaly_days(flags, k)
    bound = F.col("rolling_mean") + 3 * F.col("rolling_std")
    return flags.withColumn("date", F.to_date("timestamp_utc")).join(days, ["meter_id", "date"]).select(
        "meter_id", "rank", "date", "spike_count", "timestamp_utc", "power", bound.alias("upper_bound"), "is_spike")


def saved_quality_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the quality report of the minute data as one text file; return what it holds.

    ``path`` defaults to ``quality-report.txt`` in the checkpoint folder.  A rerun replaces the file.
    """
    folder = checkpoint_root(spark).rstrip("/")
    rolled = inputs.rollup(spark, root).checkpoint()
    rows = quality.report_rows(quality.quality_by_meter(rolled, "active_power_W"), quality.detect_all(rolled, "active_power_W")).checkpoint()
    writers.write_text_file(quality.report_lines(rows), path or f"{folder}/quality-report.txt", ["part", "meter_id", "row"])
    return rows


def unit_weekly_variability_trend(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The variability of each catalog unit in every week that has ended by ``as_of``, and its change from the week before.

    ``as_of`` is wall-clock time; it defaults to an hour after the latest value of all series.
    """
    keys = ["path", "line_number", "unit_id", "name", "api_endpoint"]
    latest = inputs.unit_series(spark, root).agg((F.max("start_local") + F.expr("INTERVAL 1 HOUR")).alias("t")).scalar()
    until = F.lit(as_of).cast("timestamp_ntz") if as_of else latest
    week = F.date_trunc("week", "start_local").cast("date")
    rows = units.catalog_series(spark, root).where(F.col("value").isNotNull()).withColumn("week_start", week)
    rows = rows.where(F.date_add("week_start", 7).cast("timestamp_ntz") <= until)
    weeks = rows.groupBy(*keys, "week_start").agg(
        F.count("value").alias("n_values"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std_dev"))
    weeks = weeks.withColumn("coeff_var", F.when(F.col("mean") != 0, F.col("std_dev") / F.col("mean")))
    before = Window.partitionBy("path", "line_number").orderBy("week_start")
    follows = F.lag("week_start").over(before) == F.date_sub("week_start", 7)
    return weeks.select("path", F.col("line_number").cast("int").alias("line_number"), *keys[2:], "week_start", "n_values", "mean", "std_dev", "coeff_var",
                        F.when(follows, F.col("coeff_var") - F.lag("coeff_var").over(before)).alias("change"))
