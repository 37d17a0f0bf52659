"""Jobs that write their results: clean and hourly tables, reports and exports.

Each takes ``(spark, root, out)``: ``root`` holds the landed tables and
``out`` is the folder to (over)write.  They return the written path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridlens.operators import quality, readings
from gridlens.plans import hourly, inputs, minute, spikes, units
from gridlens.sources import writers
from gridlens.sources.tables import read_table


def write_clean_minutes(spark: SparkSession, root: str, out: str) -> dict:
    """Write the typed minute table sorted by meter and time (missing times last); count bad times."""
    std = inputs.standardized(spark, root)
    writers.write_sorted(std, out, ["meter_id"], "timestamp_utc")
    bad = spark.read.parquet(out).agg(F.count_if(F.col("timestamp_utc").isNull())).first()[0]
    return {"path": out, "unparseable_times": int(bad)}


def write_hourly_series(spark: SparkSession, root: str, out: str, csv: bool = False) -> str:
    series = inputs.hourly(spark, root)
    return writers.write_csv(series, out) if csv else writers.write_table(series, out)


def write_enriched_minutes(spark: SparkSession, root: str, out: str) -> str:
    return writers.write_table(minute.enrich_minute_temperature(spark, root).withColumn(
        "date", F.to_date("timestamp_utc")), out, ["date"])


def write_hourly_dataset(spark: SparkSession, root: str, out: str) -> str:
    return writers.write_table(inputs.hourly_temperature(spark, root), out)


def write_findings(spark: SparkSession, root: str, out: str) -> str:
    return writers.write_table(quality.detect_all(inputs.hourly(spark, root)), out)


def write_quality_report(spark: SparkSession, root: str, out: str, samples: int = 5) -> dict[str, str]:
    """The quality audit of minute data as three tables: summary, findings, and the first findings of each type."""
    findings = writers.write_table(hourly.quality_report_findings(spark, root), f"{out}/findings")
    first = quality.anomaly_samples(spark.read.parquet(findings), samples)
    return {"summary": writers.write_table(hourly.quality_report(spark, root), f"{out}/summary"), "findings": findings,
            "samples": writers.write_table(first, f"{out}/samples")}


def write_quarantine(spark: SparkSession, root: str, out: str) -> str:
    """The landed minute records that no clean table holds, because their time can't be parsed."""
    return writers.write_table(readings.without_time(read_table(spark, root, "minute_readings")), out)


def write_hourly_means(spark: SparkSession, root: str, out: str) -> str:
    """Hourly means of all measures and of the air temperature, per meter."""
    enriched = minute.enrich_minute_temperature(spark, root)
    return writers.write_table(readings.hourly_rollup(enriched, measures=[*readings.CLEAN_MEASURES, "air_temperature"]), out)


def write_meter_statistics(spark: SparkSession, root: str, out: str) -> str:
    """One statistics file per meter."""
    return writers.write_csv(minute.meter_statistics(spark, root), out, partition_by=["meter_id"])


def write_load_reports(spark: SparkSession, root: str, out: str) -> str:
    """One load report per meter (JSON lines, as the report holds a list of hours)."""
    spikes.minute_load_report(spark, root).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("meter_id").json(out)
    return out


def write_variability_results(spark: SparkSession, root: str, out: str, as_of: str = units.AS_OF) -> str:
    return writers.write_csv(units.unit_variability_report(spark, root, as_of), out)


def write_rolling_variability(spark: SparkSession, root: str, out: str) -> str:
    """One result folder per catalog unit."""
    return writers.write_csv(units.unit_rolling_variability(spark, root), out, partition_by=["unit_id"])


def write_hierarchy(spark: SparkSession, root: str, out: str) -> str:
    """The flattened hierarchy as a semicolon-separated UTF-8 file per site."""
    return writers.write_csv(units.unit_hierarchy_export(spark, root), out, sep=";", partition_by=["root_id"])


def write_unit_series(spark: SparkSession, root: str, out: str) -> str:
    """One folder per unit and folder-safe name, holding ``Time`` and ``Energy``."""
    return writers.write_csv(units.export_unit_series(spark, root), out, partition_by=["unit_id", "safe_name"])
