"""Shared inputs of the jobs, built from the landed tables under a root folder.

The inputs that most jobs reuse, the clean minute readings, the model hours
and their forecast intervals, are written once as tables under ``spark.checkpoint.dir`` and read
back: a job's plan then starts from a compact Parquet table instead of
repeating the parsing, de-duplication and joins in every branch, and the
lineage is cut.  The minute tables are partitioned by date and take in new files as they land.  The
others are keyed by a fingerprint of their input files (path, size, modification time) and by ``RULES``,
so changed inputs or rules give a new table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import features, readings
from gridlens.session import checkpoint_root, ensure_measured_broadcasts, is_written
from gridlens.sources import payloads
from gridlens.sources.tables import read_table, table_path
from gridlens.streaming.minute_stream import MinuteTables, dated_rows


#: Version of the rules behind the written tables; raise it whenever they give other rows.
RULES = 2


def landed_files(spark: SparkSession, path: str) -> list[str]:
    """The data files under ``path``, each as its name, size and modification time; empty when there is nothing."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(at):
        return []
    files, out = fs.listFiles(at, True), []
    while files.hasNext():
        st = files.next()
        out.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return sorted(f for f in out if f.rsplit("/", 1)[1][0] not in "._")


def _digest(texts: list[str]) -> str:
    return hashlib.sha256("|".join(texts).encode()).hexdigest()[:24]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times)."""
    return _digest(sorted(f for p in paths for f in landed_files(spark, p) or [f"{p}:missing"]))


def materialized(spark: SparkSession, name: str, root: str, tables: list[str], build) -> DataFrame:
    """The table ``build()`` returns, written once under the checkpoint folder and read back."""
    ensure_measured_broadcasts(spark)
    key = fingerprint(spark, [table_path(root, t) for t in tables])
    path = f"{checkpoint_root(spark).rstrip('/')}/gridlens-tables/{name}-{RULES}-{key}"
    if not is_written(spark, path):
        # Written aside and renamed, so that another job that builds the same table never reads half of it.
        own = f"{path}-{uuid.uuid4().hex}"
        build().write.parquet(own)
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        fs = hadoop.Path(own).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hadoop.Path(path)) or not fs.rename(hadoop.Path(own), hadoop.Path(path)):
            return spark.read.parquet(own)
    return spark.read.parquet(path)


def clean_plan(spark: SparkSession, root: str) -> DataFrame:
    """The clean readings as a plan over the landed table (no written table)."""
    return readings.clean_readings(read_table(spark, root, "minute_readings"))


def minute_tables(spark: SparkSession, root: str) -> MinuteTables:
    """The written clean readings and hourly rollup of the landed minute readings.

    Files that have landed since the last call are merged into the dates that they touch.  Only when a
    file was changed or removed do the tables start anew, in a folder of their own.
    """
    ensure_measured_broadcasts(spark)
    path = table_path(root, "minute_readings")
    landed = landed_files(spark, path)
    base, version = f"{checkpoint_root(spark).rstrip('/')}/gridlens-tables/minutes-{RULES}-{_digest([path])}", 0
    while True:
        tables = MinuteTables(f"{base}/{version}")
        record = dated_rows(spark, f"{tables.root}/_files")
        known = set() if record is None else {r["file"] for r in record.collect()}
        if known <= set(landed):
            break
        version += 1
    new = sorted(set(landed) - known)
    if new or not landed:  # reading a missing table tells what is missing
        rows = read_table(spark, root, "minute_readings")
        if known:
            rows = spark.read.schema(rows.schema).parquet(*[f.rsplit(":", 2)[0] for f in new])
        tables.merge(rows, _digest(new))
        spark.createDataFrame([(f,) for f in new], "file string").write.mode("append").parquet(f"{tables.root}/_files")
    return tables


def clean(spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Clean minute readings: one row per meter and instant, latest landing wins.  A range of days reads only those."""
    return minute_tables(spark, root).clean_table(spark, first_day, last_day)


def standardized(spark: SparkSession, root: str) -> DataFrame:
    """Typed minute readings, one row per landed row."""
    return readings.standardize_minute(read_table(spark, root, "minute_readings"))


def hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly series: the hourly export plus the hourly responses, without repeated rows."""
    parsed = payloads.parse_hourly_payloads(read_table(spark, root, "meter_payloads"))
    return readings.hourly_series(read_table(spark, root, "hourly_measures"), parsed)


def weather(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_weather(read_table(spark, root, "weather_observations"))


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_registry")


def hourly_temperature(spark: SparkSession, root: str) -> DataFrame:
    return readings.hourly_with_temperature(hourly(spark, root), weather(spark, root), registry(spark, root))


MODEL_TABLES = ["hourly_measures", "meter_payloads", "weather_observations", "meter_registry"]


def model_hours(spark: SparkSession, root: str) -> DataFrame:
    """One row per meter and hour with consumption and temperature (a written table)."""
    return materialized(spark, "model-hours", root, MODEL_TABLES,
                        lambda: readings.model_hours(hourly_temperature(spark, root)))


def end_of_hours(hours: DataFrame) -> str:
    """The instant at which the latest of the hours ends, as text."""
    latest = hours.agg(F.date_format(F.max("time") + F.expr("INTERVAL 1 HOUR"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    return latest or "1970-01-01 00:00:00"


def ended(hours: DataFrame, as_of: str) -> DataFrame:
    """The hours that are over at ``as_of``."""
    return hours.where(F.col("time") + F.expr("INTERVAL 1 HOUR") <= F.to_timestamp(F.lit(as_of)))


def assigned_hours(spark: SparkSession, root: str, day_end: int = 23, pooled: bool = False) -> DataFrame:
    """Model hours with their forecast interval (a written table: lags, labels and features all read it)."""
    def build() -> DataFrame:
        hours = model_hours(spark, root)
        return features.assign_interval(hours, features.time_intervals(hours, day_end, pooled))

    return materialized(spark, f"assigned-hours-{day_end}{'-pooled' * pooled}", root, MODEL_TABLES, build)


def rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of the clean readings (a written table)."""
    return minute_tables(spark, root).hourly_table(spark)


def unit_series(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_energy_series(read_table(spark, root, "unit_energy_payloads"))
