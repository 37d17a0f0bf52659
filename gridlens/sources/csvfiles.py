"""Headed CSV exports of meter readings: ';' for minute data, ',' for hourly data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridlens.sources.tables import HOURLY_FIELDS, MEASURES_RAW
from gridlens.session import ensure_utc

MINUTE_CSV = T.StructType([T.StructField("time", T.StringType())]
                          + [T.StructField(m, T.DoubleType()) for m in MEASURES_RAW]
                          + [T.StructField("meter_id", T.StringType())])

HOURLY_CSV = T.StructType([T.StructField("startTime", T.StringType()), T.StructField("endTime", T.StringType())]
                          + [T.StructField(f, T.DoubleType()) for f in HOURLY_FIELDS]
                          + [T.StructField("meter_id", T.StringType())])


def read_readings_csv(spark: SparkSession, path: str, schema: T.StructType = MINUTE_CSV, sep: str = ";") -> DataFrame:
    """Read headed reading files with a declared schema; unparseable numbers become NULL."""
    ensure_utc(spark)
    return spark.read.schema(schema).option("header", True).option("sep", sep).option("mode", "PERMISSIVE").csv(path)


def read_hourly_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    return read_readings_csv(spark, path, HOURLY_CSV, sep)
