"""Declared schemas of the landed tables and a reader that applies them.

Schemas are declared, never inferred, so a drifting file fails loudly instead
of silently changing column types.  Only the columns a plan uses reach the
Parquet scan (Catalyst prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridlens.session import ensure_measured_broadcasts, ensure_utc

_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampType()

MEASURES_RAW = ["a", "an", "rp", "rn", "i1", "i2", "i3", "u1", "u2", "u3"]

MINUTE_READINGS = T.StructType(
    [T.StructField("meter_id", _S), T.StructField("time", _S)]
    + [T.StructField(m, _D) for m in MEASURES_RAW]
    + [T.StructField("received_at", _TS), T.StructField("batch_id", T.LongType())]
)

HOURLY_FIELDS = ["duration", "startMeasureImport", "endMeasureImport", "startMeasureExport",
                 "endMeasureExport", "import", "export"]

HOURLY_MEASURES = T.StructType(
    [T.StructField("meter_id", _S), T.StructField("startTime", _TS), T.StructField("endTime", _TS)]
    + [T.StructField(f, _D) for f in HOURLY_FIELDS]
)

OBSERVATION = T.StructType([
    T.StructField("value", _D), T.StructField("unit", _S), T.StructField("qualityCode", T.IntegerType()),
])

WEATHER_OBSERVATIONS = T.StructType([
    T.StructField("station_id", _S),
    T.StructField("referenceTime", _S),
    T.StructField("observations", T.ArrayType(OBSERVATION)),
])

METER_REGISTRY = T.StructType([
    T.StructField("meter_id", _S), T.StructField("name", _S), T.StructField("description", _S),
    T.StructField("unit_id", _S), T.StructField("station_id", _S), T.StructField("installed_at", _TS),
])

HREF = T.StructType([T.StructField("href", _S)])

DATASOURCE = T.StructType([
    T.StructField("type", _S),
    T.StructField("label", _S),
    T.StructField("links", T.StructType([T.StructField("data", HREF)])),
    T.StructField("available_data", T.StructType([
        T.StructField("date_from", _S), T.StructField("date_to", _S)])),
])

BUILDING_UNITS = T.StructType([
    T.StructField("unit_id", _S),
    T.StructField("response_unit_id", _S),
    T.StructField("pos", T.IntegerType()),
    T.StructField("name", _S),
    T.StructField("links", T.StructType([T.StructField("drilldown", HREF)])),
    T.StructField("datasources", T.ArrayType(DATASOURCE)),
    T.StructField("fetched_at", _TS),
])

UNIT_ENERGY_PAYLOADS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("data_href", _S),
    T.StructField("date_from", _S), T.StructField("date_to", _S),
    T.StructField("fetched_at", _TS), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", _S),
])

UNIT_CATALOG_FILES = T.StructType([T.StructField("path", _S), T.StructField("content", T.BinaryType())])

METER_PAYLOADS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("meter_id", _S), T.StructField("kind", _S),
    T.StructField("window_start", _TS), T.StructField("window_end", _TS), T.StructField("fetched_at", _TS),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", _S),
])

SCHEMAS: dict[str, T.StructType] = {
    "minute_readings": MINUTE_READINGS,
    "hourly_measures": HOURLY_MEASURES,
    "weather_observations": WEATHER_OBSERVATIONS,
    "meter_registry": METER_REGISTRY,
    "building_units": BUILDING_UNITS,
    "unit_energy_payloads": UNIT_ENERGY_PAYLOADS,
    "unit_catalog_files": UNIT_CATALOG_FILES,
    "meter_payloads": METER_PAYLOADS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    ensure_measured_broadcasts(ensure_utc(spark))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
