"""What the data collection still owes: open gaps of meters, and requests without a usable response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators.segments import GAP_MINUTES
from gridlens.sources.payloads import json_array, local_midnight


def open_gaps(standardized: DataFrame, as_of: str | None = None, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """Meters whose latest reading known at ``as_of`` (default: the newest reading of all) is over ``gap_minutes`` old.

    A reading is known from its first landing on, so later deliveries don't change an earlier answer.
    ``standardized`` has one row for each landing.
    """
    t = F.to_timestamp(F.lit(as_of)) if as_of else standardized.agg(F.max("timestamp_utc")).scalar()
    known = F.when((F.col("timestamp_utc") <= t) & (F.col("received_at") <= t), F.col("timestamp_utc"))
    last = standardized.groupBy("meter_id").agg(F.max(known).alias("gap_start"))
    minutes = (F.unix_micros(t) - F.unix_micros("gap_start")) / 60_000_000
    return last.select("meter_id", "gap_start", minutes.alias("gap_minutes")).where(F.col("gap_minutes") > gap_minutes)


def retry_plan(meter_payloads: DataFrame, unit_payloads: DataFrame) -> DataFrame:
    """The request windows that no usable response has landed for, with their attempts and the last outcome.

    A response is usable when its body is a valid JSON array, whatever its status; one of them settles
    the window, before or after failures.
    """
    usable = json_array(F.col("body"), T.ArrayType(T.StringType())).isNotNull().alias("usable")
    last = F.struct("fetched_at", "request_id", F.col("http_status").cast("int").alias("http_status")).alias("last")
    meters = meter_payloads.select(F.col("kind").alias("source"), F.col("meter_id").alias("target"), F.col("window_start").cast("timestamp_ntz"),
                                   F.col("window_end").cast("timestamp_ntz"), usable, last)
    units = unit_payloads.select(F.lit("unit").alias("source"), F.col("data_href").alias("target"), local_midnight(F.col("date_from")).alias("window_start"),
                                 local_midnight(F.col("date_to")).alias("window_end"), usable, last)
    windows = meters.unionByName(units).groupBy("source", "target", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("usable").alias("settled"), F.max("last").alias("last"))
    return windows.where(~F.col("settled")).select("source", "target", "window_start", "window_end", "attempts",
                                                   F.col("last.http_status").alias("last_status"), F.col("last.fetched_at").alias("last_fetched_at"))
