"""Landed service responses, flattened into rows.

The meter, weather and building services are collected elsewhere; here their
landed responses (one row per request, the JSON body as text) are exploded into
typed rows.  A body is usable only when it is a valid JSON array: error objects
and truncated text yield no rows, whatever the HTTP status says, and are
counted by the ``*_body_report`` functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.timeparse import nan_to_null, parse_date_text, parse_instant, parse_wall_clock
from gridlens.sources.tables import HOURLY_FIELDS, MEASURES_RAW

MINUTE_RECORD = T.ArrayType(T.StructType(
    [T.StructField("time", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in MEASURES_RAW]))

HOURLY_RECORD = T.ArrayType(T.StructType(
    [T.StructField("startTime", T.StringType()), T.StructField("endTime", T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in HOURLY_FIELDS]))

ENERGY_RECORD = T.ArrayType(T.StructType([
    T.StructField("Start", T.StringType()), T.StructField("Value", T.DoubleType())]))


def json_array(body: Column, schema: T.ArrayType) -> Column:
    """The body parsed as an array of records, NULL unless it is a valid JSON array.

    ``from_json`` would read an error object as a one-element array, so the
    text must also open with '['.  It would also ignore whatever follows the
    value that it reads; the body therefore stands as the only element of an
    array, and a field after that array is read only if the whole is valid.
    """
    whole = F.from_json(F.concat(F.lit('{"body":['), body, F.lit('],"end":1}')),
                        T.StructType([T.StructField("body", T.ArrayType(schema)), T.StructField("end", T.IntegerType())]))
    return F.when(F.ltrim(body).startswith("[") & (whole["end"] == 1) & (F.size(whole["body"]) == 1), whole["body"][0])


def parse_minute_payloads(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One raw reading row per record of each minute response, tagged with its meter.

    ``keep`` names request columns to carry along (e.g. ``fetched_at``).
    """
    p = payloads.filter(F.col("kind") == "minute").select(
        "request_id", "meter_id", *keep, json_array(F.col("body"), MINUTE_RECORD).alias("records"))
    rows = p.select("request_id", "meter_id", *keep, F.posexplode("records").alias("record_index", "r"))
    return rows.select(*keep,
        "request_id",
        F.col("record_index").cast("int").alias("record_index"),
        "meter_id",
        F.col("r.time").alias("time"),
        parse_instant(F.col("r.time")).alias("timestamp_utc"),
        *[nan_to_null(F.col(f"r.{m}")).alias(m) for m in MEASURES_RAW],
    )


def parse_hourly_payloads(payloads: DataFrame) -> DataFrame:
    """One hourly register row per record of each 7-day hourly response."""
    p = payloads.filter(F.col("kind") == "hourly").select(
        "request_id", "meter_id", json_array(F.col("body"), HOURLY_RECORD).alias("records"))
    rows = p.select("request_id", "meter_id", F.posexplode("records").alias("record_index", "r"))
    return rows.select(
        "request_id",
        F.col("record_index").cast("int").alias("record_index"),
        "meter_id",
        parse_instant(F.col("r.startTime")).alias("startTime"),
        parse_instant(F.col("r.endTime")).alias("endTime"),
        *[nan_to_null(F.col(f"r.{f}")).alias(f) for f in HOURLY_FIELDS],
    )


def payload_body_report(payloads: DataFrame, kind: str) -> DataFrame:
    """Requests of one kind whose body is unusable, counted per HTTP status."""
    schema = MINUTE_RECORD if kind == "minute" else HOURLY_RECORD
    p = payloads.filter(F.col("kind") == kind)
    bad = p.filter(json_array(F.col("body"), schema).isNull())
    return bad.groupBy("http_status").agg(F.count(F.lit(1)).alias("unusable_requests"))


def parse_weather(observations: DataFrame) -> DataFrame:
    """One air temperature per station and parseable observation time.

    The reading is the first observation's value; later elements are ignored
    even when the first is NULL.  Repeated times stay separate rows.
    """
    first = F.get(F.col("observations"), 0)
    return (observations
            .select("station_id", parse_instant(F.col("referenceTime")).alias("time"),
                    nan_to_null(first.getField("value")).alias("air_temperature"))
            .filter(F.col("time").isNotNull()))


def local_midnight(date_text: Column) -> Column:
    """00:00 wall-clock time of a 'YYYY-MM-DD' text, NULL when invalid."""
    return parse_date_text(date_text).cast("timestamp_ntz")


def parse_energy_series(payloads: DataFrame) -> DataFrame:
    """Unit series: one value per unit endpoint and hour, in UTC and wall-clock time.

    Elements are kept only inside their request's local-date window
    ``[date_from, date_to)`` so that adjacent windows do not overlap; when an
    hour is still repeated, the latest fetch (then the greatest request id) wins.
    """
    p = payloads.select("request_id", "data_href", "fetched_at",
                        local_midnight(F.col("date_from")).alias("_lo"),
                        local_midnight(F.col("date_to")).alias("_hi"),
                        json_array(F.col("body"), ENERGY_RECORD).alias("records"))
    e = p.select("request_id", "data_href", "fetched_at", "_lo", "_hi", F.explode("records").alias("r"))
    e = e.select("request_id", "data_href", "fetched_at", "_lo", "_hi",
                 parse_instant(F.col("r.Start")).alias("start_utc"),
                 parse_wall_clock(F.col("r.Start")).alias("start_local"),
                 nan_to_null(F.col("r.Value")).alias("value"))
    e = e.filter(F.col("start_utc").isNotNull() & F.col("start_local").isNotNull()
                 & (F.col("start_local") >= F.col("_lo")) & (F.col("start_local") < F.col("_hi")))
    # One row per (endpoint, instant): partial aggregation keeps the shuffle to one row per key and map task.
    best = e.groupBy("data_href", "start_utc").agg(
        F.max(F.struct("fetched_at", "request_id", "start_local", "value")).alias("b"))
    return best.select("data_href", "start_utc", F.col("b.start_local").alias("start_local"),
                       F.col("b.value").alias("value"), F.col("b.request_id").alias("request_id"))


def energy_body_report(payloads: DataFrame) -> DataFrame:
    """Skipped bodies and dropped timestamps of the energy responses, one row."""
    p = payloads.select(json_array(F.col("body"), ENERGY_RECORD).alias("records"))
    bad_starts = F.size(F.filter("records", lambda r: parse_wall_clock(r["Start"]).isNull()))
    return p.agg(F.count_if(F.col("records").isNull()).alias("skipped_bodies"),
                 F.coalesce(F.sum(F.when(F.col("records").isNotNull(), bad_starts)), F.lit(0))
                 .cast("bigint").alias("dropped_timestamps"))
