"""Readings: from landed records to the clean minute table and the hourly series.

* ``standardize_minute`` types and renames raw minute records, one row per
  input row (duplicates kept, unparseable times NULL).
* ``clean_readings`` is the upsert result: one row per (meter, instant), the
  latest landing winning.  The shuffle is spread over dates and instants, even
  when one meter dominates.
* ``hourly_series`` merges the hourly export with the hourly responses.
* ``model_hours`` is the forecaster's input, one row per meter and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import hour_floor, slot_start
from gridlens.functions.timeparse import nan_to_null, parse_instant
from gridlens.operators import ordered
from gridlens.sources.tables import HOURLY_FIELDS, MEASURES_RAW

# Raw minute field -> clean column name (units unchanged: W, VAr, mA, V as delivered).
MINUTE_RENAMES = {
    "a": "active_power_W",
    "an": "active_power_neg_W",
    "rp": "reactive_power_VAr",
    "rn": "reactive_power_neg_VAr",
    "i1": "phase1_current_A",
    "i2": "phase2_current_A",
    "i3": "phase3_current_A",
    "u1": "phase1_voltage_V",
    "u2": "phase2_voltage_V",
    "u3": "phase3_voltage_V",
}
CLEAN_MEASURES = list(MINUTE_RENAMES.values())
CLEAN_COLUMNS = ["meter_id", "timestamp_utc", *CLEAN_MEASURES, "received_at", "batch_id"]

HOURLY_SOURCE_COLUMNS = ["meter_id", "startTime", "endTime", *HOURLY_FIELDS]


def standardize_minute(raw: DataFrame, time_col: str = "time") -> DataFrame:
    """Typed, renamed minute readings; one output row per input row."""
    return raw.select(
        "meter_id",
        parse_instant(F.col(time_col)).alias("timestamp_utc"),
        *[nan_to_null(F.col(src)).alias(dst) for src, dst in MINUTE_RENAMES.items()],
        "received_at",
        F.col("batch_id").cast("bigint").alias("batch_id"),
    )


def unparseable_time_count(standardized: DataFrame) -> DataFrame:
    """How many standardized rows carry no parseable time (one row)."""
    return standardized.agg(F.count_if(F.col("timestamp_utc").isNull()).alias("unparseable_times"))


def without_time(raw: DataFrame, time_col: str = "time") -> DataFrame:
    """The landed records, unchanged, whose time can't be parsed; the clean table leaves them out."""
    return raw.where(parse_instant(F.col(time_col)).isNull())


def latest_by_date(standardized: DataFrame, parts: int = 8) -> DataFrame:
    """One row per (meter, instant) with its UTC ``date``: greatest received_at, then greatest batch_id.

    Rows still tied are whole-row copies, so taking the maximal struct is exact
    and independent of batch order.  Rows without a time are left out.

    Every row is shuffled once, before anything is sorted or compared, and each date is dealt over
    ``parts`` tasks.  The result can be written by date as it lies: at most ``parts`` files for each.
    """
    dealt = standardized.select("*", F.to_date("timestamp_utc").alias("date"), F.pmod(F.xxhash64("meter_id", "timestamp_utc"), F.lit(parts)).alias("_part"))
    best = dealt.repartition("date", "_part").groupBy("date", "_part", "meter_id", "timestamp_utc").agg(
        F.max(F.struct("received_at", "batch_id", *CLEAN_MEASURES)).alias("b"))
    best = best.filter(F.col("timestamp_utc").isNotNull())
    return best.select("meter_id", "timestamp_utc", *[F.col(f"b.{m}").alias(m) for m in CLEAN_MEASURES],
                       F.col("b.received_at").alias("received_at"), F.col("b.batch_id").alias("batch_id"), "date")


def latest_landing(standardized: DataFrame) -> DataFrame:
    """The rows of ``latest_by_date`` without their date."""
    return latest_by_date(standardized).select(*CLEAN_COLUMNS)


def clean_readings(raw: DataFrame) -> DataFrame:
    """The clean readings table computed from the whole landed minute table."""
    return latest_landing(standardize_minute(raw))


def hourly_series(hourly: DataFrame, payload_rows: DataFrame | None = None) -> DataFrame:
    """Hourly register rows of every meter, without repeated rows, with their hour.

    ``payload_rows`` are parsed hourly responses (extra columns are ignored).
    Rows equal in all ten source columns count once; ``time`` is the start
    truncated to the UTC hour.
    """
    base = hourly.select("meter_id", "startTime", "endTime", *[nan_to_null(F.col(f)).alias(f) for f in HOURLY_FIELDS])
    if payload_rows is not None:
        base = base.unionByName(payload_rows.select(*HOURLY_SOURCE_COLUMNS))
    return (base.filter(F.col("startTime").isNotNull())
            .dropDuplicates(HOURLY_SOURCE_COLUMNS)
            .withColumn("time", hour_floor("startTime")))


def hourly_with_temperature(series: DataFrame, weather: DataFrame, registry: DataFrame) -> DataFrame:
    """Each hourly row with the temperature observed at exactly its hour at the meter's station.

    A left join on (station, time): repeated weather times repeat the hourly
    row; no match (or an unregistered meter) leaves the temperature NULL.
    """
    stations = registry.select("meter_id", "station_id")
    w = weather.select(F.col("station_id").alias("_st"), F.col("time").alias("_wt"), "air_temperature")
    s = series.join(stations, "meter_id", "left")
    out = s.join(w, (s["station_id"] == w["_st"]) & (s["time"] == w["_wt"]), "left")
    return out.select(*HOURLY_SOURCE_COLUMNS, "time", "air_temperature")


def model_hours(with_temperature: DataFrame) -> DataFrame:
    """One row per (meter, hour) with consumption and air temperature.

    ``import`` comes from the row with the greatest start, then the greatest
    import (NULL last); the temperature is the mean over the key's rows.
    """
    rank = F.struct(F.col("startTime"), F.col("import").isNotNull(), F.col("import"))
    g = with_temperature.groupBy("meter_id", "time").agg(
        F.max_by(F.col("import"), rank).alias("import"),
        F.avg("air_temperature").alias("air_temperature"))
    return g.select("meter_id", "time", F.hour("time").alias("hour"), "import", "air_temperature")


def hourly_rollup(clean: DataFrame, ts: str = "timestamp_utc",
                  measures: Sequence[str] = ("active_power_W", "reactive_power_VAr")) -> DataFrame:
    """Hourly means of ``measures`` per meter; hours without readings stay absent."""
    return clean.groupBy("meter_id", hour_floor(ts).alias("time")).agg(
        *[F.avg(m).alias(m) for m in measures], F.count(F.lit(1)).alias("n_readings"))


def resample_mean(clean: DataFrame, step_seconds: int = 900, value: str = "active_power_W",
                  ts: str = "timestamp_utc") -> DataFrame:
    """Mean per fixed slot on a dense grid per meter; empty slots are NULL rows.

    The grid is generated per meter and day (a day never holds more than
    86400 / step slots), then left-joined to the slot means.
    """
    step = step_seconds * 1_000_000
    slots = clean.select("meter_id", slot_start(ts, step_seconds).alias("slot_start"), F.col(value).alias("_v"))
    means = slots.groupBy("meter_id", "slot_start").agg(F.avg("_v").alias("power"))
    span = means.groupBy("meter_id").agg(F.min("slot_start").alias("_lo"), F.max("slot_start").alias("_hi"))
    days = span.select("meter_id", "_lo", "_hi",
                       F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"))).alias("_day"))
    per_day = 86400 // step_seconds
    grid = days.select("meter_id", "_lo", "_hi", F.unix_micros(F.col("_day").cast("timestamp")).alias("_d"),
                       F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))).alias("_k"))
    grid = (grid.select("meter_id", F.timestamp_micros(F.col("_d") + F.col("_k").cast("bigint") * step).alias("slot_start"), "_lo", "_hi")
            .filter((F.col("slot_start") >= F.col("_lo")) & (F.col("slot_start") <= F.col("_hi")))
            .drop("_lo", "_hi"))
    return grid.join(means, ["meter_id", "slot_start"], "left").select("meter_id", "slot_start", "power")


def full_slot_days(resampled: DataFrame, step_seconds: int = 900) -> DataFrame:
    """Slots of the meter-days whose every slot holds a value."""
    per_day = 86400 // step_seconds
    r = resampled.withColumn("date", F.to_date("slot_start"))
    w = r.groupBy("meter_id", "date").agg(F.count("power").alias("_n")).filter(F.col("_n") == per_day)
    return r.join(w.select("meter_id", "date"), ["meter_id", "date"], "left_semi") \
        .select("meter_id", "date", "slot_start", "power")


def asof_temperature(clean: DataFrame, weather: DataFrame, registry: DataFrame,
                     ts: str = "timestamp_utc") -> DataFrame:
    """Attach the latest temperature observed at or before each reading at its meter's station.

    Backward as-of join without tolerance.  Weather is first reduced to one
    value per (station, time) (mean of the non-null values, so a NULL match
    stays NULL); each observation is valid until the station's next one.
    Closed validity ranges are cut at time-bucket boundaries, making the join
    an equi-join on (station, bucket) plus a range test, never a nested loop.

    Ranges are cut per hour, so that one busy station does not put a whole day
    of readings into one task; whether a side is broadcast is left to Spark's
    own size check.  Stations of meters, and the open range after a station's last
    observation, are one row each and join with the readings dealt over many keys.
    """
    obs = weather.groupBy("station_id", "time").agg(F.avg("air_temperature").alias("air_temperature"))
    nxt = F.lead("time").over(Window.partitionBy("station_id").orderBy("time"))
    ranges = obs.select(F.col("station_id").alias("_rst"), F.col("time").alias("_from"), nxt.alias("_to"),
                        F.col("air_temperature").alias("_closed_t"))

    closed = ranges.filter(F.col("_to").isNotNull()).select(
        "_rst", "_from", "_to", "_closed_t",
        F.explode(F.sequence(F.date_trunc("hour", "_from"),
                             F.date_trunc("hour", F.col("_to") - F.expr("INTERVAL 1 MICROSECOND")),
                             F.expr("INTERVAL 1 HOUR"))).alias("_rbkt"))
    last = ranges.filter(F.col("_to").isNull()).select(
        F.col("_rst").alias("_station"), F.col("_from").alias("_lfrom"), F.col("_closed_t").alias("_open_t"))
    stations = registry.select("meter_id", F.col("station_id").alias("_station"))
    c = ordered.join_per_series(clean, stations, ["meter_id"], ts).withColumn("_bkt", F.date_trunc("hour", ts))
    cond = ((c["_station"] == closed["_rst"]) & (c["_bkt"] == closed["_rbkt"])
            & (c[ts] >= closed["_from"]) & (c[ts] < closed["_to"]))
    out = c.join(closed, cond, "left")
    out = ordered.join_per_series(out, last, ["_station"], ts)
    temp = F.when(F.col("_from").isNotNull(), F.col("_closed_t")).when(F.col(ts) >= F.col("_lfrom"), F.col("_open_t"))
    return out.select(*clean.columns, temp.alias("air_temperature"))


def standardize(df: DataFrame, column_map: dict[str, str], keep: list[str] | None = None,
                time_columns: tuple[str, ...] = ()) -> DataFrame:
    """Keep the listed columns that exist, rename them and type them; no row is dropped.

    ``time_columns`` (source names) are parsed as instants; other numeric
    columns fold NaN into NULL.
    """
    keep = keep if keep is not None else list(column_map)
    cols = []
    for c in keep:
        if c not in df.columns:
            continue
        out = column_map.get(c, c)
        if c in time_columns:
            cols.append(parse_instant(F.col(c)).alias(out))
        elif dict(df.dtypes)[c] in ("double", "float"):
            cols.append(nan_to_null(F.col(c)).alias(out))
        else:
            cols.append(F.col(c).alias(out))
    return df.select(*cols)


def select_meters(df: DataFrame, meter_ids: list[str] | str, key: str = "meter_id") -> DataFrame:
    """Rows of one meter or of a list of meters (exact match)."""
    ids = [meter_ids] if isinstance(meter_ids, str) else list(meter_ids)
    return df.filter(F.col(key).isin(ids))


def time_range(df: DataFrame, ts: str, date_from: str, date_to: str) -> DataFrame:
    """Rows with ``date_from <= ts < date_to`` (half-open; NULL times excluded)."""
    return df.filter((F.col(ts) >= F.to_timestamp(F.lit(date_from))) & (F.col(ts) < F.to_timestamp(F.lit(date_to))))


def trailing_window(df: DataFrame, ts: str, as_of: str, hours: int = 24) -> DataFrame:
    """Rows of the last ``hours`` hours up to ``as_of`` (both ends included)."""
    t = F.to_timestamp(F.lit(as_of))
    return df.filter(F.col(ts).between(t - F.expr(f"INTERVAL {int(hours)} HOURS"), t))


def append_readings(first: DataFrame, *more: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates; columns missing on one side become NULL."""
    out = first
    for m in more:
        out = out.unionByName(m, allowMissingColumns=True)
    return out


def distinct_meters(df: DataFrame, key: str = "meter_id") -> DataFrame:
    """The distinct meter ids, each with the number of meters (one small aggregate)."""
    ids = df.select(key).distinct()
    return ids.select(key, ids.agg(F.count(F.lit(1))).scalar().alias("n_meters"))
