"""Clean readings, as-of temperature and resampling."""
import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from gridlens.operators import readings
from gridlens.sources.tables import MINUTE_READINGS

T0 = dt.datetime(2026, 3, 2)


def _raw(spark, rows):
    full = [(m, t, a, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, rec, b) for m, t, a, rec, b in rows]
    return spark.createDataFrame(full, MINUTE_READINGS)


def test_latest_landing_wins_and_bad_times_are_dropped(spark):
    raw = _raw(spark, [
        ("m", "2026-03-02T10:00:00.000Z", 1.0, T0, 1),
        ("m", "2026-03-02T11:00:00+01:00", 2.0, T0 + dt.timedelta(days=1), 2),   # same instant, later landing
        ("m", "2026-03-02 10:00:00", 3.0, T0 + dt.timedelta(days=1), 1),          # same instant, lower batch
        ("m", "NaT", 4.0, T0, 1),
        ("m", "2026-03-02T10:01:00Z", float("nan"), T0, 1),
    ])
    std = readings.standardize_minute(raw)
    assert std.count() == 5
    assert readings.unparseable_time_count(std).first()[0] == 1
    clean = readings.clean_readings(raw).orderBy("timestamp_utc").collect()
    assert [(r.timestamp_utc, r.active_power_W, r.batch_id) for r in clean] == [
        (dt.datetime(2026, 3, 2, 10, 0), 2.0, 2), (dt.datetime(2026, 3, 2, 10, 1), None, 1)]


def test_asof_temperature_is_backward_and_keeps_matched_nulls(spark):
    weather = spark.createDataFrame(
        [("s", T0 + dt.timedelta(hours=1), 5.0), ("s", T0 + dt.timedelta(hours=3), None),
         ("s", T0 + dt.timedelta(hours=3), None)], "station_id string, time timestamp, air_temperature double")
    reg = spark.createDataFrame([("m", "s")], "meter_id string, station_id string")
    clean = spark.createDataFrame([("m", T0 + dt.timedelta(hours=h)) for h in range(4)] + [("x", T0)],
                                  "meter_id string, timestamp_utc timestamp")
    got = readings.asof_temperature(clean, weather, reg).orderBy("meter_id", "timestamp_utc").collect()
    assert [r.air_temperature for r in got] == [None, 5.0, 5.0, None, None]


def test_asof_temperature_matches_pandas_merge_asof(spark):
    rnd = random.Random(1)
    w = sorted({(T0 + dt.timedelta(minutes=rnd.randrange(0, 5000))) for _ in range(60)})
    wt = [(t, None if rnd.random() < 0.1 else round(rnd.uniform(-5, 5), 1)) for t in w]
    c = sorted({(T0 + dt.timedelta(minutes=rnd.randrange(-100, 9000))) for _ in range(400)})
    weather = spark.createDataFrame([("s", t, v) for t, v in wt], "station_id string, time timestamp, air_temperature double")
    reg = spark.createDataFrame([("m", "s")], "meter_id string, station_id string")
    clean = spark.createDataFrame([("m", t) for t in c], "meter_id string, timestamp_utc timestamp")
    got = [r.air_temperature for r in readings.asof_temperature(clean, weather, reg).orderBy("timestamp_utc").collect()]
    want = pd.merge_asof(pd.DataFrame({"t": c}), pd.DataFrame({"t": [t for t, _ in wt], "v": [v for _, v in wt]}),
                         on="t", direction="backward")["v"].tolist()
    assert [None if x is None or x != x else x for x in want] == got


def test_resample_grid_is_dense_and_full_days_need_every_slot(spark):
    rows = [("m", T0 + dt.timedelta(minutes=15 * k + 3), float(k)) for k in range(96) if k != 50]
    rows += [("m", T0 + dt.timedelta(days=1, minutes=15 * k + 1), 1.0) for k in range(96)]
    clean = spark.createDataFrame(rows, "meter_id string, timestamp_utc timestamp, active_power_W double")
    r = readings.resample_mean(clean)
    assert r.count() == 192
    assert r.filter(F.col("power").isNull()).count() == 1
    full = readings.full_slot_days(r)
    assert [x.date for x in full.select("date").distinct().collect()] == [dt.date(2026, 3, 3)]
