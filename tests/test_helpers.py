"""Selection, union, standardisation and CSV round trips."""
import datetime as dt
import os
import tempfile

from gridlens.operators import quality, readings
from gridlens.sources import csvfiles, writers

T0 = dt.datetime(2026, 3, 2)


def test_select_ranges_and_append(spark):
    df = spark.createDataFrame([("a", T0 + dt.timedelta(hours=h), float(h)) for h in range(30)] + [("b", T0, 1.0), ("c", None, 2.0)],
                               "meter_id string, ts timestamp, x double")
    assert readings.select_meters(df, ["a", "c"]).count() == 31
    assert readings.select_meters(df, "b").count() == 1
    assert readings.time_range(df, "ts", "2026-03-02 00:00:00", "2026-03-02 05:00:00").count() == 6  # a 0-4 and b
    assert readings.trailing_window(df, "ts", "2026-03-03 05:00:00", 24).count() == 25
    both = readings.append_readings(df, df.select("meter_id", "x"))
    assert both.count() == 64 and both.filter("ts is null").count() == 33
    m = readings.distinct_meters(df).collect()
    assert sorted(r.meter_id for r in m) == ["a", "b", "c"] and {r.n_meters for r in m} == {3}


def test_standardize_keeps_rows_and_renames(spark):
    raw = spark.createDataFrame([("2026-03-02T10:00:00Z", float("nan"), "m", 1.0), ("bad", 2.0, "m", 1.0)],
                                "time string, a double, meter_id string, extra double")
    out = readings.standardize(raw, {"time": "timestamp_utc", "a": "active_power_W", "meter_id": "meter_id",
                                     "missing": "never"}, time_columns=("time",)).collect()
    assert [tuple(r) for r in out] == [(dt.datetime(2026, 3, 2, 10), None, "m"), (None, 2.0, "m")]


def test_minute_csv_round_trip(spark):
    # Made-up minute rows, written with ';' as the minute export does.
    rows = [("2026-03-02T10:00:00.000Z", 1.0, 0.0, 2.0, 0.0, 10.0, 11.0, 12.0, 230.0, 231.0, 232.0, "m1"),
            ("2026-03-02 10:01:00", None, 0.0, 2.5, 0.0, 10.0, 11.0, 12.0, 230.0, 231.0, 232.0, "m1")]
    df = spark.createDataFrame(rows, csvfiles.MINUTE_CSV)
    path = os.path.join(tempfile.mkdtemp(prefix="gridlens-test-"), "minutes")
    writers.write_csv(df, path, sep=";")
    back = csvfiles.read_readings_csv(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_timeline_indexes_per_type_and_meter(spark):
    s = spark.createDataFrame([("m", T0 + dt.timedelta(hours=h), None if h in (0, 3) else 1.0) for h in (0, 2, 3)],
                              "meter_id string, time timestamp, import double")
    t = quality.anomaly_timeline(quality.detect_all(s)).collect()
    got = sorted((r["anomaly_type"], r["index"], r["type_count"]) for r in t)
    assert got == [("missing_hour", 0, 1), ("null_value", 0, 2), ("null_value", 1, 2)]
