"""Variability, spike flags and segments: hand-worked cases."""
import datetime as dt

from pyspark.sql import functions as F

from gridlens.operators import anomalies, segments, variability

T0 = dt.datetime(2026, 3, 2)


def test_population_variability_and_zero_mean(spark):
    vals = [("a", v) for v in (2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0, None)] + [("z", 0.0), ("z", 0.0), ("n", None)]
    df = spark.createDataFrame(vals, "data_href string, value double")
    got = {r.data_href: r for r in variability.variability(df).collect()}
    assert (got["a"].std_dev, got["a"].mean, got["a"].coeff_var) == (2.0, 5.0, 0.4)
    assert (got["z"].std_dev, got["z"].mean, got["z"].coeff_var) == (0.0, 0.0, None)
    assert "n" not in got


def test_rolling_by_time_and_rows(spark):
    df = spark.createDataFrame([("h", T0 + dt.timedelta(hours=k), v) for k, v in enumerate([1.0, 2.0, 4.0, 8.0])],
                               "data_href string, t timestamp, value double").withColumn("t", F.col("t").cast("timestamp_ntz"))
    by_time = variability.rolling_by_time(df, ["data_href"], "t", "value", 7200).orderBy("t").collect()
    assert [r.rolling_mean for r in by_time] == [1.0, 1.5, 3.0, 6.0]
    assert by_time[0].rolling_std is None
    by_rows = variability.rolling_by_rows(df, ["data_href"], "t", "value", 2).orderBy("t").collect()
    assert [r.rolling_mean for r in by_rows] == [None, 1.5, 3.0, 6.0]


def test_last_complete_week(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 24) + dt.timedelta(days=d),) for d in range(14)], "t timestamp")
    df = df.withColumn("start_local", F.col("t").cast("timestamp_ntz"))
    sunday = variability.last_complete_week(df, "2025-04-06").select("week_start").distinct().collect()
    monday = variability.last_complete_week(df, "2025-04-07")
    assert [r.week_start for r in sunday] == [dt.date(2025, 3, 24)]
    assert monday.count() == 7 and monday.first().week_start == dt.date(2025, 3, 31)


def _clean(spark, values):
    return spark.createDataFrame([("m", T0 + dt.timedelta(minutes=k), v) for k, v in enumerate(values)],
                                 "meter_id string, timestamp_utc timestamp, active_power_W double")


def test_five_row_frame_never_flags_and_long_frame_catches_a_spike(spark):
    flags = anomalies.spike_flags(_clean(spark, [0.0, 0.0, 0.0, 0.0, 1_000_000.0]))
    assert flags.filter("anomaly_mild or anomaly_extreme").count() == 0
    flat = [10.0 + (k % 3) for k in range(40)] + [500.0]
    f2 = anomalies.spike_flags(_clean(spark, flat)).orderBy("timestamp_utc").collect()
    assert f2[-1].is_spike and not f2[0].is_spike and sum(r.is_spike for r in f2) == 1


def test_daily_p95_interpolates(spark):
    out = anomalies.daily_p95_outliers(_clean(spark, [1.0, 2.0, 4.0, 8.0])).collect()
    assert [(r.power, round(r.p95, 6)) for r in out] == [(8.0, 7.4)]


def test_segments_split_after_ninety_minutes(spark):
    times = [T0, T0 + dt.timedelta(minutes=90), T0 + dt.timedelta(minutes=181)]
    s = spark.createDataFrame([("m", t, t, 1.0) for t in times], "meter_id string, time timestamp, startTime timestamp, import double")
    seg = segments.continuous_segments(s, 1).orderBy("time").collect()
    assert [r.segment_id for r in seg] == [1, 1, 2]
    assert [r.segment_rows for r in seg] == [2, 2, 1]
    gaps = segments.gap_report(s).first()
    assert (gaps.n_rows, gaps.gap_count) == (3, 1)
    assert abs(gaps.largest_gap_hours - 91 / 60) < 1e-9
    big = segments.largest_segment(segments.continuous_segments(s, 1))
    assert big.count() == 2
