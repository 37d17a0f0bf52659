"""Forecaster features, warnings and alerts: hand-worked cases."""
import datetime as dt

from pyspark.sql import functions as F

from gridlens.operators import decompose, features, forecast

T0 = dt.datetime(2026, 3, 2)


def _hours(spark, profile, days=2):
    rows = [("m", T0 + dt.timedelta(days=d, hours=h), h, profile[h], 1.0) for d in range(days) for h in range(24)]
    return spark.createDataFrame(rows, "meter_id string, time timestamp, hour int, import double, air_temperature double")


def test_intervals_from_strict_valleys_and_assignment(spark):
    prof = [10.0] * 24
    prof[5], prof[14] = 1.0, 2.0
    hours = _hours(spark, prof)
    iv = features.time_intervals(hours).orderBy("interval_id").collect()
    assert [(r.start, r.end, r.label) for r in iv] == [(0, 5, "Interval 1"), (5, 14, "Interval 2"), (14, 23, "Interval 3")]
    assigned = features.assign_interval(hours, features.time_intervals(hours))
    assert assigned.filter(F.col("hour") == 23).count() == 0
    assert assigned.count() == 2 * 23


def test_threshold_is_the_median(spark):
    rows = [("m", T0 + dt.timedelta(hours=k), k, v, None) for k, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    hours = spark.createDataFrame(rows, "meter_id string, time timestamp, hour int, import double, air_temperature double")
    split = features.base_peak_split(hours, features.base_thresholds(hours)).orderBy("time").collect()
    assert [r.threshold for r in split] == [2.5] * 4
    assert [r.peak_amount for r in split] == [0.0, 0.0, 0.5, 7.5]


def test_pooled_intervals_and_threshold_cover_all_meters(spark):
    rows = [(m, T0 + dt.timedelta(hours=h), h, v - (h == at) * 9.0, None) for m, v, at in (("a", 10.0, 5), ("b", 20.0, 14)) for h in range(24)]
    hours = spark.createDataFrame(rows, "meter_id string, time timestamp, hour int, import double, air_temperature double")
    found = features.time_intervals(hours, pooled=True).orderBy("meter_id", "start").collect()
    assert [(r.meter_id, r.start, r.end) for r in found] == [(m, *x) for m in "ab" for x in ((0, 5), (5, 14), (14, 23))]
    assert [(r.start, r.end) for r in features.time_intervals(hours).filter("meter_id = 'a'").orderBy("start").collect()] == [(0, 5), (5, 23)]
    assert {r.meter_id: r.threshold for r in features.base_thresholds(hours, pooled=True).collect()} == {"a": 10.5, "b": 10.5}


def test_lags_count_rows_not_hours(spark):
    hours = _hours(spark, [float(h) for h in range(24)], days=3)
    assigned = features.assign_interval(hours, features.time_intervals(hours))
    lags = features.lag_features(assigned).orderBy("time").collect()
    # Hour 23 is dropped, so 24 rows back from 10:00 on day 2 is 09:00 on day 1.
    row = [r for r in lags if r.time == T0 + dt.timedelta(days=1, hours=10)][0]
    assert row.lag1_import == 9.0


def test_warnings_keep_lead_time_and_interval(spark):
    scored = spark.createDataFrame(
        [("m", 0, 5, 14, 1.0, 2.0, 11.9, 3.0), ("m", 1, 5, 14, 1.0, 2.0, 10.9, 3.0)],
        "meter_id string, interval_id int, start int, end int, threshold double, predicted_amount double, "
        "predicted_hour double, predicted_total double")
    iv = spark.createDataFrame([("m", 0, "Interval 1"), ("m", 1, "Interval 2")], "meter_id string, interval_id int, label string")
    got = {r.label: r.minutes_until_peak for r in forecast.peak_warnings(scored, iv, "2026-03-02 10:30:00").collect()}
    assert got == {"Interval 1": 30, "Interval 2": 1410}
    later = forecast.peak_warnings(scored, iv, "2026-03-02 10:31:00").collect()
    assert [r.label for r in later] == ["Interval 2"]


def test_alerts_between_thirty_and_forty_five_minutes(spark):
    scored = spark.createDataFrame([("m", i, h, 1.0) for i, h in enumerate([10.75, 11.0, 11.25, 11.5])],
                                   "meter_id string, interval_id int, predicted_hour double, predicted_total double")
    got = sorted(r.predicted_hour for r in forecast.peak_alerts(scored, "2026-03-02 10:30:00").collect())
    assert got == [11.0, 11.25]


def test_holdout_split_is_repeatable(spark):
    days = spark.createDataFrame([("m", dt.date(2026, 1, 1) + dt.timedelta(days=d)) for d in range(400)],
                                 "meter_id string, date date")
    a = forecast.holdout_split(days, 42).orderBy("date").collect()
    b = forecast.holdout_split(days, 42).orderBy("date").collect()
    assert a == b
    n_test = sum(r.split == "test" for r in a)
    assert abs(n_test - 80) <= 3 * (0.16 * 400) ** 0.5 + 1
    chrono = forecast.holdout_split(days, 42, mode="chronological").filter("split = 'test'")
    assert chrono.agg(F.min("date")).first()[0] == dt.date(2026, 1, 1) + dt.timedelta(days=320)


def test_profile_extrema_plateau_and_decomposition(spark):
    prof = spark.createDataFrame([("m", h, v) for h, v in enumerate([0.0, 1.0, 1.0, 1.0, 1.0, 0.0] + [0.0] * 18)],
                                 "meter_id string, hour int, mean_value double")
    ext = decompose.profile_extrema(prof).collect()
    assert [(r.kind, r.hour) for r in ext] == [("peak", 2)]
    norm = spark.createDataFrame([("m", dt.date(2026, 3, 2), h, 0.5 if h < 12 else 1.0) for h in range(24)],
                                 "meter_id string, date date, hour int, value double")
    d = decompose.daily_decomposition(norm).first()
    assert (d.total_base_load, d.total_peak_load, d.peak_load_hour) == (15.0, 3.0, 12)


def test_morphological_components_add_up(spark):
    rows = [("m", dt.date(2026, 3, 2), T0 + dt.timedelta(minutes=15 * k), float((k * 37) % 11)) for k in range(96)]
    rows += [("c", dt.date(2026, 3, 2), T0 + dt.timedelta(minutes=15 * k), 4.0) for k in range(96)]
    slots = spark.createDataFrame(rows, "meter_id string, date date, slot_start timestamp, power double")
    imfs = decompose.morphological_imfs(slots)
    bad = imfs.filter(F.abs(F.col("imf1") + F.col("imf2") + F.col("imf3") + F.col("residual") - F.col("power")) > 1e-9)
    assert bad.count() == 0
    const = imfs.filter("meter_id = 'c'").agg(F.max(F.abs("imf1")), F.max(F.abs("imf2")), F.max(F.abs("imf3"))).first()
    assert tuple(const) == (0.0, 0.0, 0.0)
