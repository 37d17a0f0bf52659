"""Gaps, retries, cross-checks, percentiles and reports by hand (all rows are made up, but for the tables of some tests)."""
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlens.operators import collection, comparisons, quality, sketches
from gridlens.plans import followup, hourly, minute, spikes, units
from gridlens.sources import payloads, writers

T0 = dt.datetime(2026, 3, 2)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_gaps_open_at_an_instant(spark):
    rows = [("a", 0, 1), ("a", 100, 250),  # known late, so at 200 the first reading is still the latest
            ("b", 110, 110), ("c", 109, 111), ("c", 500, 500), ("d", 300, 300), (None, 0, 0)]
    landed = spark.createDataFrame([(m, at(t), at(r)) for m, t, r in rows], "meter_id string, timestamp_utc timestamp, received_at timestamp")
    told = lambda as_of: sorted((r.meter_id or "", r.gap_minutes) for r in collection.open_gaps(landed, as_of).collect())
    assert told(str(at(200))) == [("", 200.0), ("a", 200.0), ("c", 91.0)]  # b's 90 minutes are none yet
    assert told(str(at(260))) == [("", 260.0), ("a", 160.0), ("b", 150.0), ("c", 151.0)]
    assert told(None) == [("", 500.0), ("a", 400.0), ("b", 390.0), ("d", 200.0)]


GOOD = ["[]", " [1]", '[{"a": "]"}]', '[{"Start": "x", "Value": null}, {}]']
BAD = ["", "{}", '{"error": "busy"}', "[{}", '[{"a": 1}]]', '[{"a": 1}]] garbage', "[1] [2]", '[1], [2]', '[1],"x":[2]', "null", '[{"a": "b}]', None]


@pytest.mark.parametrize("schema", [payloads.ENERGY_RECORD, payloads.MINUTE_RECORD])
def test_only_whole_arrays_are_bodies(spark, schema):
    bodies = spark.createDataFrame([(b,) for b in GOOD[:1] + GOOD[2:] + BAD], "body string")
    found = bodies.select("body", payloads.json_array(F.col("body"), schema).isNotNull().alias("ok")).collect()
    assert {r.body for r in found if r.ok} == {*GOOD[:1], *GOOD[2:]}


def test_windows_without_a_usable_response(spark):
    window = (at(0), at(60))
    meters = [(1, "m", "minute", *window, at(70), 503, "{}"), (2, "m", "minute", *window, at(80), 200, '[{"time"'),
              (3, "m", "hourly", *window, at(70), 500, "{}"), (4, "m", "hourly", *window, at(60), 500, "[]"),  # an earlier answer settles it
              (5, "n", "minute", *window, at(90), 200, "[1]]"), (6, "n", "minute", *window, at(90), 404, "")]
    asked = [(7, "u", "2026-03-02", "2026-03-09", at(5), 500, "{}"), (8, "u", "2026-03-02", "junk", at(6), 500, "{}"), (9, "v", "2026-03-02", "2026-03-09", at(5), 500, " []")]
    found = collection.retry_plan(
        spark.createDataFrame(meters, "request_id long, meter_id string, kind string, window_start timestamp, window_end timestamp, fetched_at timestamp, http_status int, body string"),
        spark.createDataFrame(asked, "request_id long, data_href string, date_from string, date_to string, fetched_at timestamp, http_status int, body string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("minute", "m", *window, 2, 200, at(80)), ("minute", "n", *window, 2, 404, at(90)),
         ("unit", "u", T0, dt.datetime(2026, 3, 9), 1, 500, at(5)), ("unit", "u", T0, None, 1, 500, at(6))], key=str)


def test_minute_and_hourly_energy_side_by_side(spark):
    rollup = [("a", at(0), 1000.0), ("a", at(60), 3000.0), ("a", at(120), None), ("a", at(1440), 500.0), ("b", at(0), 7.0)]
    hours = [("a", at(0), 2.0), ("a", at(60), 0.5), ("a", at(120), 9.0), ("a", at(180), None), ("a", at(1440), 0.0), ("c", at(0), 1.0), ("d", at(0), None)]
    found = comparisons.reconcile(spark.createDataFrame(rollup, "meter_id string, time timestamp, active_power_W double"),
                                  spark.createDataFrame(hours, "meter_id string, time timestamp, import double"))
    day, next_day = T0.date(), at(1440).date()
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("a", day, 2, 0, 1, 4.0, 2.5, 60.0), ("a", next_day, 1, 0, 0, 0.5, 0.0, None), ("b", day, 0, 1, 0, None, None, None), ("c", day, 0, 0, 1, None, None, None)]


def test_lines_of_daily_use_over_temperature(spark):
    days = {"line": [(1.0, 12.0), (3.0, 16.0), (5.0, 20.0)], "level": [(1.0, 4.0), (2.0, 4.0)], "same": [(0.1, 4.0), (0.1, 9.0)], "one": [(3.0, 4.0)],
            "bent": [(0.0, 0.0), (1.0, 3.0), (2.0, 0.0)]}
    rows = [(m, T0 + dt.timedelta(days=d, hours=h), y + (h - 1) * 0.5, x) for m, own in days.items() for d, (x, y) in enumerate(own) for h in range(3 - d % 2 * (m == "same"))]
    rows += [("line", T0 + dt.timedelta(days=9), None, 50.0), ("line", T0 + dt.timedelta(days=9), 99.0, None)]
    hours = spark.createDataFrame(rows, "meter_id string, time timestamp, import double, air_temperature double")
    near = lambda r: tuple(round(v, 9) + 0.0 if isinstance(v, float) else v for v in r)
    assert {near(r) for r in comparisons.temperature_response(hours).collect()} == {
        ("line", 3, 2.0, 10.0, 1.0), ("level", 2, 0.0, 4.0, None), ("same", 2, None, None, None), ("one", 1, None, None, None), ("bent", 3, 0.0, 1.0, 0.0)}


def test_percentiles_from_daily_sketches_stay_within_one_percent(spark):
    rows = spark.range(60_000).select(
        F.concat(F.lit("m"), F.col("id") % 3).alias("meter_id"), (F.pow(F.xxhash64("id") % 1000, F.lit(3)) + F.col("id") % 7).alias("active_power_W"),
        F.timestamp_seconds(F.lit(1_772_409_600) + F.col("id") * 20).alias("timestamp_utc")).cache()  # two weeks from a Monday on
    found = sketches.weekly_percentiles(sketches.daily_sketches(rows), followup.PERCENTILES).collect()
    assert len(found) == 8 and sum(r.n_values for r in found if r.level == "fleet") == 60_000
    values = {}
    for r in rows.withColumn("week", F.date_trunc("week", "timestamp_utc").cast("date")).collect():
        for key in ((r.meter_id, r.week), (None, r.week)):
            values.setdefault(key, []).append(r.active_power_W)
    for r in found:
        own = sorted(values[r.meter_id, r.week_start])
        for name, p in followup.PERCENTILES.items():
            first, last = own.index(r[name]) + 1, len(own) - own[::-1].index(r[name])
            assert first - 0.01 * len(own) - 1 <= p * len(own) <= last + 0.01 * len(own) + 1
        assert r.p25 <= r.p50 <= r.p75 <= r.p95


def test_report_rows_and_the_one_file_they_are_written_to(spark):
    hours = [(m, at(60 * h), None if h == 1 else -1.0 if h == 2 else 5.0) for m, n in (("a", 3), ("b", 9)) for h in range(n) if h != 4]
    series = spark.createDataFrame(hours, "meter_id string, time timestamp, import double")
    rows = quality.report_rows(quality.quality_by_meter(series), quality.detect_all(series), k=1)
    told = {tuple(r) for r in rows.collect()}
    assert told == {
        ("summary", None, "null_value", None, None, None, 11, 2, 200 / 11), ("summary", None, "negative_value", None, None, None, 11, 2, 200 / 11),
        ("summary", None, "missing_hour", None, None, None, 11, 1, 100 / 12), ("meter", "a", "null_value", None, None, None, 3, 1, 100 / 3),
        ("meter", "a", "negative_value", None, None, None, 3, 1, 100 / 3), ("meter", "a", "missing_hour", None, None, None, 3, 0, 0.0),
        ("meter", "b", "null_value", None, None, None, 8, 1, 12.5), ("meter", "b", "negative_value", None, None, None, 8, 1, 12.5),
        ("meter", "b", "missing_hour", None, None, None, 8, 1, 100 / 9), ("sample", "a", "null_value", 1, at(60), None, None, 2, None),
        ("sample", "a", "negative_value", 1, at(120), -1.0, None, 2, None), ("sample", "b", "missing_hour", 1, at(240), None, None, 1, None)}
    folder = tempfile.mkdtemp(prefix="gridlens-test-")
    for _ in range(2):
        writers.write_text_file(quality.report_lines(rows), f"{folder}/report.txt", ["part", "meter_id", "row"])
    assert [f for f in os.listdir(folder) if not f.endswith(".crc")] == ["report.txt"]
    text = open(f"{folder}/report.txt", encoding="utf-8").read().splitlines()
    assert text[0] == "DATA QUALITY REPORT: all meters" and "null value                 2    18.18 %" in text
    assert text.index("BY METER") < text.index("a           missing hour               0     0.00 %") < text.index("FIRST FINDINGS OF EACH TYPE")
    assert text[-2:] == ["negative value    1 of 2  a  2026-03-02 02:00        -1.000", "null value        1 of 2  a  2026-03-02 01:00"]


def test_reports_agree_with_the_jobs_they_rest_on(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    overall = hourly.quality_report(spark, root).where("meter_id is null").first()
    report = {r.anomaly_type: r for r in followup.saved_quality_report(spark, root, f"{tempfile.mkdtemp(prefix='gridlens-test-')}/r.txt").where("section = 'summary'").collect()}
    assert (report["missing_hour"].finding_count, report["missing_hour"].pct) == (overall.missing_count, overall.missing_pct)

    means = followup.hourly_mean_measures(spark, root).select("meter_id", "time", "active_power_W", "reactive_power_VAr", "n_readings")
    near = lambda df: sorted((r[0], r[1], round(r[2] or 0, 6), round(r[3] or 0, 6), r[4]) for r in df.collect())
    assert near(means) == near(minute.hourly_rollup(spark, root))

    days = {(r.meter_id, r.date): r for r in spikes.top_anomaly_days(spark, root).collect()}
    readings = followup.anomaly_day_readings(spark, root).groupBy("meter_id", "date", "rank", "spike_count").agg(
        F.count_if("is_spike").alias("n"), F.count_if(F.col("is_spike") != (F.col("power") > F.col("upper_bound"))).alias("off")).collect()
    assert len(readings) == len(days) and all(r.n == r.spike_count == days[r.meter_id, r.date].spike_count and r["rank"] == days[r.meter_id, r.date]["rank"] for r in readings)
    assert sum(r.off for r in readings) == 0


def test_weekly_variability_and_its_change(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    trend = {(r.path, r.line_number, str(r.week_start)): r for r in followup.unit_weekly_variability_trend(spark, root).collect()}
    assert trend and max(k[2] for k in trend) == "2026-04-06"
    for monday, week in (("2026-04-13", "2026-04-06"), ("2026-03-30", "2026-03-23")):
        report = units.unit_variability_report(spark, root, monday).collect()
        assert len(report) == sum(k[2] == week for k in trend)
        for r in report:
            own = trend[r.path, r.line_number, week]
            assert abs(own.mean - r.mean) < 1e-9 and abs(own.std_dev - r.std_dev) < 1e-9
    for (path, line, week), r in trend.items():
        before = trend.get((path, line, str(r.week_start - dt.timedelta(days=7))))
        assert (r.change is None) == (before is None) and (before is None or abs(r.change - r.coeff_var + before.coeff_var) < 1e-12)
    early = followup.unit_weekly_variability_trend(spark, root, "2026-03-22 23:59:59")
    assert early.agg(F.max("week_start")).first()[0] == dt.date(2026, 3, 9)
