"""Learning from landed readings, and upserts that survive a stop (all readings are made up for the tests)."""
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlens.operators import features, readings
from gridlens.operators.forecast import BoostSettings
from gridlens.plans import inputs, minute
from gridlens.sources.tables import MINUTE_READINGS
from gridlens.streaming import minute_stream as ms
from gridlens.streaming.reforecast import Reforecaster
from gridlens.streaming.training import HOUR_COLUMNS, TrainingTable


START = dt.datetime(2026, 1, 5)


def _minutes(spark, meter, start, hours, power, batch=1):
    """Four readings in each hour, landed when the last one was read."""
    landed = start + dt.timedelta(hours=hours)
    rows = []
    for h in range(hours):
        for q in range(4):
            t = start + dt.timedelta(hours=h, minutes=15 * q)
            values = {f.name: None for f in MINUTE_READINGS}
            values |= {"meter_id": meter, "time": t.strftime("%Y-%m-%dT%H:%M:%SZ"), "a": power(t), "received_at": landed, "batch_id": batch}
            rows.append(tuple(values[f.name] for f in MINUTE_READINGS))
    return spark.createDataFrame(rows, MINUTE_READINGS)


def _work():
    return tempfile.mkdtemp(prefix="gridlens-test-")


def _same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_an_upsert_stopped_halfway_loses_no_rows(spark, monkeypatch):
    start = dt.datetime(2026, 5, 1)
    first, second = _minutes(spark, "m", start, 48, lambda t: 1.0), _minutes(spark, "m", start + dt.timedelta(hours=30), 40, lambda t: 2.0, 2)
    whole = ms.MinuteTables(_work())
    whole.upsert(first, 0)
    whole.upsert(second, 1)

    tables = ms.MinuteTables(_work())
    tables.upsert(first, 0)
    ms.replace_dates(lambda: tables._merged(second), f"{tables.root}/_staging/{ms.batch_name(spark, 1)}", f"{tables.root}/elsewhere", spark)
    # The stop: the date that was being replaced holds no rows any more.
    spark.read.parquet(tables.clean).where("date = '2026-05-01'").write.option("partitionOverwriteMode", "static").mode("overwrite").partitionBy("date").parquet(
        f"{tables.root}/halfway")
    tables.clean = f"{tables.root}/halfway"
    tables.upsert(second, 1)
    _same(tables.clean_table(spark), whole.clean_table(spark))
    _same(tables.hourly_table(spark), whole.hourly_table(spark))

    monkeypatch.setattr(tables, "_merged", lambda batch: pytest.fail("a finished batch was merged again"))
    tables.upsert(second, 1)
    _same(tables.clean_table(spark), whole.clean_table(spark))


def test_training_rows_grow_as_if_learnt_at_once(spark):
    spark.sparkContext.setCheckpointDir(_work())
    start, rows = dt.datetime(2026, 3, 1), []
    for m in range(2):
        for h in range(24 * 20):
            if m == 0 or not 100 < h < 160:  # one meter has a gap, so that its lags reach further back
                rows.append((f"m{m}", start + dt.timedelta(hours=h), h % 24, float((h * 7 + m) % 31), 1.0))
    hours = spark.createDataFrame(rows, "meter_id string, time timestamp, hour int, import double, air_temperature double")
    until = lambda day: F.col("time") < F.to_timestamp(F.lit(day))
    table = TrainingTable(_work(), lookback_days=5)
    table.start(hours.where(until("2026-03-12")))
    table.add(hours.where(~until("2026-03-12") & until("2026-03-15 13:00:00")), "a")
    table.add(hours.where(~until("2026-03-15 13:00:00")), "b")
    table.add(hours.where(~until("2026-03-18")), "b")  # a rerun of the same batch
    _same(table.hours(spark).select(*HOUR_COLUMNS), hours)
    want = features.training_features(features.assign_interval(hours, table.intervals(spark)), table.thresholds(spark))
    _same(table.training(spark).select(*want.columns), want)


def test_landed_hours_give_a_new_model_and_warnings(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    meter = inputs.model_hours(spark, root).agg(F.min("meter_id")).first()[0]
    power = lambda t: 90_000.0 if t.hour == 15 else 5_000.0
    landing = _work()
    _minutes(spark, meter, START, 24 * 12 + 9, power).coalesce(1).write.mode("append").parquet(landing)
    job = Reforecaster(spark, root, _work(), BoostSettings(trees=4))
    job.start(landing, every=None).awaitTermination()
    _minutes(spark, meter, START + dt.timedelta(days=12, hours=9), 24 * 3, power, 2).coalesce(1).write.mode("append").parquet(landing)
    job.start(landing, every=None).awaitTermination()

    fitted = {r.epoch: r.n for r in job.published("models").groupBy("epoch").agg(F.sum("training_rows").alias("n")).collect()}
    assert sorted(fitted) == [0, 1] and fitted[1] > fitted[0]
    warned = job.published("warnings").where(F.col("meter_id") == meter).orderBy("epoch").collect()
    assert {r.epoch for r in warned} == {0, 1} and {str(r.as_of) for r in warned} == {"2026-01-17 08:45:00", "2026-01-20 08:45:00"}
    assert any(14.0 <= r.predicted_hour <= 16.0 for r in warned if r.epoch == 1)
    known = job.learning.hours(spark).where((F.col("meter_id") == meter) & (F.col("time") == F.to_timestamp(F.lit("2026-01-19 15:00:00")))).first()
    assert known["import"] == 90.0 and known.from_minutes


def test_a_new_file_changes_only_its_dates(spark, tmp_path):
    root, landing = str(tmp_path), str(tmp_path / "minute_readings.parquet")
    _minutes(spark, "m", START, 72, lambda t: 1.0).coalesce(1).write.mode("append").parquet(landing)
    assert inputs.clean(spark, root).count() == 72 * 4
    tables = inputs.minute_tables(spark, root)
    files = lambda: {d: sorted(os.listdir(f"{tables.clean}/{d}")) for d in os.listdir(tables.clean) if d.startswith("date=")}
    before = files()
    _minutes(spark, "m", START + dt.timedelta(hours=48), 1, lambda t: 9.0, 2).coalesce(1).write.mode("append").parquet(landing)
    raw = spark.read.schema(MINUTE_READINGS).parquet(landing)
    _same(inputs.rollup(spark, root), readings.hourly_rollup(readings.clean_readings(raw)))
    after = files()
    assert [d for d in before if before[d] != after[d]] == ["date=2026-01-07"] and set(before) == set(after)

    plan = minute.latest_reading(spark, root, "2026-01-07 12:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert minute.latest_reading(spark, root, "2026-01-07 00:02:00").first().timestamp_utc == dt.datetime(2026, 1, 7)

    for name in os.listdir(landing):  # a file that was replaced starts the table anew
        if name.startswith("part-"):
            _minutes(spark, "other", START, 2, lambda t: 3.0).coalesce(1).write.mode("overwrite").parquet(landing)
            break
    assert {r.meter_id for r in inputs.clean(spark, root).collect()} == {"other"}
