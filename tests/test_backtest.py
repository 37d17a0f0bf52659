"""Backtests and forecasts of fleets and buildings (all hours are made up, but for the tables of the last tests)."""
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlens.operators import backtest, features, forecast
from gridlens.operators.forecast import BoostSettings
from gridlens.plans import models

START = dt.datetime(2026, 3, 2)
HOURS = "meter_id string, time timestamp, hour int, import double, air_temperature double"
FEW = BoostSettings(trees=4)


@pytest.fixture(scope="module")
def hours(spark):
    """Twenty days of two meters with a peak at 10 that is higher every third day, and a meter that starts on the last day."""
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridlens-test-"))
    rows = [(m, START + dt.timedelta(days=d, hours=h), h, {3: 1.0, 10: 20.0 + 9 * (d % 3 == 0)}.get(h, 5.0 + h / 100), 2.0)
            for m in ("a", "b") for d in range(20) for h in range(24) if (m, h) != ("b", 12)]
    rows += [("late", START + dt.timedelta(days=19, hours=h), h, 1.0, 2.0) for h in range(24)]
    return spark.createDataFrame(rows, HOURS)


def test_days_after_the_cut_off_are_forecast(hours):
    found = backtest.forecast_days(hours, settings=FEW).collect()
    assert {str(r.date) for r in found} == {"2026-03-18", "2026-03-19", "2026-03-20", "2026-03-21"}  # 20 days, the last 4
    assert {r.meter_id for r in found} == {"a", "b"}  # nothing was learnt of the late one
    tens = [r for r in found if r.start <= 10 < r.end]
    assert len(tens) == 8 and all(r.actual_hour == 10 and r.reliability == "high" for r in tens)
    assert {r.actual_peak for r in tens if str(r.date) == "2026-03-20"} == {29.0}
    assert all(5 <= r.predicted_peak <= 30 and 8 <= r.predicted_hour <= 12 for r in tens)


def test_values_of_a_day_change_no_forecast_up_to_it(hours):
    day = F.lit("2026-03-19").cast("date")
    changed = hours.withColumn("import", F.when(F.to_date("time") >= day, F.col("import") * 50 + F.col("hour")).otherwise(F.col("import")))
    told = [{(r.meter_id, str(r.date), r.interval_id): (r.predicted_peak, r.predicted_hour, r.reliability)
             for r in backtest.forecast_days(x, settings=FEW).where(F.col("date") <= day).collect()} for x in (hours, changed)]
    assert told[0] == told[1] and len(told[0]) > 4


def test_short_histories_fall_back_to_their_means(spark, hours):
    short = hours.where("meter_id = 'a' and time < '2026-03-07'")  # five days: no lag reaches back a week
    found = backtest.forecast_days(short, settings=FEW)
    row = found.where("start <= 10 and 10 < end").first()
    own = [{3: 1.0, 10: 20.0 + 9 * (d % 3 == 0)}.get(h, 5.0 + h / 100) for d in range(4) for h in range(row.start, row.end)]
    assert (row.reliability, row.predicted_hour) == ("low", 10.0) and abs(row.predicted_peak - sum(own) / len(own)) < 1e-9
    errors = backtest.errors(spark.createDataFrame([("high", 5.0, 4.0, 9, 10.0), ("high", 5.0, 8.0, 9, 9.0), ("low", 1.0, 1.5, 2, 3.0)],
                                                   "reliability string, actual_peak double, predicted_peak double, actual_hour int, predicted_hour double"))
    assert {tuple(r) for r in errors.collect()} == {("high", 2, 2.0, 0.5), ("low", 1, 0.5, 1.0)}
    assert backtest.forecast_days(hours.limit(0), settings=FEW).count() == 0


def test_a_fleet_shares_intervals_threshold_and_models(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    found = models.fleet_peak_forecast(spark, root, settings=FEW).collect()
    assert found and all(r.predicted_total >= r.threshold for r in found)
    assert len({r.threshold for r in found}) == 1 and len({(r.interval_id, r.start, r.end) for r in found}) == len({r.interval_id for r in found})


def test_minutes_until_a_peak(spark):
    hours = spark.createDataFrame([(11.9,), (10.9,)], "predicted_hour double")
    found = hours.select(forecast.minutes_until_peak(F.col("predicted_hour"), "2026-03-02 10:30:15")).collect()
    assert [r[0] for r in found] == [30.0, 1410.0]
