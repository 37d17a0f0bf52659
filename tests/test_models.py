"""Models on planted patterns: better than a mean predictor, repeatable, and saved artefacts round-trip."""
import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlens.operators import forecast
from gridlens.operators.features import LAG_COLUMNS


def _days(spark, n_meters=4, n_days=120, seed=5):
    rnd = random.Random(seed)
    rows = []
    for m in range(n_meters):
        for d in range(n_days):
            lag1, lag2, lag7, temp = (rnd.uniform(0, 10) for _ in range(4))
            load = 2.0 * lag1 + 0.5 * lag7 + rnd.gauss(0, 0.1)          # planted: load follows the lags
            hour = 6 + int(lag2 // 2)                                   # planted: hour follows lag2
            rows.append((f"m{m}", dt.date(2025, 1, 1) + dt.timedelta(days=d), lag1, lag2, lag7, temp, load, hour))
    return spark.createDataFrame(rows, "meter_id string, date date, lag1 double, lag2 double, lag7 double, "
                                       "temperature double, total_peak_load double, peak_load_hour int")


def test_forests_beat_the_mean_on_held_out_days(spark):
    days = _days(spark)
    split = forecast.holdout_split(days, 42)
    out = forecast.forest_forecast(days, split, ["lag1", "lag2", "lag7", "temperature"],
                                   {"total_peak_load": "peak_load", "peak_load_hour": "peak_hour"}, 42, trees=30)
    rows = out.collect()
    assert rows and len(rows) == split.filter("split = 'test'").count()
    train = days.join(split.filter("split = 'train'"), ["meter_id", "date"])
    mean_load, lo, hi = train.agg(F.avg("total_peak_load"), F.min("total_peak_load"), F.max("total_peak_load")).first()
    mean_mae = sum(abs(r.actual_peak_load - mean_load) for r in rows) / len(rows)
    assert rows[0].mae_peak_load < 0.5 * mean_mae
    assert all(lo <= r.predicted_peak_load <= hi for r in rows)


def _training(spark, seed=9):
    rnd = random.Random(seed)
    rows = []
    t0 = dt.datetime(2026, 1, 1)
    for k in range(400):
        lags = [rnd.uniform(0, 10) for _ in LAG_COLUMNS]
        amount = max(0.0, lags[0] - 5.0) * 2.0
        hour = 8.0 if lags[1] < 5 else 17.0
        rows.append(("m", t0 + dt.timedelta(hours=k), (k // 2) % 2, *lags, amount, int(hour), 3.0))
    cols = ", ".join(f"{c} double" for c in LAG_COLUMNS)
    return spark.createDataFrame(rows, f"meter_id string, time timestamp, interval_id int, {cols}, "
                                       "peak_amount double, peak_hour int, threshold double")


def test_interval_models_learn_and_round_trip(spark):
    data = _training(spark)
    fit_rows = data.filter(F.hour("time") % 2 == 0)
    held_out = data.filter(F.hour("time") % 2 == 1)
    settings = forecast.BoostSettings(trees=15)
    models = forecast.train_interval_models(fit_rows, settings)
    assert sorted(models.models) == [0, 1] and all(set(v) == {"amount", "hour"} for v in models.models.values())

    # Held-out error of the amount models against predicting the training mean.
    mean_amount = fit_rows.agg(F.avg("peak_amount")).first()[0]
    errs, base = [], []
    for i, per in models.models.items():
        pred = per["amount"].transform(held_out.filter(F.col("interval_id") == i)).collect()
        errs += [abs(r["_pred_peak_amount"] - r.peak_amount) for r in pred]
        base += [abs(mean_amount - r.peak_amount) for r in pred]
    assert sum(errs) / len(errs) < 0.5 * sum(base) / len(base)

    upcoming = held_out.withColumn("start", F.lit(0)).withColumn("end", F.lit(23))
    first = forecast.score_peaks(upcoming, models).orderBy("interval_id", "predicted_amount").collect()
    assert len(first) == upcoming.count() and all(r.predicted_total >= r.threshold for r in first)

    path = os.path.join(tempfile.mkdtemp(prefix="gridlens-test-"), "forecaster")
    iv = spark.createDataFrame([("m", 0, 0, 12, "Interval 1"), ("m", 1, 12, 23, "Interval 2")],
                               "meter_id string, interval_id int, start int, end int, label string")
    forecast.save_artifact(path, iv, spark.createDataFrame([("m", 3.0)], "meter_id string, threshold double"), models)
    _, _, loaded = forecast.load_artifact(spark, path)
    again = forecast.score_peaks(upcoming, loaded).orderBy("interval_id", "predicted_amount").collect()
    assert [(r.predicted_amount, r.predicted_hour) for r in again] == [(r.predicted_amount, r.predicted_hour) for r in first]
    third = forecast.score_peaks(upcoming, forecast.train_interval_models(fit_rows, settings)) \
        .orderBy("interval_id", "predicted_amount").collect()
    assert [r.predicted_amount for r in third] == [r.predicted_amount for r in first]
    with pytest.raises(FileNotFoundError):
        forecast.load_artifact(spark, os.path.join(path, "nothing-here"))
