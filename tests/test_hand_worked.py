"""Jobs with small, hand-worked inputs (all rows are made up for the tests)."""
import datetime as dt
import random

from pyspark.sql import functions as F

from gridlens.operators import features, forecast, ordered, variability
from gridlens.operators.features import LAG_COLUMNS
from gridlens.operators.forecast import LIMITED, BoostSettings

T0 = dt.datetime(2026, 3, 2)


def test_top_names_count_a_name_once(spark):
    results = spark.createDataFrame([("b", 2.0), ("b", 5.0), ("a", 5.0), ("c", None), ("d", 1.0)], "name string, coeff_var double")
    assert [tuple(r) for r in variability.top_names(results, "coeff_var", 4).orderBy("rank").collect()] == [(1, "a", 5.0), (2, "b", 5.0), (3, "d", 1.0), (4, "c", None)]


def test_fallback_only_where_no_model_answers(spark):
    usual = spark.createDataFrame([("m", 0, "Interval 1", 7.0, 3, 2.0, "low"), ("m", 1, "Interval 2", 9.0, 17, 4.0, "low")],
                                  "meter_id string, interval_id int, label string, predicted_total double, predicted_hour int, predicted_amount double, reliability string")
    scored = spark.createDataFrame([("m", 1, 5.0, -3.0, 16.5), ("x", 0, 5.0, 1.0, 2.0)],
                                   "meter_id string, interval_id int, threshold double, predicted_amount double, predicted_hour double")
    found = {r.interval_id: tuple(r)[3:] for r in forecast.with_fallback(usual, scored).collect()}
    assert found == {0: (7.0, 3.0, 2.0, "low"), 1: (5.0, 16.5, 0.0, "high")}


def test_overlay_puts_warned_peaks_after_the_last_hour(spark):
    last = spark.createDataFrame([("m", T0, 4.0), ("m", T0 + dt.timedelta(hours=1), None)], "meter_id string, time timestamp, import double")
    thresholds = spark.createDataFrame([("m", 3.0)], "meter_id string, threshold double")
    warnings = spark.createDataFrame([("m", 90, 12.5)], "meter_id string, minutes_until_peak long, total_predicted_peak double")
    found = [tuple(r) for r in forecast.forecast_overlay(last, thresholds, warnings).orderBy("time").collect()]
    assert found == [("m", "history", T0, 4.0, 3.0), ("m", "history", T0 + dt.timedelta(hours=1), None, 3.0), ("m", "forecast", T0 + dt.timedelta(hours=2, minutes=30), 12.5, 3.0)]


def _training(spark, n):
    rng = random.Random(1)
    rows = [(0, *[rng.uniform(0, 9) for _ in LAG_COLUMNS], k % 24) for k in range(n)]
    return spark.createDataFrame(rows, f"interval_id int, {', '.join(f'{c} double' for c in LAG_COLUMNS)}, peak_hour int").withColumn(
        "peak_amount", F.greatest(F.lit(0.0), F.col("lag1_import") - F.col("lag2_import")))


def test_equal_rows_in_another_order_give_equal_models(spark):
    rows = _training(spark, 12_000)  # more rows than split points are searched on, so that they are sampled
    trees = [forecast.train_interval_models(x, BoostSettings(trees=2)).models[0]["amount"].stages[-1].toDebugString.split("\n", 1)[1]
             for x in (rows.repartition(3), rows.orderBy(F.desc("lag3_import")))]
    assert trees[0] == trees[1]


def test_short_histories_need_fewer_rows(spark):
    rows = _training(spark, 6)
    assert not forecast.train_interval_models(rows).models
    found = forecast.models_summary(spark, forecast.train_interval_models(rows, LIMITED)).collect()
    assert [(r.target, r.training_rows, r.trees) for r in found] == [("peak_amount", 6, 50), ("peak_hour", 6, 50)]


def test_rows_meet_the_one_row_of_their_series(spark):
    rows = spark.createDataFrame([(m, T0 + dt.timedelta(minutes=k)) for m in ("a", "b", None) for k in range(50)], "m string, t timestamp")
    joined = ordered.join_per_series(rows, spark.createDataFrame([("a", 1), ("c", 3)], "m string, v int"), ["m"], "t", parts=4)
    assert {(r.m, r.v): r.n for r in joined.groupBy("m", "v").agg(F.count("*").alias("n")).collect()} == {("a", 1): 50, ("b", None): 50, (None, None): 50}


def test_statistical_forecast_takes_the_first_of_equal_maxima(spark):
    hours = spark.createDataFrame([("m", T0 + dt.timedelta(hours=h), h, {8: 6.0, 30: 6.0}.get(h, 1.0), None) for h in (7, 8, 9)],
                                  "meter_id string, time timestamp, hour int, import double, air_temperature double")
    intervals = features.time_intervals(hours)
    found = features.statistical_forecast(features.assign_interval(hours, intervals), intervals, features.base_thresholds(hours), "2026-03-03 10:00:00").collect()
    assert [(r.predicted_hour, round(r.predicted_total, 9), round(r.predicted_amount, 9)) for r in found] == [(8, round(8 / 3, 9), round(5 / 3, 9))]
