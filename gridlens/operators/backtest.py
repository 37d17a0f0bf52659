"""Checks of the peak forecaster against later days: learn up to a cut-off, then forecast every day after it.

Each later day is forecast as it would have been at its midnight: intervals, thresholds and models come
from the days before the cut-off, the lags from the hours before that midnight.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators import features, forecast
from gridlens.operators.forecast import BoostSettings, Forecaster

KEY = ["meter_id", "date", "interval_id"]


def first_test_day(hours: DataFrame, share: float = 0.2) -> str | None:
    """The first of the last ``share`` (rounded up) of all dates with hours; only the dates reach the driver."""
    days = sorted(r[0] for r in hours.select(F.to_date("time")).distinct().collect())
    return str(days[-math.ceil(len(days) * share - 1e-9)]) if days else None


def actual_peaks(assigned: DataFrame) -> DataFrame:
    """The greatest import of each meter, date and interval and its hour, the earliest on ties."""
    return assigned.where(F.col("import").isNotNull()).groupBy("meter_id", F.to_date("time").alias("date"), "interval_id").agg(
        F.max("import").alias("actual_peak"), F.min_by("hour", F.struct(-F.col("import"), F.col("time"))).cast("int").alias("actual_hour"))


def midnight_features(hours: DataFrame, learnt: Forecaster, first_day: str) -> DataFrame:
    """The actual peaks of the days from ``first_day`` on, each with the latest complete lags before its midnight.

    ``lags`` is null where an interval has no complete row yet.  A day keeps one row for each interval,
    so looking back over days stays small however many hours there are.
    """
    assigned = features.assign_interval(hours, learnt.intervals)
    lags = features.lag_features(assigned).dropna(subset=features.LAG_COLUMNS)
    latest = lags.groupBy("meter_id", F.to_date("time").alias("date"), "interval_id").agg(
        F.max_by(F.struct(*features.LAG_COLUMNS), "time").alias("lags"))
    actual = actual_peaks(assigned.where(F.to_date("time") >= F.lit(first_day).cast("date")))
    before = Window.partitionBy("meter_id", "interval_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (latest.join(actual, KEY, "full").withColumn("lags", F.last("lags", ignorenulls=True).over(before))
            .where(F.col("actual_peak").isNotNull()))


def forecast_days(hours: DataFrame, share: float = 0.2, settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Forecast beside actual peak for every meter, test day and interval with a value.

    Without a model or lags, the forecast is the interval's mean level and hour of its maximum over the
    training days (reliability 'low').  Intervals without a value on the training days are left out.
    """
    first_day = first_test_day(hours, share)
    if first_day is None:
        first_day = "9999-12-31"
    learnt = forecast.learn(hours.where(F.to_date("time") < F.lit(first_day).cast("date")), settings)
    history = features.statistical_forecast(learnt.assigned, learnt.intervals, learnt.thresholds, f"{first_day} 00:00:00").select(
        "meter_id", "interval_id", F.col("predicted_total").alias("usual_peak"), F.col("predicted_hour").alias("usual_hour"))
    days = (midnight_features(hours, learnt, first_day).join(history, ["meter_id", "interval_id"])
            .join(learnt.intervals.drop("label"), ["meter_id", "interval_id"]).join(learnt.thresholds, "meter_id")).checkpoint()
    ready = days.where(F.col("lags").isNotNull()).select(*KEY, "start", "end", "threshold", "lags.*")
    scored = forecast.score_peaks(ready, learnt.models, keep=("date",)).select(*KEY, F.col("predicted_total").alias("_peak"), F.col("predicted_hour").alias("_hour"))
    return days.join(scored, KEY, "left").select(
        "meter_id", "date", "interval_id", "start", "end", "actual_peak", "actual_hour",
        F.coalesce("_peak", "usual_peak").alias("predicted_peak"), F.coalesce("_hour", F.col("usual_hour").cast("double")).alias("predicted_hour"),
        F.when(F.col("_peak").isNotNull(), "high").otherwise("low").alias("reliability"))


def errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute errors of peak and hour, one row for each reliability."""
    return forecasts.groupBy("reliability").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.avg(F.abs(F.col("predicted_peak") - F.col("actual_peak"))).alias("mae_peak"),
        F.avg(F.abs(F.col("predicted_hour") - F.col("actual_hour"))).alias("mae_hour"))
