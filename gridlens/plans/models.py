"""Model jobs: fit the interval forecaster, score, warn, fall back, and the day-ahead forests.

Fitting writes one artefact folder (intervals, thresholds, models) under the
session's checkpoint folder, keyed by the inputs and settings; scoring jobs
load that artefact, so a forecaster is fit once and used by every job that
scores with it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import backtest, features, forecast, segments
from gridlens.operators.forecast import LIMITED, BoostSettings
from gridlens.plans import forecasting, inputs
from gridlens.plans import hourly as hourly_plans
from gridlens.session import checkpoint_root
from gridlens.sources.tables import table_path

AS_OF = "2026-04-10 10:30:00"
MODEL_TABLES = ("hourly_measures", "meter_payloads", "weather_observations", "meter_registry")


def _fingerprint(spark: SparkSession, root: str, settings: BoostSettings, day_end: int, tag: str) -> str:
    files = inputs.fingerprint(spark, [table_path(root, name) for name in MODEL_TABLES])
    return hashlib.sha256("|".join([root, repr(settings), str(day_end), tag, files]).encode()).hexdigest()[:20]


def artifact_path(spark: SparkSession, root: str, settings: BoostSettings = BoostSettings(), day_end: int = 23,
                  tag: str = "interval") -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/gridlens-forecaster/{_fingerprint(spark, root, settings, day_end, tag)}"


def fit(spark: SparkSession, root: str, settings: BoostSettings = BoostSettings(), day_end: int = 23,
        refit: bool = False) -> str:
    """Fit intervals, thresholds and interval models on the hourly data under ``root``; return the artefact folder."""
    path = artifact_path(spark, root, settings, day_end)
    if refit or not forecast.artifact_exists(spark, path):
        _, intervals, thresholds, training = forecasting.training_table(spark, root, day_end)
        models = forecast.train_interval_models(training, settings)
        forecast.save_artifact(path, intervals, thresholds, models)
    return path


def _score(spark: SparkSession, root: str, path: str, as_of: str, day_end: int = 23):
    """Upcoming rows scored with a saved forecaster (its own intervals and thresholds)."""
    intervals, thresholds, models = forecast.load_artifact(spark, path)
    hours = inputs.model_hours(spark, root)
    assigned = features.assign_interval(hours, intervals)
    training = features.training_features(assigned, thresholds)
    upcoming = features.upcoming_interval_features(training, intervals, as_of)
    return intervals, thresholds, assigned, forecast.score_peaks(upcoming, models)


def train_interval_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit (or reuse) the interval regressors; one row per fitted model."""
    path = fit(spark, root)
    return forecast.models_summary(spark, forecast.load_artifact(spark, path)[2])


def train_limited_data(spark: SparkSession, root: str) -> DataFrame:
    """The same with the short-history settings: at least 5 rows, 50 trees of depth 2."""
    path = fit(spark, root, LIMITED)
    return forecast.models_summary(spark, forecast.load_artifact(spark, path)[2])


def score_peaks(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return _score(spark, root, fit(spark, root), as_of)[3]


def fit_predict_peaks(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Fit, then warn of peaks at least 30 minutes ahead of ``as_of``."""
    intervals, _, _, scored = _score(spark, root, fit(spark, root), as_of)
    return forecast.peak_warnings(scored, intervals, as_of)


def predict_peaks(spark: SparkSession, root: str, path: str, as_of: str = AS_OF) -> DataFrame:
    """Warnings from an already fitted artefact; fails when ``path`` holds none."""
    intervals, _, _, scored = _score(spark, root, path, as_of)
    return forecast.peak_warnings(scored, intervals, as_of)


def warnings_and_alerts(spark: SparkSession, root: str, as_of: str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Warnings and 30-45 minute alerts from one scoring of the fitted forecaster.

    The scored rows (one per meter and open interval) are checkpointed once
    and both outputs are read from them.
    """
    checkpoint_root(spark)
    intervals, _, _, scored = _score(spark, root, fit(spark, root), as_of)
    scored = scored.checkpoint()
    return forecast.peak_warnings(scored, intervals, as_of), forecast.peak_alerts(scored, as_of)


def forecast_overlay(spark: SparkSession, root: str, as_of: str = AS_OF, n: int = 24) -> DataFrame:
    """The forecast chart's data: each meter's last ``n`` hourly rows, its threshold and its warned peaks."""
    path = fit(spark, root)
    intervals, thresholds, _, scored = _score(spark, root, path, as_of)
    warnings = forecast.peak_warnings(scored, intervals, as_of)
    recent = hourly_plans.last_n_readings(spark, root, n, as_of).select("meter_id", "time", "import")
    return forecast.forecast_overlay(recent, thresholds, warnings)


def forecast_with_fallback(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    intervals, thresholds, assigned, scored = _score(spark, root, fit(spark, root), as_of)
    stat = features.statistical_forecast(assigned, intervals, thresholds, as_of)
    return forecast.with_fallback(stat, scored)


def peak_alerts(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return forecast.peak_alerts(_score(spark, root, fit(spark, root), as_of)[3], as_of)


def robust_forecast(spark: SparkSession, root: str, as_of: str = AS_OF, min_rows: int = 72) -> DataFrame:
    """Forecast with fallbacks from long unbroken segments of the best-covered meter, with small models.

    Lag depth adapts to the history: the week-back lags are used only when the
    kept history is longer than a week of assigned rows.
    """
    checkpoint_root(spark)
    # Reused intermediates are checkpointed to the shared folder: this cuts their lineage,
    # so each later branch reads them instead of re-planning the whole chain.
    kept = segments.best_covered_meter(segments.continuous_segments(inputs.hourly(spark, root), min_rows))
    hours = inputs.model_hours(spark, root).join(kept.select("meter_id", "time").distinct(), ["meter_id", "time"],
                                                 "left_semi").checkpoint()
    intervals = features.time_intervals(hours).checkpoint()
    thresholds = features.base_thresholds(hours).checkpoint()
    assigned = features.assign_interval(hours, intervals).checkpoint()
    n = assigned.count()
    use = features.LAG_COLUMNS if n > 168 + 24 else [c for c in features.LAG_COLUMNS if not c.startswith("lag7")]
    lags = features.lag_features(assigned, keep=["meter_id", "time", "hour", "interval_id", "import", "air_temperature"])
    labels = features.peak_hour_label(assigned).select("meter_id", "time", "peak_hour")
    x = lags.join(labels, ["meter_id", "time"]).join(thresholds, "meter_id", "left")
    is_peak = F.coalesce(F.col("import") > F.col("threshold"), F.lit(False))
    training = x.withColumn("peak_amount", F.when(is_peak, F.col("import") - F.col("threshold")).otherwise(0.0)) \
        .dropna(subset=use).checkpoint()
    models = forecast.train_interval_models(training, LIMITED, features=use)
    t = F.to_timestamp(F.lit(as_of))
    latest = training.filter(F.col("time") <= t).groupBy("meter_id", "interval_id").agg(
        F.max_by(F.struct("time", *use, "threshold"), F.col("time")).alias("r"))
    upcoming = intervals.filter(F.hour(t) < F.col("end")).join(latest, ["meter_id", "interval_id"]).select(
        "meter_id", "interval_id", "start", "end", "r.time", *[f"r.{c}" for c in use], "r.threshold")
    scored = forecast.score_peaks(upcoming, models)
    stat = features.statistical_forecast(assigned, intervals, thresholds, as_of)
    return forecast.with_fallback(stat, scored)


def fleet_peak_forecast(spark: SparkSession, root: str, as_of: str | None = None, settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Each meter's coming peaks by intervals, threshold and models that were learnt from all meters together.

    ``as_of`` defaults to the end of the latest hour; later hours are not used.
    """
    checkpoint_root(spark)
    hours = inputs.model_hours(spark, root)
    as_of = as_of or inputs.end_of_hours(hours)
    learnt = forecast.learn(inputs.ended(hours, as_of), settings, pooled=True)
    upcoming = features.upcoming_interval_features(learnt.training, learnt.intervals, as_of)
    minutes = forecast.minutes_until_peak(F.col("predicted_hour"), as_of)
    return forecast.score_peaks(upcoming, learnt.models).select(
        "*", F.bround(minutes, 0).cast("bigint").alias("minutes_until_peak"), forecast.is_warning(as_of).alias("is_warning"))


def forecast_accuracy(spark: SparkSession, root: str, share: float = 0.2) -> DataFrame:
    """Forecast beside actual peak for the last ``share`` of days, learnt from the earlier ones (a written table)."""
    checkpoint_root(spark)
    return inputs.materialized(spark, f"forecast-accuracy-{share}", root, inputs.MODEL_TABLES,
                               lambda: backtest.forecast_days(inputs.model_hours(spark, root), share))


def forecast_errors(spark: SparkSession, root: str, share: float = 0.2) -> DataFrame:
    """Mean absolute errors of the backtest, apart for forecasts by models ('high') and by history alone ('low')."""
    return backtest.errors(forecast_accuracy(spark, root, share))


def day_ahead_peak_forecast(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    checkpoint_root(spark)
    days = forecasting.daily_lag_features(spark, root)
    split = forecast.holdout_split(days, seed)
    out = forecast.forest_forecast(days, split, ["lag1", "lag2", "lag7", "temperature"],
                                   {"total_peak_load": "peak_load", "peak_load_hour": "peak_hour"}, seed)
    return out.withColumnRenamed("mae_peak_load", "mae_load").withColumnRenamed("mae_peak_hour", "mae_hour")


def component_peak_forecast(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    checkpoint_root(spark)
    days = forecasting.component_lag_features(spark, root)
    split = forecast.holdout_split(days, seed)
    return forecast.forest_forecast(days, split, ["lag1_c0", "lag2_c0", "lag7_c0", "temp"],
                                    {"c0": "c0", "peak_hr": "peak_hr"}, seed)
