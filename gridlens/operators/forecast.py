"""Peak forecasting models: interval regressors, day-ahead forests and their evaluation.

Interval models are pooled over the fleet: for each forecast interval id with
enough training rows, one boosted-tree regressor predicts the peak amount and
one the peak hour from the seven lag features.  At most 2 x 12 models are fit
whatever the fleet size; the fits run as concurrent Spark jobs over a cached
training table.  A fitted forecaster (intervals, thresholds, models) is saved
as one artefact folder and loaded back for scoring.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators import features as interval_features
from gridlens.operators.features import LAG_COLUMNS

TARGETS = {"amount": "peak_amount", "hour": "peak_hour"}


@dataclass(frozen=True)
class BoostSettings:
    """Settings of the interval regressors."""
    min_rows: int = 10
    trees: int = 100
    depth: int = 3
    step: float = 0.1
    seed: int = 42


LIMITED = BoostSettings(min_rows=5, trees=50, depth=2)


@dataclass
class IntervalModels:
    """Two fitted pipelines per interval id: ``models[interval_id]['amount' | 'hour']``."""
    features: list[str]
    models: dict[int, dict[str, PipelineModel]] = field(default_factory=dict)
    rows: dict[int, int] = field(default_factory=dict)


def _pipeline(features: list[str], label: str, s: BoostSettings) -> Pipeline:
    assemble = VectorAssembler(inputCols=features, outputCol="_features")
    gbt = GBTRegressor(featuresCol="_features", labelCol=label, predictionCol=f"_pred_{label}", maxIter=s.trees,
                       maxDepth=s.depth, stepSize=s.step, seed=s.seed)
    return Pipeline(stages=[assemble, gbt])


def train_interval_models(training: DataFrame, settings: BoostSettings = BoostSettings(),
                          features: list[str] | None = None, parallelism: int = 8,
                          rows_per_partition: int = 500_000) -> IntervalModels:
    """Fit the amount and hour regressors of every interval with at least ``min_rows`` rows.

    Only the per-interval row counts (at most a dozen numbers) reach the driver.
    """
    features = features or LAG_COLUMNS
    data = training.select("interval_id", *features, "peak_amount", F.col("peak_hour").cast("double")).persist()
    counts = {r["interval_id"]: r["n"] for r in data.groupBy("interval_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    eligible = sorted(i for i, n in counts.items() if n >= settings.min_rows)
    jobs = [(i, key) for i in eligible for key in TARGETS]

    def fit(job):
        i, key = job
        label = TARGETS[key]
        # Partitions sized to the interval's rows: boosting runs a few stages per tree,
        # and empty tasks would dominate a small interval.
        parts = max(1, -(-counts[i] // rows_per_partition))
        part = data.filter((F.col("interval_id") == i) & F.col(label).isNotNull())
        # Tree learning samples rows by their position, so equal data must lie in equal order.
        part = part.repartition(parts, *features).sortWithinPartitions(*features, label)
        return i, key, _pipeline(features, label, settings).fit(part)

    out = IntervalModels(features=list(features), rows={i: counts[i] for i in eligible})
    try:
        with ThreadPoolExecutor(max(1, min(parallelism, len(jobs)))) as pool:
            for i, key, model in pool.map(fit, jobs):
                out.models.setdefault(i, {})[key] = model
    finally:
        data.unpersist()
    return out


@dataclass
class Forecaster:
    """What was learnt from a set of hourly series, with the tables it was learnt from."""
    intervals: DataFrame
    thresholds: DataFrame
    assigned: DataFrame
    training: DataFrame
    models: IntervalModels


def learn(hours: DataFrame, settings: BoostSettings = BoostSettings(), day_end: int = 23, pooled: bool = False) -> Forecaster:
    """Learn intervals, thresholds and interval models from the hours of any series.

    ``hours`` has the columns of model hours; ``meter_id`` may name whatever the series belong to.
    ``pooled`` learns one set of intervals and one threshold for all series.  Each table is used
    several times and checkpointed once.
    """
    intervals = interval_features.time_intervals(hours, day_end, pooled).checkpoint()
    thresholds = interval_features.base_thresholds(hours, pooled=pooled).checkpoint()
    assigned = interval_features.assign_interval(hours, intervals).checkpoint()
    training = interval_features.training_features(assigned, thresholds).checkpoint()
    return Forecaster(intervals, thresholds, assigned, training, train_interval_models(training, settings))


def models_summary(spark: SparkSession, models: IntervalModels) -> DataFrame:
    """One row per fitted model: interval, target, training rows and number of trees."""
    rows = [(int(i), TARGETS[k], int(models.rows[i]), len(m.stages[-1].trees))
            for i, per in sorted(models.models.items()) for k, m in sorted(per.items())]
    return spark.createDataFrame(rows, "interval_id int, target string, training_rows bigint, trees int")


def score_peaks(upcoming: DataFrame, models: IntervalModels, keep: tuple[str, ...] = ()) -> DataFrame:
    """Model outputs for each upcoming interval row whose interval has both models; ``keep`` names more columns to carry along."""
    parts = []
    for i, per in sorted(models.models.items()):
        if set(per) != set(TARGETS):
            continue
        x = upcoming.filter(F.col("interval_id") == i)
        x = per["amount"].transform(x).drop("_features")
        x = per["hour"].transform(x).drop("_features")
        parts.append(x.select("meter_id", "interval_id", *keep, "start", "end", "threshold",
                              F.col("_pred_peak_amount").alias("predicted_amount"),
                              F.col("_pred_peak_hour").alias("predicted_hour")))
    if not parts:
        return upcoming.limit(0).select(
            "meter_id", "interval_id", *keep, "start", "end", "threshold",
            F.lit(None).cast("double").alias("predicted_amount"), F.lit(None).cast("double").alias("predicted_hour"),
            F.lit(None).cast("double").alias("predicted_total"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return scored.withColumn("predicted_total",
                             F.col("threshold") + F.greatest(F.lit(0.0), F.col("predicted_amount")))


def minutes_until_peak(predicted_hour: Column, as_of: str) -> Column:
    """Minutes from ``as_of`` to its date at hour ``int(predicted_hour)``, ``as_of``'s seconds kept; tomorrow's when already past."""
    t = F.to_timestamp(F.lit(as_of))
    seconds_into_minute = F.unix_micros(t) - F.unix_micros(F.date_trunc("minute", t))
    base = F.unix_micros(F.date_trunc("day", t)) + predicted_hour.cast("int").cast("bigint") * 3_600_000_000 + seconds_into_minute
    peak = F.when(base < F.unix_micros(t), base + 86_400_000_000).otherwise(base)
    return (peak - F.unix_micros(t)) / 60_000_000


def is_warning(as_of: str, min_lead_minutes: float = 30.0) -> Column:
    """Whether a forecast peak lies at least ``min_lead_minutes`` ahead and inside its interval."""
    return ((minutes_until_peak(F.col("predicted_hour"), as_of) >= min_lead_minutes) & (F.col("start") <= F.col("predicted_hour"))
            & (F.col("predicted_hour") < F.col("end")))


def peak_warnings(scored: DataFrame, intervals: DataFrame, as_of: str, min_lead_minutes: float = 30.0) -> DataFrame:
    """The forecasts that are warnings, with the peak time of ``minutes_until_peak``."""
    minutes = minutes_until_peak(F.col("predicted_hour"), as_of)
    x = scored.join(intervals.select("meter_id", "interval_id", "label"), ["meter_id", "interval_id"])
    x = x.filter(is_warning(as_of, min_lead_minutes))
    return x.select("meter_id", "label", F.bround("predicted_amount", 2).alias("predicted_amount"),
                    F.bround("predicted_hour", 2).alias("predicted_hour"),
                    F.bround("predicted_total", 2).alias("total_predicted_peak"),
                    F.bround(minutes, 0).cast("bigint").alias("minutes_until_peak"),
                    F.col("start").alias("interval_start"), F.col("end").alias("interval_end"))


def peak_alerts(scored: DataFrame, as_of: str, low: float = 30.0, high: float = 45.0) -> DataFrame:
    """Forecasts whose fractional peak hour is ``low`` to ``high`` minutes after ``as_of``'s time of day."""
    t = F.to_timestamp(F.lit(as_of))
    seconds = (F.unix_micros(t) - F.unix_micros(F.date_trunc("minute", t))) / 1e6
    now = F.hour(t) * 60 + F.minute(t) + seconds / 60.0
    minutes = F.col("predicted_hour") * 60 - now
    return scored.select("meter_id", "interval_id", "predicted_hour", "predicted_total",
                         minutes.alias("minutes_until_peak")).filter(F.col("minutes_until_peak").between(low, high))


def with_fallback(statistical: DataFrame, scored: DataFrame) -> DataFrame:
    """Model forecast (amount clamped at 0, reliability 'high') where one exists, else the statistical one."""
    m = scored.select("meter_id", "interval_id", F.col("threshold").alias("_thr"),
                      F.col("predicted_amount").alias("_ma"), F.col("predicted_hour").alias("_mh"))
    x = statistical.join(m, ["meter_id", "interval_id"], "left")
    has = F.col("_mh").isNotNull() | F.col("_ma").isNotNull()
    amount = F.greatest(F.lit(0.0), F.col("_ma"))
    return x.select("meter_id", "interval_id", "label",
                    F.when(has, F.col("_thr") + amount).otherwise(F.col("predicted_total")).alias("predicted_total"),
                    F.when(has, F.col("_mh")).otherwise(F.col("predicted_hour").cast("double")).alias("predicted_hour"),
                    F.when(has, amount).otherwise(F.col("predicted_amount")).alias("predicted_amount"),
                    F.when(has, F.lit("high")).otherwise(F.col("reliability")).alias("reliability"))


def holdout_split(days: DataFrame, seed: int = 42, test_fraction: float = 0.2, mode: str = "random") -> DataFrame:
    """Label each (meter, date) row 'train' or 'test'.

    Random mode hashes (meter, date, seed), so a rerun gives the same split;
    chronological mode puts each meter's last ``test_fraction`` of dates
    (rounded up) in test (a meter's daily table is small, so its window is bounded).
    """
    if mode == "random":
        u = F.pmod(F.xxhash64(F.col("meter_id"), F.col("date"), F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0
        return days.select("meter_id", "date", F.when(u < test_fraction, "test").otherwise("train").alias("split"))
    if mode == "chronological":
        w = Window.partitionBy("meter_id")
        r = F.row_number().over(Window.partitionBy("meter_id").orderBy(F.col("date").desc()))
        n_test = F.ceil(F.count(F.lit(1)).over(w) * test_fraction)
        return days.select("meter_id", "date", F.when(r <= n_test, "test").otherwise("train").alias("split"))
    raise ValueError("mode must be 'random' or 'chronological'")


def forest_forecast(days: DataFrame, split: DataFrame, features: list[str], targets: dict[str, str],
                    seed: int, trees: int = 100, depth: int = 8) -> DataFrame:
    """Two random forests (one per target) trained on 'train' rows; predictions and MAE for 'test' rows.

    ``targets`` maps a target column to its output stem, e.g.
    ``{"total_peak_load": "peak_load"}`` gives ``actual_peak_load`` and ``predicted_peak_load``.
    """
    x = days.join(split, ["meter_id", "date"])
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(x)
    train = assembled.filter(F.col("split") == "train").persist()
    test = assembled.filter(F.col("split") == "test")
    if train.isEmpty():
        # Nothing to learn from: no test row gets a prediction.
        train.unpersist()
        empty = test.limit(0)
        cols = [c for t, stem in targets.items() for c in (F.col(t).cast("double").alias(f"actual_{stem}"),
                                                           F.lit(None).cast("double").alias(f"predicted_{stem}"))]
        return empty.select("meter_id", "date", *cols,
                            *[F.lit(None).cast("double").alias(f"mae_{stem}") for stem in targets.values()])
    try:
        for target, stem in targets.items():
            rf = RandomForestRegressor(featuresCol="_features", labelCol=target, predictionCol=f"predicted_{stem}",
                                       numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="all")
            model = rf.fit(train.withColumn(target, F.col(target).cast("double")))
            test = model.transform(test)
    finally:
        train.unpersist()
    out = test.select("meter_id", "date", *[c for t, stem in targets.items()
                                            for c in (F.col(t).cast("double").alias(f"actual_{stem}"),
                                                      F.col(f"predicted_{stem}"))])
    out = out.checkpoint()  # the errors below read the predictions, which are made once
    maes = [out.agg(F.avg(F.abs(F.col(f"actual_{stem}") - F.col(f"predicted_{stem}")))).scalar().alias(f"mae_{stem}")
            for stem in targets.values()]
    return out.select("*", *maes)


def save_artifact(path: str, intervals: DataFrame, thresholds: DataFrame, models: IntervalModels) -> str:
    """Write intervals, thresholds and models to one folder; the manifest is written last."""
    intervals.write.mode("overwrite").parquet(f"{path}/intervals")
    thresholds.write.mode("overwrite").parquet(f"{path}/thresholds")
    for i, per in models.models.items():
        for key, m in per.items():
            m.write().overwrite().save(f"{path}/models/{i}/{key}")
    manifest = {"features": models.features, "rows": {str(i): n for i, n in models.rows.items()},
                "models": {str(i): sorted(per) for i, per in models.models.items()}}
    spark = intervals.sparkSession
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/manifest")
    return path


def load_artifact(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, IntervalModels]:
    """Load a saved forecaster; raises when no complete artefact is there."""
    try:
        text = spark.read.text(f"{path}/manifest").first()
    except Exception as err:
        raise FileNotFoundError(f"no fitted forecaster at {path}; fit before predicting") from err
    if text is None:
        raise FileNotFoundError(f"no fitted forecaster at {path}; fit before predicting")
    manifest = json.loads(text[0])
    models = IntervalModels(features=manifest["features"], rows={int(i): n for i, n in manifest["rows"].items()})
    for i, keys in manifest["models"].items():
        for key in keys:
            models.models.setdefault(int(i), {})[key] = PipelineModel.load(f"{path}/models/{i}/{key}")
    return spark.read.parquet(f"{path}/intervals"), spark.read.parquet(f"{path}/thresholds"), models


def artifact_exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path:
        return os.path.isdir(os.path.join(path, "manifest"))
    try:
        return spark.read.text(f"{path}/manifest").first() is not None
    except Exception:
        return False


def forecast_overlay(last_rows: DataFrame, thresholds: DataFrame, warnings: DataFrame) -> DataFrame:
    """The data of the forecast chart: recent rows, the base threshold, and one point per warned peak.

    ``last_rows`` is ``meter_id, time, import`` (e.g. the last 24 hourly rows);
    each warning becomes a point at the meter's last time plus its minutes until
    the peak, valued at the predicted total.
    """
    history = last_rows.join(thresholds, "meter_id", "left").select(
        "meter_id", F.lit("history").alias("kind"), "time", F.col("import").alias("value"), "threshold")
    last = last_rows.groupBy("meter_id").agg(F.max("time").alias("_last"))
    points = warnings.join(last, "meter_id").join(thresholds, "meter_id", "left").select(
        "meter_id", F.lit("forecast").alias("kind"),
        F.timestamp_micros(F.unix_micros("_last") + F.col("minutes_until_peak") * 60_000_000).alias("time"),
        F.col("total_predicted_peak").alias("value"), "threshold")
    return history.unionByName(points)
