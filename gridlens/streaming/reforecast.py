"""Periodic re-forecasting: land minute readings, learn from them, publish warnings and alerts.

Every trigger (15 minutes in production) the newly landed minute batch is upserted into the clean table,
its hours join the forecaster's training rows, the interval models are fitted anew, and the warnings and
the alerts of the next 30 to 45 minutes are written under the batch's epoch.  The "now" of a forecast is
the newest clean reading.  Epoch partitions are overwritten, so re-processing a batch after a restart
publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import features, forecast
from gridlens.operators.forecast import BoostSettings
from gridlens.plans import inputs
from gridlens.streaming import minute_stream as ms
from gridlens.streaming.training import TrainingTable, hours_of_minutes


PUBLISHED = {
    "warnings": "meter_id string, label string, predicted_amount double, predicted_hour double, total_predicted_peak double, "
                "minutes_until_peak bigint, interval_start int, interval_end int, as_of timestamp, epoch int",
    "alerts": "meter_id string, interval_id int, predicted_hour double, predicted_total double, minutes_until_peak double, as_of timestamp, epoch int",
    "models": "interval_id int, target string, training_rows bigint, trees int, as_of timestamp, epoch int",
}


class Reforecaster:
    """``relearn_days``: how many days of new hours the intervals and thresholds are kept for; the models are fitted each time."""

    def __init__(self, spark: SparkSession, root: str, work: str, settings: BoostSettings = BoostSettings(), relearn_days: int = 7):
        self.spark, self.root, self.work, self.settings, self.relearn_days = spark, root, work.rstrip("/"), settings, relearn_days
        self.tables = ms.MinuteTables(f"{self.work}/tables")
        self.learning = TrainingTable(f"{self.work}/learning")

    def _learn_hours(self, clean: DataFrame, name: str) -> None:
        if not self.learning.is_started(self.spark):
            self.learning.start(inputs.model_hours(self.spark, self.root))
        weather, registry = inputs.weather(self.spark, self.root), inputs.registry(self.spark, self.root)
        self.learning.add(hours_of_minutes(clean, weather, registry), name)
        learnt = self.spark.read.parquet(f"{self.learning.root}/learnt").agg(F.max("date")).scalar()
        if self.learning.hours(self.spark).agg(F.datediff(F.max("date"), learnt)).first()[0] >= self.relearn_days:
            self.learning.learn(self.spark)

    def each_batch(self, batch: DataFrame, epoch: int) -> None:
        clean = self.tables.upsert(batch, epoch)
        newest = self.tables.clean_table(self.spark).agg(F.date_format(F.max("timestamp_utc"), "yyyy-MM-dd HH:mm:ss")).first()[0]
        if newest is None:
            return
        self._learn_hours(clean, ms.batch_name(self.spark, epoch))
        training, intervals = self.learning.training(self.spark), self.learning.intervals(self.spark)
        models = forecast.train_interval_models(training, self.settings)
        upcoming = features.upcoming_interval_features(training, intervals, newest)
        scored = forecast.score_peaks(upcoming, models).checkpoint()
        stamp = [F.to_timestamp(F.lit(newest)).alias("as_of"), F.lit(int(epoch)).alias("epoch")]
        found = {"warnings": forecast.peak_warnings(scored, intervals, newest), "alerts": forecast.peak_alerts(scored, newest),
                 "models": forecast.models_summary(self.spark, models)}
        for name, rows in found.items():
            rows.select("*", *stamp).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{self.work}/{name}")

    def start(self, landing: str, every: str | None = "15 minutes", files_per_batch: int | None = None):
        """Run continuously every ``every``; ``every=None`` processes what has landed and stops."""
        stream = ms.read_landing(self.spark, landing, files_per_batch=files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (stream.writeStream.foreachBatch(self.each_batch)
                .option("checkpointLocation", f"{self.work}/_checkpoint").trigger(**trigger).start())

    def published(self, name: str) -> DataFrame:
        """All ``warnings``, ``alerts`` or ``models`` so far; the latter tell what was fitted, on how many rows."""
        found = ms.dated_rows(self.spark, f"{self.work}/{name}")
        columns = self.spark.createDataFrame([], PUBLISHED[name])
        return columns if found is None else found.select(*columns.columns)
