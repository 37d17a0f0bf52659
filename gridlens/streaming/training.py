"""The forecaster's hours and training rows as tables that grow with what lands.

Both are partitioned by UTC date.  New hours change the training rows of their own dates and of the
later ones only; the lags of those rows reach back into each meter's last 168 hours before them, which
are read from the few dates that hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators import features
from gridlens.streaming.minute_stream import dated_rows, replace_dates

HOUR_COLUMNS = ["meter_id", "time", "hour", "import", "air_temperature"]
LOOKBACK_ROWS = max(features.LAG_ROWS.values())


def hours_of_minutes(clean: DataFrame, weather: DataFrame, registry: DataFrame, max_power_W: float = 1e8) -> DataFrame:
    """Model hours from minute readings: the mean power of an hour as its energy in kWh, and the temperature observed at it.

    Power above ``max_power_W``, more than any building draws, is a fault of the meter and left out.
    """
    at = weather.groupBy("station_id", "time").agg(F.avg("air_temperature").alias("air_temperature"))
    hourly = clean.groupBy("meter_id", F.date_trunc("hour", "timestamp_utc").alias("time")).agg(
        (F.avg(F.when(F.col("active_power_W") <= max_power_W, F.col("active_power_W"))) / 1000).alias("import"))
    return (hourly.join(registry.select("meter_id", "station_id"), "meter_id", "left").join(at, ["station_id", "time"], "left")
            .withColumn("hour", F.hour("time")).select(*HOUR_COLUMNS))


def last_rows(rows: DataFrame, n: int) -> DataFrame:
    """Each meter's last ``n`` rows; the limit works before the shuffle."""
    recent = Window.partitionBy("meter_id").orderBy(F.col("time").desc())
    return rows.withColumn("_recency", F.row_number().over(recent)).where(F.col("_recency") <= n).drop("_recency")


class TrainingTable:
    """Hours, training rows and what they rest on (intervals and thresholds), under one folder."""

    def __init__(self, root: str, lookback_days: int = 28):
        self.root, self.lookback_days = root.rstrip("/"), lookback_days
        self.hours_path, self.training_path = f"{self.root}/hours", f"{self.root}/training"

    def is_started(self, spark: SparkSession) -> bool:
        return dated_rows(spark, f"{self.root}/learnt") is not None

    def hours(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.hours_path)

    def training(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.training_path).drop("date")

    def _learnt(self, spark: SparkSession, name: str) -> DataFrame:
        """The intervals or thresholds that were learnt last."""
        table = spark.read.parquet(f"{self.root}/{name}")
        return table.where(F.col("date") == spark.read.parquet(f"{self.root}/learnt").agg(F.max("date")).scalar()).drop("date")

    def intervals(self, spark: SparkSession) -> DataFrame:
        return self._learnt(spark, "intervals")

    def thresholds(self, spark: SparkSession) -> DataFrame:
        return self._learnt(spark, "thresholds")

    def start(self, history: DataFrame) -> None:
        """Fill the tables from the model hours known so far."""
        history.select(*HOUR_COLUMNS, F.lit(False).alias("from_minutes"), F.to_date("time").alias("date")).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy("date").parquet(self.hours_path)
        self.learn(history.sparkSession)

    def learn(self, spark: SparkSession) -> None:
        """Learn intervals and thresholds from all hours, and write the training rows of all dates anew."""
        hours = self.hours(spark)
        day = hours.agg(F.coalesce(F.max("date"), F.lit("1970-01-01").cast("date")).alias("date"))
        newest = str(day.first()[0])
        for name, table in (("intervals", features.time_intervals(hours)), ("thresholds", features.base_thresholds(hours))):
            table.withColumn("date", F.lit(newest).cast("date")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("date").parquet(f"{self.root}/{name}")
        day.withColumn("at", F.lit(1)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(f"{self.root}/learnt")
        self._write(spark, features.assign_interval(hours, self.intervals(spark)), "static")

    def _write(self, spark: SparkSession, assigned: DataFrame, mode: str, first_day: str = "0001-01-01") -> None:
        rows = features.training_features(assigned, self.thresholds(spark)).withColumn("date", F.to_date("time"))
        rows.where(F.col("date") >= F.lit(first_day).cast("date")).write.mode("overwrite").option(
            "partitionOverwriteMode", mode).partitionBy("date").parquet(self.training_path)

    def _before(self, spark: SparkSession, first_day: str) -> DataFrame:
        """Each meter's last assigned hours before a day.  Only meters with gaps need more than the last few weeks."""
        day = F.lit(first_day).cast("date")
        early = features.assign_interval(self.hours(spark).where(F.col("date") < day), self.intervals(spark))
        near = last_rows(early.where(F.to_date("time") >= F.date_sub(day, self.lookback_days)), LOOKBACK_ROWS)
        full = near.groupBy("meter_id").count().where(F.col("count") == LOOKBACK_ROWS)
        return near.join(full, "meter_id", "left_semi").unionByName(last_rows(early.join(full, "meter_id", "left_anti"), LOOKBACK_ROWS))

    def add(self, landed: DataFrame, stage: str) -> None:
        """Add hours, and renew the training rows from their first date on.

        An hour that already has a value keeps it, unless it came from minute readings as well: those of
        ``landed`` are complete for their hours.  ``stage`` names the batch, for a rerun after a stop.
        """
        spark = landed.sparkSession

        def merged() -> DataFrame:
            new = landed.select(*HOUR_COLUMNS, F.to_date("time").alias("date"), F.lit(True).alias("from_minutes"))
            known = dated_rows(spark, self.hours_path, new.select("date").distinct())
            both = new.withColumn("_new", F.lit(1))
            if known is not None:
                both = both.unionByName(known.withColumn("_new", F.lit(0)))
            order = F.struct(F.col("import").isNotNull(), ~F.col("from_minutes"), "_new")
            rows = both.groupBy("meter_id", "time").agg(F.max_by(F.struct("hour", "import", "air_temperature", "date", "from_minutes"), order).alias("r"))
            return rows.select("meter_id", "time", "r.*").hint("rebalance", "date")

        first_day = replace_dates(merged, f"{self.root}/_staging/{stage}", self.hours_path, spark).agg(F.min("date")).first()[0]
        if first_day is None:
            return
        later = features.assign_interval(self.hours(spark).where(F.col("date") >= F.lit(str(first_day)).cast("date")), self.intervals(spark))
        self._write(spark, self._before(spark, str(first_day)).unionByName(later), "dynamic", str(first_day))
