"""Structured Streaming jobs over landed minute readings.

Sources are landing folders of Parquet files (one or more per landing batch),
read with a declared schema.  All jobs are checkpointed, so a restart resumes
from the last committed micro-batch:

* ``latest_reading_stream``: each meter's newest reading (streaming aggregate,
  complete output rewritten per batch).
* ``accepted_readings_stream``: the monotonic live series.  A per-meter state
  (last accepted instant and running statistics) accepts a reading only if it
  is strictly newer than the last accepted one; each accepted row carries the
  meter's running statistics after it.
* ``MinuteTables``: idempotent upsert of each micro-batch into the clean
  readings table and the hourly rollup, both partitioned by date; only the
  dates a batch touches are rewritten, so late rows update their hours and a
  re-processed batch changes nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridlens.functions.timeparse import nan_to_null, parse_instant
from gridlens.operators import readings
from gridlens.session import is_written
from gridlens.sources.tables import MINUTE_READINGS

# The per-meter state function runs in Python workers; ship this module's code with it
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIVE_COLUMNS = ["meter_id", "timestamp_utc", "received_at", "active_power", "current1", "current2", "current3"]

ACCEPTED_SCHEMA = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("active_power", T.DoubleType()),
    T.StructField("current1", T.DoubleType()),
    T.StructField("current2", T.DoubleType()),
    T.StructField("current3", T.DoubleType()),
    T.StructField("n_accepted", T.LongType()),
    T.StructField("sum_power", T.DoubleType()),
    T.StructField("min_power", T.DoubleType()),
    T.StructField("max_power", T.DoubleType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("last_ts", T.TimestampType()),
    T.StructField("n", T.LongType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
])


def read_landing(spark: SparkSession, folder: str, schema: T.StructType = MINUTE_READINGS,
                 files_per_batch: int | None = None) -> DataFrame:
    """A landing folder of Parquet files as a stream, oldest files first."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def live_values(raw: DataFrame) -> DataFrame:
    """Live-view values of raw minute rows: absent power and currents become 0, currents in amperes.

    Rows whose time does not parse are left out.
    """
    def zero(c: str):
        return F.coalesce(nan_to_null(F.col(c)), F.lit(0.0))

    return (raw.select("meter_id", parse_instant(F.col("time")).alias("timestamp_utc"), "received_at",
                       F.col("batch_id").cast("bigint").alias("batch_id"),
                       zero("a").alias("active_power"), (zero("i1") / 1000).alias("current1"),
                       (zero("i2") / 1000).alias("current2"), (zero("i3") / 1000).alias("current3"))
            .filter(F.col("timestamp_utc").isNotNull()))


def latest_reading_stream(raw_stream: DataFrame) -> DataFrame:
    """Each meter's newest reading (ties: latest landing, then greatest batch)."""
    v = live_values(raw_stream)
    order = F.struct("timestamp_utc", "received_at", "batch_id")
    best = v.groupBy("meter_id").agg(
        F.max_by(F.struct("timestamp_utc", "active_power", "current1", "current2", "current3"), order).alias("b"))
    return best.select("meter_id", "b.timestamp_utc", "b.active_power", "b.current1", "b.current2", "b.current3")


def _naive_utc(t) -> pd.Timestamp:
    t = pd.Timestamp(t)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo is not None else t


def _accept(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Accept rows strictly newer than the last accepted one, in arrival order; keep running statistics."""
    pdf = pd.concat(list(frames), ignore_index=True)
    if pdf.empty:
        return
    if state.exists:
        last_ts, n, total, low, high = state.get
    else:
        last_ts, n, total, low, high = None, 0, 0.0, None, None
        seed = pdf["seed_ts"].dropna() if "seed_ts" in pdf else pd.Series(dtype="datetime64[ns]")
        if len(seed):
            last_ts = seed.iloc[0]
    pdf = pdf.sort_values(["_arrival1", "_arrival2", "_arrival3"], kind="stable", na_position="last")
    ts = pd.to_datetime(pdf["timestamp_utc"]).to_numpy(dtype="datetime64[ns]")
    start = np.iinfo(np.int64).min if last_ts is None else _naive_utc(last_ts).value
    # A row is accepted iff it is newer than every earlier row (accepted rows are strictly increasing).
    as_int = ts.astype("int64")
    prev_max = np.maximum.accumulate(np.concatenate(([start], as_int)))[:-1]
    ok = as_int > prev_max
    acc = pdf.loc[ok].copy()
    if not acc.empty:
        p = acc["active_power"].to_numpy(dtype="float64")
        acc["n_accepted"] = n + np.arange(1, len(acc) + 1, dtype="int64")
        acc["sum_power"] = total + np.cumsum(p)
        acc["min_power"] = np.minimum.accumulate(p) if low is None else np.minimum.accumulate(np.minimum(p, low))
        acc["max_power"] = np.maximum.accumulate(p) if high is None else np.maximum.accumulate(np.maximum(p, high))
        last = acc.iloc[-1]
        state.update((pd.Timestamp(last["timestamp_utc"]).to_pydatetime(), int(last["n_accepted"]),
                      float(last["sum_power"]), float(last["min_power"]), float(last["max_power"])))
        yield acc[[f.name for f in ACCEPTED_SCHEMA.fields]]
    elif last_ts is not None and not state.exists:
        state.update((pd.Timestamp(last_ts).to_pydatetime(), 0, 0.0, None, None))


def accepted_readings_stream(values: DataFrame, arrival: list[str], seeds: DataFrame | None = None) -> DataFrame:
    """The monotonic live series with running statistics, from a stream of live values.

    ``arrival`` names up to three columns giving the arrival order within a
    batch; ``seeds`` (``meter_id, seed_ts``, static) starts a meter's state at
    an earlier instant, e.g. the end of its history.
    """
    cols = (arrival + [arrival[-1]] * 3)[:3]
    v = values.select("meter_id", "timestamp_utc", "received_at", "active_power", "current1", "current2", "current3",
                      *[F.col(c).alias(f"_arrival{i + 1}") for i, c in enumerate(cols)])
    if seeds is not None:
        v = v.join(seeds, "meter_id", "left")
    else:
        v = v.withColumn("seed_ts", F.lit(None).cast("timestamp"))
    return v.groupBy("meter_id").applyInPandasWithState(
        _accept, ACCEPTED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def running_stats(accepted: DataFrame) -> DataFrame:
    """Per meter, the statistics after its latest accepted row."""
    last = accepted.groupBy("meter_id").agg(F.max_by(F.struct(*[c for c in accepted.columns if c != "meter_id"]),
                                                     F.col("n_accepted")).alias("r"))
    return last.select("meter_id", F.col("r.active_power").alias("current_power"),
                       (F.col("r.sum_power") / F.col("r.n_accepted")).alias("mean_power"),
                       F.col("r.max_power").alias("max_power"), F.col("r.min_power").alias("min_power"),
                       (F.col("r.sum_power") / 1000).alias("total_energy"),
                       F.col("r.n_accepted").alias("n_accepted"))


def run_available(stream: DataFrame, out: str, checkpoint: str, mode: str = "append") -> None:
    """Process everything landed so far into a Parquet folder, then stop (restartable)."""
    if mode == "append":
        w = stream.writeStream.format("parquet").option("path", out).outputMode("append")
    else:
        w = stream.writeStream.outputMode(mode).foreachBatch(
            lambda df, _epoch: df.write.mode("overwrite").parquet(out))
    q = w.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def dated_rows(spark: SparkSession, path: str, dates: DataFrame | None = None) -> DataFrame | None:
    """The rows of a table partitioned by ``date`` (of the given dates only), or None while nothing was written.

    The dates are few and sent to every task, so the table is neither shuffled nor read beyond them.
    """
    try:
        table = spark.read.parquet(path)
    except AnalysisException as e:  # any other failure must not pass for an empty table
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it
            raise
        return None
    return table if dates is None else table.join(F.broadcast(dates), "date", "left_semi")


def replace_dates(rows: Callable[[], DataFrame], stage: str, table: str, spark: SparkSession) -> DataFrame:
    """Replace the dates of ``rows()`` in a table partitioned by ``date``; return the new rows.

    Rows are written as they lie, so those of a date should already lie together in a few tasks.
    ``rows`` may read the table itself: its result is first written to ``stage``.  When the replacement
    stops halfway, dates may be missing from the table, so a rerun with the same ``stage`` takes the
    rows from there and does not compute them again.
    """
    if not is_written(spark, stage):
        rows().write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd").parquet(stage)
    staged = spark.read.parquet(stage)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy("date").parquet(table)
    return staged


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """The name of a micro-batch: the same when a stream is resumed, another for a new stream."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId') or 'batch'}-{batch_id}"


class MinuteTables:
    """Idempotent upsert of landed minute batches into the clean table and the hourly rollup.

    Both tables are partitioned by UTC ``date``.  For a batch, the clean rows of
    the dates it touches are merged with it (latest landing wins) and those
    date partitions are rewritten, then the hourly rollup of the same dates is
    recomputed from the merged rows.  A log records the batches that are done:
    a batch that comes again is skipped, and one that was stopped halfway is
    finished from its staged rows.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.clean = f"{self.root}/clean"
        self.hourly = f"{self.root}/hourly"
        self.log = f"{self.root}/_batches"

    def _merged(self, batch: DataFrame) -> DataFrame:
        fresh = readings.standardize_minute(batch)
        existing = dated_rows(batch.sparkSession, self.clean, fresh.select(F.to_date("timestamp_utc").alias("date")).distinct())
        return readings.latest_by_date(fresh if existing is None else existing.drop("date").unionByName(fresh))

    def is_done(self, spark: SparkSession, name: str) -> bool:
        return is_written(spark, f"{self.log}/batch={name}")

    def merge(self, batch: DataFrame, name: str) -> DataFrame:
        """Merge the landed rows of a batch; return the clean rows of the dates that it touches.

        The first batch of a table has nothing to lose and is written at once, without a staged copy.
        """
        spark = batch.sparkSession
        stage = f"{self.root}/_staging/{name}"
        if self.is_done(spark, name):
            return spark.read.parquet(stage if is_written(spark, stage) else self.clean)
        if dated_rows(spark, self.clean) is None:
            self._merged(batch).write.mode("overwrite").option("compression", "zstd").partitionBy("date").parquet(self.clean)
            merged = dated_rows(spark, self.clean)
            merged = self._merged(batch.limit(0)) if merged is None else merged
        else:
            merged = replace_dates(lambda: self._merged(batch), stage, self.clean, spark)
        hourly = readings.hourly_rollup(merged).withColumn("date", F.to_date("time")).hint("rebalance", "date")
        hourly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(self.hourly)
        merged.agg(F.count(F.lit(1)).alias("clean_rows")).write.mode("overwrite").parquet(f"{self.log}/batch={name}")
        return merged

    def upsert(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """``merge`` for a micro-batch of a stream."""
        return self.merge(batch, batch_name(batch.sparkSession, batch_id))

    def start(self, raw_stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        def each_batch(batch: DataFrame, batch_id: int) -> None:
            self.upsert(batch, batch_id)

        w = raw_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
        return w.trigger(**(trigger or {"availableNow": True})).start()

    def clean_table(self, spark: SparkSession, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
        """The clean readings; of a range of days, only their partitions are read."""
        found = dated_rows(spark, self.clean)
        if found is None:  # nothing but rows without a time has landed
            return readings.clean_readings(spark.createDataFrame([], MINUTE_READINGS))
        for day, inside in ((first_day, F.col("date") >= F.lit(first_day).cast("date")), (last_day, F.col("date") <= F.lit(last_day).cast("date"))):
            found = found if day is None else found.where(inside)
        return found.select(*readings.CLEAN_COLUMNS)

    def hourly_table(self, spark: SparkSession) -> DataFrame:
        found = dated_rows(spark, self.hourly)
        found = readings.hourly_rollup(self.clean_table(spark)) if found is None else found
        return found.select("meter_id", "time", "active_power_W", "reactive_power_VAr", "n_readings")
