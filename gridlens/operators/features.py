"""Features of the interval peak forecaster, built from model hours.

Model hours are ``(meter_id, time, hour, import, air_temperature)``, one row
per meter and UTC hour.  A meter's day is cut into forecast intervals at the
valleys of its mean hourly consumption; each hour gets lagged consumption and
temperature, the hour of its meter-day-interval's maximum and its excess over
the meter's median ("base") consumption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators import ordered, ranks

LAG_ROWS = {"lag1_import": 24, "lag2_import": 48, "lag3_import": 72, "lag7_import": 168}
TEMP_LAG_ROWS = {"lag1_temp": 24, "lag2_temp": 48, "lag7_temp": 168}
LAG_COLUMNS = [*LAG_ROWS, *TEMP_LAG_ROWS]


def time_intervals(hours: DataFrame, day_end: int = 23, pooled: bool = False) -> DataFrame:
    """Per meter: intervals between 0, the valleys of mean consumption by hour (ascending) and ``day_end``.

    ``pooled`` takes the mean over all meters, so that every meter gets the same intervals.  The
    hourly profile has 24 rows per meter, so its windows are bounded.
    """
    by = ["hour"] if pooled else ["meter_id", "hour"]
    prof = hours.groupBy(*by).agg(F.avg("import").alias("_mean"))
    meters = hours.select("meter_id").distinct()
    grid = meters.select("meter_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    p = grid.join(prof, by, "left")
    w = Window.partitionBy("meter_id").orderBy("hour")
    prv, nxt = F.lag("_mean").over(w), F.lead("_mean").over(w)
    valley = (F.col("hour").between(1, 22) & (F.col("_mean") < prv) & (F.col("_mean") < nxt))
    valleys = p.select("meter_id", "hour", F.coalesce(valley, F.lit(False)).alias("_v")) \
        .filter(F.col("_v") & (F.col("hour") < day_end)).select("meter_id", F.col("hour").alias("b"))
    bounds = (valleys.unionByName(meters.select("meter_id", F.lit(0).alias("b")))
              .unionByName(meters.select("meter_id", F.lit(day_end).alias("b"))).distinct())
    bw = Window.partitionBy("meter_id").orderBy("b")
    iv = bounds.select("meter_id", F.col("b").alias("start"), F.lead("b").over(bw).alias("end"),
                       (F.row_number().over(bw) - 1).alias("interval_id")).filter(F.col("end").isNotNull())
    return iv.select("meter_id", F.col("interval_id").cast("int").alias("interval_id"),
                     F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"),
                     F.concat(F.lit("Interval "), (F.col("interval_id") + 1).cast("string")).alias("label"))


def base_thresholds(hours: DataFrame, value: str = "import", pooled: bool = False) -> DataFrame:
    """Each meter's exact median consumption (mean of the two middle values for an even count).

    ``pooled`` gives every meter the median over all meters.
    """
    if pooled:
        every = ranks.exact_percentiles(hours.withColumn("_all", F.lit(0)), ["_all"], value, {"threshold": 0.5})
        return hours.select("meter_id").distinct().select("meter_id", every.select("threshold").scalar().alias("threshold"))
    return ranks.exact_percentiles(hours, ["meter_id"], value, {"threshold": 0.5}).drop("n")


def base_peak_split(hours: DataFrame, thresholds: DataFrame, value: str = "import") -> DataFrame:
    x = hours.join(thresholds, "meter_id", "left")
    is_peak = F.coalesce(F.col(value) > F.col("threshold"), F.lit(False))
    return x.select("meter_id", "time", F.col(value).alias("import"), "threshold", is_peak.alias("is_peak"),
                    F.when(is_peak, F.col(value) - F.col("threshold")).otherwise(F.lit(0.0)).alias("peak_amount"))


def assign_interval(hours: DataFrame, intervals: DataFrame) -> DataFrame:
    """Tag each model hour with the interval containing its hour; others are dropped.

    The range condition ``start <= hour < end`` becomes an equi-join on
    (meter, hour) after expanding each interval to its hours (at most 24 rows
    per meter), so no nested loop is planned.
    """
    per_hour = intervals.select("meter_id", "interval_id",
                                F.explode(F.sequence("start", F.col("end") - 1)).alias("hour"))
    return hours.join(per_hour, ["meter_id", "hour"]).select(
        "meter_id", "time", "hour", "interval_id", "import", "air_temperature")


def lag_features(assigned: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Import 24, 48, 72 and 168 rows back and temperature 24, 48 and 168 rows back, per meter.

    Rows, not hours: gaps and dropped hours make a 24-row lag longer than a
    day.  Computed with blocked windows reaching 168 rows back.
    """
    cols = {name: (lambda w, n=n: F.lag("import", n).over(w)) for name, n in LAG_ROWS.items()}
    cols.update({name: (lambda w, n=n: F.lag("air_temperature", n).over(w)) for name, n in TEMP_LAG_ROWS.items()})
    out = ordered.apply_row_frames(assigned, ["meter_id"], ["time"], F.to_date("time"), max(LAG_ROWS.values()), cols)
    return out.select(*(keep or ["meter_id", "time", "interval_id"]), *LAG_COLUMNS)


def peak_hour_label(assigned: DataFrame) -> DataFrame:
    """Hour of the greatest import of each meter-day-interval (earliest on ties), on every row of it.

    Only when no group has a label at all does each row take its group's last hour.
    """
    key = ["meter_id", "_date", "interval_id"]
    a = assigned.withColumn("_date", F.to_date("time"))
    x = a.filter(F.col("import").isNotNull())
    lab = x.groupBy(*key).agg(F.min_by("hour", F.struct(-F.col("import"), F.col("time"))).alias("_label"))
    last = a.groupBy(*key).agg(F.max("hour").alias("_last"))
    groups = last.join(lab, key, "left")
    # Whether any group has a label at all: a scalar subquery, evaluated once.
    any_label = groups.agg(F.coalesce(F.max(F.col("_label").isNotNull().cast("int")), F.lit(0))).scalar()
    g = groups.select(*key, F.when(any_label == 1, F.col("_label"))
                      .otherwise(F.col("_last")).cast("int").alias("peak_hour"))
    return a.join(g, key).select("meter_id", "time", "interval_id", "peak_hour")


def training_features(assigned: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Assigned hours with lags, peak-hour label, threshold and peak amount; rows missing a lag dropped."""
    lags = lag_features(assigned, keep=["meter_id", "time", "hour", "interval_id", "import", "air_temperature"])
    labels = peak_hour_label(assigned).select("meter_id", "time", "peak_hour")
    x = lags.join(labels, ["meter_id", "time"]).join(thresholds, "meter_id", "left")
    is_peak = F.coalesce(F.col("import") > F.col("threshold"), F.lit(False))
    x = x.select("meter_id", "time", "hour", "interval_id", "import", "air_temperature", *LAG_COLUMNS, "peak_hour",
                 "threshold", is_peak.alias("is_peak"),
                 F.when(is_peak, F.col("import") - F.col("threshold")).otherwise(F.lit(0.0)).alias("peak_amount"))
    return x.dropna(subset=LAG_COLUMNS)


def scale_features(training: DataFrame) -> DataFrame:
    """Z-scores of the lag columns per interval (population deviation; 0 where the deviation is 0)."""
    stats = training.groupBy("interval_id").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in LAG_COLUMNS], *[F.stddev_pop(c).alias(f"_s_{c}") for c in LAG_COLUMNS])
    x = training.join(stats, "interval_id")
    z = [F.when(F.col(f"_s_{c}") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(c)
         for c in LAG_COLUMNS]
    return x.select("meter_id", "time", "interval_id", *z)


def upcoming_interval_features(training: DataFrame, intervals: DataFrame, as_of: str) -> DataFrame:
    """Intervals not over at ``as_of`` (``hour < end``), each with its latest feature row at or before it."""
    t = F.to_timestamp(F.lit(as_of))
    open_iv = intervals.filter(F.hour(t) < F.col("end"))
    past = training.filter(F.col("time") <= t)
    latest = past.groupBy("meter_id", "interval_id").agg(
        F.max_by(F.struct("time", *LAG_COLUMNS, "threshold"), F.col("time")).alias("r"))
    j = open_iv.join(latest, ["meter_id", "interval_id"])
    return j.select("meter_id", "interval_id", "start", "end", "r.time", *[f"r.{c}" for c in LAG_COLUMNS], "r.threshold")


def statistical_forecast(assigned: DataFrame, intervals: DataFrame, thresholds: DataFrame, as_of: str) -> DataFrame:
    """History-only forecast per meter and interval with ``hour <= end``: mean level, hour of the maximum, excess."""
    t = F.to_timestamp(F.lit(as_of))
    open_iv = intervals.filter(F.hour(t) <= F.col("end"))
    x = assigned.filter(F.col("import").isNotNull())
    g = x.groupBy("meter_id", "interval_id").agg(
        F.avg("import").alias("predicted_total"),
        F.min_by("hour", F.struct(-F.col("import"), F.col("time"))).alias("predicted_hour"))
    j = open_iv.join(g, ["meter_id", "interval_id"]).join(thresholds, "meter_id", "left")
    return j.select("meter_id", "interval_id", "label", "predicted_total", F.col("predicted_hour").cast("int"),
                    F.greatest(F.lit(0.0), F.col("predicted_total") - F.col("threshold")).alias("predicted_amount"),
                    F.lit("low").alias("reliability"))
