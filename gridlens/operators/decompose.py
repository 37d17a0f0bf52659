"""Daily load decomposition and daily features for day-ahead peak forecasting.

Two families:

* Normalised hourly profiles of complete meter-days, split into base and
  peak around the day's median (``normalize_profiles`` .. ``daily_lag_features``).
* Morphological components of full 15-minute days: three rounds of moving
  max-min averaging, their signed branches and daily maxima
  (``morphological_imfs`` .. ``component_lag_features``).

Every window here is partitioned by a meter-day (at most 96 slots) or by a
meter's daily table (one row per day), so no window holds an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import slot_start
from gridlens.operators.segments import complete_days

P = "active_power_W"
TS = "timestamp_utc"


def hourly_profiles_of_complete_days(clean: DataFrame, min_rows: int = 1152) -> DataFrame:
    """Long daily profile matrix of complete meter-days: all 24 hours, ``raw`` NULL when absent."""
    rows = complete_days(clean, min_rows)
    means = rows.groupBy("meter_id", "date", F.hour(TS).alias("hour")).agg(F.avg(P).alias("raw"))
    days = rows.select("meter_id", "date").distinct()
    grid = days.select("meter_id", "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(means, ["meter_id", "date", "hour"], "left")


def normalize_profiles(profiles: DataFrame) -> DataFrame:
    """Scale a day's 24 hourly means by its maximum when all are present and the maximum is positive."""
    day = Window.partitionBy("meter_id", "date")
    m = F.max("raw").over(day)
    full = F.count("raw").over(day) == 24
    ok = full & (m > 0)
    return profiles.select("meter_id", "date", F.col("hour").cast("int").alias("hour"), "raw",
                           F.when(ok, F.col("raw") / m).otherwise(F.col("raw")).alias("value"),
                           ok.alias("is_normalized"))


def mean_normalized_profile(normalized: DataFrame) -> DataFrame:
    return normalized.groupBy("meter_id", "hour").agg(F.avg("value").alias("mean_value"))


def profile_extrema(profile: DataFrame, value: str = "mean_value") -> DataFrame:
    """Local peaks and valleys of each meter's 24-hour profile.

    Runs of equal consecutive values are collapsed; a run is a peak when the
    runs on both sides exist and are lower, a valley when both are higher.
    The reported hour is the run's middle, rounded down.
    """
    full = profile.groupBy("meter_id").agg(F.count(value).alias("_n")).filter(F.col("_n") == 24)
    p = profile.join(full.select("meter_id"), "meter_id", "left_semi")
    w = Window.partitionBy("meter_id").orderBy("hour")
    starts = F.coalesce(F.col(value) != F.lag(value).over(w), F.lit(True)).cast("int")
    p = p.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = p.groupBy("meter_id", "_run").agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"),
                                             F.first(value).alias("_v"))
    rw = Window.partitionBy("meter_id").orderBy("_run")
    runs = runs.withColumn("_pv", F.lag("_v").over(rw)).withColumn("_nv", F.lead("_v").over(rw))
    mid = F.floor((F.col("_first") + F.col("_last")) / 2).cast("int")
    kind = (F.when((F.col("_pv") < F.col("_v")) & (F.col("_nv") < F.col("_v")), F.lit("peak"))
            .when((F.col("_pv") > F.col("_v")) & (F.col("_nv") > F.col("_v")), F.lit("valley")))
    return runs.select("meter_id", kind.alias("kind"), mid.alias("hour")).filter(F.col("kind").isNotNull())


def daily_decomposition(normalized: DataFrame) -> DataFrame:
    """Base and peak load of a meter-day around the median of its 24 values, and the hour of greatest excess."""
    med = normalized.groupBy("meter_id", "date").agg(F.median("value").alias("_b"), F.count("value").alias("_nn"),
                                                     F.count(F.lit(1)).alias("_rows"))
    x = normalized.join(med, ["meter_id", "date"])
    excess = F.col("value") - F.col("_b")
    g = x.groupBy("meter_id", "date", "_nn", "_rows").agg(
        F.sum(F.least(F.col("value"), F.col("_b"))).alias("_base"),
        F.sum(F.greatest(excess, F.lit(0.0))).alias("_peak"),
        F.min_by("hour", F.struct(-excess, F.col("hour"))).alias("_hour"))
    ok = (F.col("_nn") == 24) & (F.col("_rows") == 24)
    return g.select("meter_id", "date", F.when(ok, F.col("_base")).alias("total_base_load"),
                    F.when(ok, F.col("_peak")).alias("total_peak_load"),
                    F.when(ok, F.col("_hour")).cast("int").alias("peak_load_hour"))


def daily_temperature(hourly_temperature: DataFrame) -> DataFrame:
    """Mean air temperature per UTC date over all hourly rows of all meters."""
    return hourly_temperature.groupBy(F.to_date("time").alias("date")).agg(F.avg("air_temperature").alias("temperature"))


def daily_temperature_join(decomposed: DataFrame, temperatures: DataFrame) -> DataFrame:
    return decomposed.join(temperatures, "date", "left").select(
        "meter_id", "date", "total_base_load", "total_peak_load", "peak_load_hour", "temperature")


def daily_lag_features(days: DataFrame) -> DataFrame:
    """Peak load 1, 2 and 7 rows earlier per meter (missing days skipped), incomplete rows dropped.

    A meter's daily table has one row per day, so the per-meter window is bounded.
    """
    w = Window.partitionBy("meter_id").orderBy("date")
    x = days.select("*", *[F.lag("total_peak_load", k).over(w).alias(f"lag{k}") for k in (1, 2, 7)])
    x = x.dropna(subset=["lag1", "lag2", "lag7", "temperature", "total_peak_load", "peak_load_hour"])
    return x.select("meter_id", "date", "lag1", "lag2", "lag7", "temperature", "total_peak_load", "peak_load_hour")


def morphological_imfs(slots: DataFrame, rounds: int = 3, before: int = 4, after: int = 3) -> DataFrame:
    """Components of each full meter-day by repeated moving max-min averaging.

    At slot i the moving max and min cover slots i-4 .. i+3 clipped to the day;
    ``m = (max + min) / 2``, the component is ``res - m`` and ``m`` becomes the
    next residual.  The components and the final residual add up to the power.
    """
    w = Window.partitionBy("meter_id", "date").orderBy("slot_start").rowsBetween(-before, after)
    x = slots.withColumn("_res0", F.col("power"))
    for k in range(1, rounds + 1):
        prev = F.col(f"_res{k - 1}")
        m = (F.max(prev).over(w) + F.min(prev).over(w)) / 2
        x = x.withColumn(f"_res{k}", m).withColumn(f"imf{k}", prev - F.col(f"_res{k}"))
    return x.select("meter_id", "date", "slot_start", "power", *[f"imf{k}" for k in range(1, rounds + 1)],
                    F.col(f"_res{rounds}").alias("residual"))


def signed_branches(imfs: DataFrame) -> DataFrame:
    pos = [F.greatest(F.col(f"imf{k}"), F.lit(0.0)).alias(f"c{k - 1}") for k in (1, 2, 3)]
    neg = [F.greatest(-F.col(f"imf{k}"), F.lit(0.0)).alias(f"c{k + 2}") for k in (1, 2, 3)]
    return imfs.select("meter_id", "date", "slot_start", "power", *pos, *neg)


def daily_component_features(branches: DataFrame, slot_temperature: DataFrame) -> DataFrame:
    """Per meter-day: branch maxima, base (sum of the last branch), peak time and mean temperature."""
    x = branches.join(slot_temperature, ["meter_id", "slot_start"], "left")
    peak = F.min_by("slot_start", F.struct(-F.col("power"), F.col("slot_start")))
    g = x.groupBy("meter_id", "date").agg(*[F.max(f"c{i}").alias(f"c{i}") for i in range(6)],
                                          F.sum("c5").alias("base"), peak.alias("_peak"),
                                          F.avg("slot_temp").alias("temp"))
    return g.select("meter_id", "date", *[f"c{i}" for i in range(6)], "base",
                    (F.hour("_peak") + F.minute("_peak") / 60.0).alias("peak_hr"), "temp")


def slot_temperature(enriched: DataFrame, step_seconds: int = 900) -> DataFrame:
    """Mean non-null air temperature of the readings in each slot."""
    return enriched.groupBy("meter_id", slot_start(TS, step_seconds).alias("slot_start")).agg(
        F.avg("air_temperature").alias("slot_temp"))


def component_lag_features(days: DataFrame) -> DataFrame:
    w = Window.partitionBy("meter_id").orderBy("date")
    x = days.select("meter_id", "date", "temp", "c0", "peak_hr",
                    *[F.lag("c0", k).over(w).alias(f"lag{k}_c0") for k in (1, 2, 7)])
    out = x.select("meter_id", "date", "lag1_c0", "lag2_c0", "lag7_c0", "temp", "c0", "peak_hr")
    return out.dropna()
