"""Two series side by side: minute readings against hourly registers, and energy use against temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(rollup: DataFrame, hours: DataFrame) -> DataFrame:
    """Daily energy of each meter by minute readings (``active_power_W``) and by hourly registers (``import``).

    Only hours with a value in both sources add to the energy; hours in one source are counted.
    """
    minute = rollup.where(F.col("active_power_W").isNotNull()).select("meter_id", "time", (F.col("active_power_W") / 1000).alias("_m"))
    hourly = hours.where(F.col("import").isNotNull()).select("meter_id", "time", F.col("import").alias("_h"))
    both = F.col("_m").isNotNull() & F.col("_h").isNotNull()
    days = minute.join(hourly, ["meter_id", "time"], "full").groupBy("meter_id", F.to_date("time").alias("date")).agg(
        F.count_if(both).alias("hours_both"), F.count_if(F.col("_h").isNull()).alias("minute_only_hours"),
        F.count_if(F.col("_m").isNull()).alias("hourly_only_hours"),
        F.sum(F.when(both, F.col("_m"))).alias("minute_kwh"), F.sum(F.when(both, F.col("_h"))).alias("hourly_kwh"))
    off = F.when(F.col("hourly_kwh") != 0, 100 * (F.col("minute_kwh") - F.col("hourly_kwh")) / F.col("hourly_kwh"))
    return days.withColumn("deviation_pct", off)


def temperature_response(hours: DataFrame) -> DataFrame:
    """The least-squares line of each meter's mean daily import over the day's mean temperature.

    Days whose means differ by rounding only count as equal: without a spread of temperatures there is
    no line, and without one of imports no correlation.
    """
    there = hours.where(F.col("import").isNotNull() & F.col("air_temperature").isNotNull())
    days = there.groupBy("meter_id", F.to_date("time").alias("date")).agg(F.avg("air_temperature").alias("x"), F.avg("import").alias("y"))
    spread = lambda c: F.max(c) - F.min(c) > 1e-12 * F.greatest(F.abs(F.max(c)), F.abs(F.min(c)))
    line = days.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_days"), spread("x").alias("_x"), spread("y").alias("_y"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"), F.regr_r2("y", "x").alias("r2"))
    return line.select("meter_id", "n_days", *[F.when(F.col("_x"), F.col(c)).alias(c) for c in ("slope", "intercept")],
                       F.when(F.col("_x") & F.col("_y"), F.least(F.col("r2"), F.lit(1.0))).alias("r2"))
