"""Load profiles of clean readings and hourly series.

All are hash aggregations keyed by meter (and a calendar part), so Spark runs
a partial aggregate before the shuffle; per-meter statistics that need the
sorted values go through ``gridlens.operators.ranks``.  Calendar parts are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import calendar_columns, is_weekend, minute_of_day, weekday
from gridlens.operators import ordered, ranks
from gridlens.operators.readings import CLEAN_MEASURES

P = "active_power_W"
TS = "timestamp_utc"


def calendar_features(clean: DataFrame) -> DataFrame:
    cal = calendar_columns(TS)
    return clean.select("meter_id", TS, P, *[c.alias(n) for n, c in cal.items()])


def power_factor(clean: DataFrame) -> DataFrame:
    """Apparent power and power factor per reading, with the meter's mean factor.

    The mean is a per-meter aggregate joined back (one small row per meter),
    not a window over a whole meter.
    """
    p, q = F.col(P), F.col("reactive_power_VAr")
    s = F.sqrt(p * p + q * q)
    rows = clean.select("meter_id", TS, s.alias("apparent_power"),
                        F.when(s != 0, p / s).alias("power_factor"))
    means = rows.groupBy("meter_id").agg(F.avg("power_factor").alias("mean_power_factor"))
    return ordered.join_per_series(rows, means, ["meter_id"], TS)


def describe_power(clean: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per meter."""
    base = clean.filter(F.col(P).isNotNull()).groupBy("meter_id").agg(
        F.count(P).alias("n"), F.avg(P).alias("mean"), F.stddev_samp(P).alias("std"),
        F.min(P).alias("min"), F.max(P).alias("max"))
    q = ranks.exact_percentiles(clean, ["meter_id"], P, {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    return base.join(q, "meter_id").select("meter_id", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def meter_statistics(clean: DataFrame) -> DataFrame:
    return clean.groupBy("meter_id").agg(
        F.avg(P).alias("mean_power"), F.max(P).alias("max_power"), F.min(P).alias("min_power"),
        F.stddev_samp(P).alias("std_power"), F.count(F.lit(1)).alias("total_readings"),
        F.min(TS).alias("first_ts"), F.max(TS).alias("last_ts"))


def hour_of_day_profile(series: DataFrame, value: str = "import") -> DataFrame:
    return series.groupBy("meter_id", F.hour("time").alias("hour")).agg(
        F.avg(value).alias("mean_import"), F.max(value).alias("max_import"), F.count(F.lit(1)).alias("n_rows"))


def minute_of_day_profile(clean: DataFrame) -> DataFrame:
    return clean.groupBy("meter_id", minute_of_day(TS).alias("minute_of_day")).agg(F.avg(P).alias("mean_power"))


def day_of_week_profile(clean: DataFrame) -> DataFrame:
    return clean.groupBy("meter_id", weekday(TS).alias("weekday"), minute_of_day(TS).alias("minute_of_day")) \
        .agg(F.avg(P).alias("mean_power"))


def weekday_weekend_profile(clean: DataFrame) -> DataFrame:
    we = is_weekend(TS)
    return clean.groupBy("meter_id", F.hour(TS).alias("hour")).agg(
        F.avg(F.when(~we, F.col(P))).alias("weekday_mean"), F.avg(F.when(we, F.col(P))).alias("weekend_mean"))


def daily_profile_matrix(rollup: DataFrame, value: str = "active_power_W") -> DataFrame:
    """One row per meter and UTC date, hourly means as ``hour_0`` ... ``hour_23``.

    Conditional aggregation with the 24 hours given up front (no pivot discovery job).
    """
    h = F.hour("time")
    return rollup.groupBy("meter_id", F.to_date("time").alias("date")).agg(
        *[F.max(F.when(h == i, F.col(value))).alias(f"hour_{i}") for i in range(24)])


def daily_peaks(clean: DataFrame) -> DataFrame:
    """Daily maximum per meter and its first occurrence (earliest instant wins ties)."""
    x = clean.filter(F.col(P).isNotNull())
    g = x.groupBy("meter_id", F.to_date(TS).alias("date")).agg(
        F.max(P).alias("daily_max"), F.min_by(TS, F.struct(-F.col(P), F.col(TS))).alias("peak_ts"))
    return g.select("meter_id", "date", "daily_max", "peak_ts", F.hour("peak_ts").alias("peak_hour"),
                    weekday("date").alias("weekday"), (weekday("date") >= 5).alias("is_weekend"))


def peak_hour_distribution(peaks: DataFrame) -> DataFrame:
    return peaks.groupBy("meter_id", "peak_hour", "is_weekend").agg(F.count(F.lit(1)).alias("n_days"))


def daily_base_load(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col(P).isNotNull()).groupBy("meter_id", F.to_date(TS).alias("date")) \
        .agg(F.min(P).alias("base_load"))


def load_summary(clean: DataFrame) -> DataFrame:
    """Peak, mean, mean daily base load and the peak-to-average ratio per meter."""
    x = clean.filter(F.col(P).isNotNull())
    daily = x.groupBy("meter_id", F.to_date(TS).alias("date")).agg(
        F.max(P).alias("_mx"), F.sum(P).alias("_s"), F.count(P).alias("_c"), F.min(P).alias("_mn"))
    g = daily.groupBy("meter_id").agg(F.max("_mx").alias("peak_load"),
                                      (F.sum("_s") / F.sum("_c")).alias("mean_load"),
                                      F.avg("_mn").alias("base_load"))
    return g.select("meter_id", "peak_load", "mean_load", "base_load",
                    F.try_divide(F.col("peak_load"), F.col("mean_load")).alias("peak_to_average"))


def weekend_ratio(clean: DataFrame) -> DataFrame:
    x = clean.filter(F.col(P).isNotNull())
    we = is_weekend(TS)
    g = x.groupBy("meter_id").agg(F.avg(F.when(~we, F.col(P))).alias("weekday_mean"),
                                  F.avg(F.when(we, F.col(P))).alias("weekend_mean"))
    return g.select("meter_id", "weekday_mean", "weekend_mean",
                    F.when(F.col("weekday_mean") != 0, F.col("weekend_mean") / F.col("weekday_mean"))
                    .alias("weekend_ratio"))


def minute_coverage(clean: DataFrame) -> DataFrame:
    """Share of minutes without a reading over each meter's observed span."""
    g = clean.groupBy("meter_id").agg(F.min(TS).alias("first_ts"), F.max(TS).alias("last_ts"),
                                      F.count(F.lit(1)).alias("n_readings"))
    span = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 60_000_000).cast("bigint")
    g = g.withColumn("span_minutes", span)
    return g.select("meter_id", "first_ts", "last_ts", "n_readings", "span_minutes",
                    (100.0 * (1 - F.col("n_readings") / (F.col("span_minutes") + 1))).alias("missing_pct"))


def load_duration_curve(clean: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Power values in descending order against the share of time exceeded.

    Built from the counts of distinct values: each (meter, value) run of equal
    values is expanded into its consecutive positions in chunks of at most
    ``chunk`` rows, and chunks are spread before expansion, so a long run of
    one repeated value is not generated by one task.
    """
    r = ranks.value_ranks(clean, ["meter_id"], P, descending=True)
    chunks = r.select("meter_id", F.col(P).alias("power"), "_start", "_c", "_n",
                      F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / chunk))).alias("_k"))
    chunks = chunks.repartition("meter_id", "power", "_k")
    first = F.col("_start") + F.col("_k") * chunk
    last = F.least(F.col("_start") + F.col("_c"), first + chunk) - 1
    rows = chunks.select("meter_id", "power", "_n", F.explode(F.sequence(first, last)).alias("position"))
    pct = F.when(F.col("_n") > 1, 100.0 * F.col("position") / (F.col("_n") - 1))
    return rows.select("meter_id", F.col("position").cast("bigint").alias("position"), "power", pct.alias("pct_time"))


def load_duration_markers(clean: DataFrame) -> DataFrame:
    """Power at positions floor(0.05 n) and floor(0.5 n) of the descending order (no interpolation).

    Descending position q is ascending position n - 1 - q; both are read with
    the bucket-located lookup of ``ranks.values_at_positions``.
    """
    offsets = ranks.bucket_offsets(clean, ["meter_id"], P)
    sizes = offsets.groupBy("meter_id").agg(F.max("_n").alias("n"))
    targets = None
    for name, share in (("p5_load", 0.05), ("p50_load", 0.5)):
        t = sizes.select("meter_id", "n", F.lit(name).alias("_name"),
                         (F.col("n") - 1 - F.floor(F.col("n") * share)).cast("bigint").alias("_q"))
        targets = t if targets is None else targets.unionByName(t)
    v = ranks.values_at_positions(clean, ["meter_id"], P, targets, offsets)
    return v.groupBy("meter_id", "n").agg(F.max(F.when(F.col("_name") == "p5_load", F.col("_val"))).alias("p5_load"),
                                          F.max(F.when(F.col("_name") == "p50_load", F.col("_val"))).alias("p50_load"))


def top_peak_hours(peaks: DataFrame, k: int = 3) -> DataFrame:
    """The k hours in which a meter's daily peak falls most often (ties to the smaller hour)."""
    c = peaks.groupBy("meter_id", "peak_hour").agg(F.count(F.lit(1)).alias("n_days"))
    w = Window.partitionBy("meter_id").orderBy(F.col("n_days").desc(), F.col("peak_hour").asc())
    return c.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("meter_id", F.col("rank").cast("int").alias("rank"), "peak_hour", "n_days")


def historical_peak_hour(profile: DataFrame) -> DataFrame:
    """Hour of day with the greatest mean consumption per meter (ties to the smaller hour)."""
    x = profile.filter(F.col("mean_import").isNotNull())
    return x.groupBy("meter_id").agg(
        F.min_by("hour", F.struct(-F.col("mean_import"), F.col("hour"))).alias("peak_hour"),
        F.max("mean_import").alias("peak_mean"))


def representative_days(clean: DataFrame, min_rows: int = 1380) -> DataFrame:
    """Earliest well-covered weekday and weekend date per meter."""
    d = clean.groupBy("meter_id", F.to_date(TS).alias("date")).agg(F.count(F.lit(1)).alias("_n"))
    d = d.filter(F.col("_n") >= min_rows)
    we = weekday("date") >= 5
    meters = clean.select("meter_id").distinct()
    g = d.groupBy("meter_id").agg(F.min(F.when(~we, F.col("date"))).alias("weekday_date"),
                                  F.min(F.when(we, F.col("date"))).alias("weekend_date"))
    return meters.join(g, "meter_id", "left")


def latest_reading(clean: DataFrame, as_of: str, minutes: int = 5) -> DataFrame:
    """Each meter's newest clean reading in the ``minutes`` up to ``as_of``; meters without one are absent."""
    t = F.to_timestamp(F.lit(as_of))
    recent = clean.filter((F.col(TS) >= t - F.expr(f"INTERVAL {int(minutes)} MINUTES")) & (F.col(TS) <= t))
    best = recent.groupBy("meter_id").agg(F.max_by(F.struct(TS, *CLEAN_MEASURES), F.col(TS)).alias("r"))
    return best.select("meter_id", f"r.{TS}", *[f"r.{m}" for m in CLEAN_MEASURES])
