"""Variability of unit energy series: overall, rolling by time and rolling by rows.

A unit series is ``(data_href, start_utc, start_local, value)``: hourly
values of one building unit's energy endpoint.  Rolling statistics use
blocked windows (``gridlens.operators.ordered``) so no series is ever sent
whole to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators import ordered


def _cv(std: Column, mean: Column) -> Column:
    return F.when(mean != 0, std / mean)


def variability(series: DataFrame, keys: list[str] | None = None, value: str = "value") -> DataFrame:
    """Population deviation, mean and coefficient of variation of the non-null values per key."""
    keys = keys or ["data_href"]
    g = series.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.stddev_pop(value).alias("std_dev"), F.avg(value).alias("mean"))
    return g.select(*keys, "std_dev", "mean", _cv(F.col("std_dev"), F.col("mean")).alias("coeff_var"))


def rolling_by_time(series: DataFrame, keys: list[str], ts: str, value: str, window_seconds: int,
                    block_windows: int = 8) -> DataFrame:
    """Mean, sample deviation and their ratio over ``(t - window, t]`` for every row.

    ``ts`` may be wall-clock (``timestamp_ntz``); it is ordered through its
    micros.  Time blocks of ``block_windows`` windows carry a halo of one window.
    """
    wmicros = window_seconds * 1_000_000
    x = series.withColumn("_t", F.col(ts).cast("timestamp"))
    staged = ordered.time_blocked(x, "_t", wmicros, wmicros * block_windows).withColumn("_u", F.unix_micros("_t"))
    w = Window.partitionBy(*keys, ordered.BLK).orderBy("_u").rangeBetween(-(wmicros - 1), 0)
    m, s = F.avg(value).over(w), F.stddev_samp(value).over(w)
    out = staged.select(*series.columns, m.alias("rolling_mean"), s.alias("rolling_std"), ordered.HALO)
    out = out.filter(~F.col(ordered.HALO)).drop(ordered.HALO)
    return out.withColumn("rolling_coeff_var", _cv(F.col("rolling_std"), F.col("rolling_mean")))


def rolling_by_rows(series: DataFrame, keys: list[str], ts: str, value: str, n: int) -> DataFrame:
    """Statistics over the current row and the ``n - 1`` before it, defined only when all ``n`` hold values."""
    def frame(w):
        return w.rowsBetween(-(n - 1), 0)

    cols = {
        "_cnt": lambda w: F.count(value).over(frame(w)),
        "_m": lambda w: F.avg(value).over(frame(w)),
        "_s": lambda w: F.stddev_samp(value).over(frame(w)),
    }
    bucket = F.to_date(F.col(ts).cast("timestamp"))
    x = ordered.apply_row_frames(series, keys, [ts], bucket, n - 1, cols)
    full = F.col("_cnt") == n
    return x.select(*series.columns, F.when(full, F.col("_m")).alias("rolling_mean"),
                    F.when(full, F.col("_s")).alias("rolling_std"),
                    F.when(full, _cv(F.col("_s"), F.col("_m"))).alias("rolling_coeff_var"))


def last_complete_week(series: DataFrame, as_of: str, ts: str = "start_local") -> DataFrame:
    """Rows of the latest finished Monday-to-Sunday week before the week of ``as_of``."""
    m = F.date_trunc("week", F.to_timestamp(F.lit(as_of))).cast("timestamp_ntz")
    start = m - F.expr("INTERVAL 7 DAYS")
    return series.filter((F.col(ts) >= start) & (F.col(ts) < m)).withColumn("week_start", F.to_date(start))


def top_names(results: DataFrame, value: str, k: int = 10) -> DataFrame:
    """The ``k`` names with the largest ``value`` (NULL last, ties to the smaller name)."""
    g = results.groupBy("name").agg(F.max(value).alias("max_coeff_var"))
    top = g.orderBy(F.col("max_coeff_var").desc_nulls_last(), F.col("name").asc()).limit(k)
    w = Window.orderBy(F.col("max_coeff_var").desc_nulls_last(), F.col("name").asc())
    # ``top`` holds at most k rows, so ranking it without a partition key is bounded.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "max_coeff_var")
