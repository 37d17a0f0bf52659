"""Skew-safe ordered windows and exact percentiles against direct computation."""
import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlens.operators import ordered, ranks


def _series(spark, n=300, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    data = []
    for meter in ("a", "b"):
        t = base
        for _ in range(n if meter == "a" else n // 3):
            t += dt.timedelta(minutes=rnd.choice([1, 1, 2, 90, 600]))
            v = None if rnd.random() < 0.05 else float(rnd.choice([0, 1, 2, 5, 5, 8, 13, -3, 1e9]))
            data.append((meter, t, v))
    return spark.createDataFrame(data, "meter_id string, ts timestamp, x double")


def test_blocked_lag_and_frames_match_plain_windows(spark):
    df = _series(spark)
    cols = {"lag3": lambda w: F.lag("x", 3).over(w),
            "m5": lambda w: F.avg("x").over(w.rowsBetween(-4, 0)),
            "c5": lambda w: F.count("x").over(w.rowsBetween(-4, 0))}
    got = ordered.apply_row_frames(df, ["meter_id"], ["ts"], F.to_date("ts"), 4, cols, block=7)
    w = Window.partitionBy("meter_id").orderBy("ts")
    want = df.select("*", F.lag("x", 3).over(w).alias("lag3"), F.avg("x").over(w.rowsBetween(-4, 0)).alias("m5"),
                     F.count("x").over(w.rowsBetween(-4, 0)).alias("c5"))
    key = ["meter_id", "ts"]
    a = sorted(tuple(r) for r in got.select(*key, "lag3", "m5", "c5").collect())
    b = sorted(tuple(r) for r in want.select(*key, "lag3", "m5", "c5").collect())
    assert len(a) == df.count()
    assert a == b


def test_running_total_matches_cumulative_sum(spark):
    df = _series(spark).withColumn("w", (F.col("x") > 4).cast("int"))
    got = ordered.running_total(df, ["meter_id"], ["ts"], F.to_date("ts"), F.col("w"), "cum")
    w = Window.partitionBy("meter_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum", F.sum(F.coalesce("w", F.lit(0))).over(w))
    assert sorted(tuple(r) for r in got.select("meter_id", "ts", "cum").collect()) == \
        sorted(tuple(r) for r in want.select("meter_id", "ts", "cum").collect())


def test_exact_percentiles_match_numpy_linear(spark):
    df = _series(spark, n=500)
    probs = {"p25": 0.25, "p50": 0.5, "p99": 0.99}
    got = {r.meter_id: r for r in ranks.exact_percentiles(df, ["meter_id"], "x", probs).collect()}
    for meter in ("a", "b"):
        vals = np.array([r.x for r in df.filter((F.col("meter_id") == meter) & F.col("x").isNotNull()).collect()])
        for name, p in probs.items():
            assert abs(got[meter][name] - np.quantile(vals, p)) <= 1e-6 * max(1.0, abs(np.quantile(vals, p)))
        assert got[meter].n == len(vals)


def test_order_bucket_never_decreases(spark):
    vals = sorted({-1e12, -5.5, -1.0, -0.5, -1e-300, 0.0, 1e-300, 0.5, 0.99999999, 1.0, 1.5, 2.0, 7.99999999, 8.0,
                   8.00000001, 1e9, 1.7e308})
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(ranks.order_bucket(F.col("v"))).collect()]
    assert got == sorted(got)
