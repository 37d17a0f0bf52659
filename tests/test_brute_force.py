"""Jobs against direct pandas computations over the sf0.01 tables."""
import math
import os

import numpy as np
import pandas as pd
import pytest

from gridlens.plans import forecasting, hourly, minute, spikes


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def clean_pd(spark, root):
    df = minute.merge_minute_batches(spark, root).select("meter_id", "timestamp_utc", "active_power_W").toPandas()
    return df.sort_values(["meter_id", "timestamp_utc"]).reset_index(drop=True)


def _close(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=tol)


def test_describe_power_quartiles(spark, root, clean_pd):
    got = {r.meter_id: r for r in minute.describe_power(spark, root).collect()}
    for m, g in clean_pd.dropna(subset=["active_power_W"]).groupby("meter_id"):
        x = g.active_power_W
        assert got[m].n == len(x)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _close(getattr(got[m], name), float(x.quantile(p)))
        assert _close(got[m].std, float(x.std()), tol=1e-3)


def test_load_duration_curve_and_markers(spark, root, clean_pd):
    curve = minute.load_duration_curve(spark, root).toPandas().sort_values(["meter_id", "position"])
    marks = {r.meter_id: r for r in minute.load_duration_markers(spark, root).collect()}
    for m, g in clean_pd.dropna(subset=["active_power_W"]).groupby("meter_id"):
        desc = np.sort(g.active_power_W.to_numpy())[::-1]
        c = curve[curve.meter_id == m]
        assert c.position.tolist() == list(range(len(desc)))
        assert np.array_equal(c.power.to_numpy(), desc)
        n = len(desc)
        assert marks[m].p5_load == desc[int(0.05 * n)] and marks[m].p50_load == desc[int(0.5 * n)]


def test_rolling_spikes_match_pandas_rolling(spark, root, clean_pd):
    got = spikes.rolling_spikes(spark, root).toPandas().sort_values(["meter_id", "timestamp_utc"])
    want = []
    for m, g in clean_pd.groupby("meter_id"):
        r = g.active_power_W.rolling(30, min_periods=1)
        mean, std = r.mean(), r.std()
        spike = (g.active_power_W > mean + 3 * std).fillna(False)
        want.append(pd.DataFrame({"meter_id": m, "timestamp_utc": g.timestamp_utc, "spike": spike.to_numpy()}))
    want = pd.concat(want).sort_values(["meter_id", "timestamp_utc"])
    assert len(got) == len(want)
    assert got.is_spike.to_numpy().tolist() == want.spike.to_numpy().tolist()


def test_rapid_change_thresholds(spark, root, clean_pd):
    got = spikes.rapid_changes(spark, root).toPandas()
    thr = got.groupby("meter_id").threshold.first()
    for m, g in clean_pd.groupby("meter_id"):
        ch = g.active_power_W.diff().abs().dropna()
        assert _close(float(thr[m]), float(ch.quantile(0.99)), tol=1e-4)


def test_infer_cadence_median(spark, root, clean_pd):
    got = {r.meter_id: r for r in hourly.infer_cadence(spark, root).collect()}
    for m, g in clean_pd.groupby("meter_id"):
        steps = g.timestamp_utc.diff().dt.total_seconds().dropna()
        assert _close(got[m].median_step, float(steps.median()), tol=1e-6)
        assert _close(got[m].min_step, float(steps.min())) and _close(got[m].max_step, float(steps.max()))


def test_segments_and_lags_match_pandas(spark, root):
    series = minute.ingest_hourly_measures(spark, root).select("meter_id", "time", "startTime").toPandas()
    seg = hourly.continuous_segments(spark, root, 1).toPandas()
    for m, g in series.sort_values(["meter_id", "time", "startTime"]).groupby("meter_id"):
        gap = g.time.diff().dt.total_seconds() > 5400
        ids = (gap | g.time.diff().isna()).cumsum()
        s = seg[seg.meter_id == m].sort_values(["time", "startTime"])
        assert s.segment_id.tolist() == ids.tolist()
    assigned = forecasting.assign_interval(spark, root).toPandas().sort_values(["meter_id", "time"])
    lags = forecasting.lag_features(spark, root).toPandas().set_index(["meter_id", "time"])
    for m, g in assigned.groupby("meter_id"):
        want = g.set_index(["meter_id", "time"])["import"].shift(24)
        got = lags.loc[want.index, "lag1_import"]
        assert np.allclose(got.to_numpy(dtype=float), want.to_numpy(dtype=float), equal_nan=True)
