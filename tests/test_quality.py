"""Hand-worked cases of the hourly quality audit."""
import datetime as dt

from gridlens.operators import quality

T0 = dt.datetime(2026, 3, 2)


def _series(spark, pairs):
    return spark.createDataFrame([("m", T0 + dt.timedelta(minutes=m), v) for m, v in pairs],
                                 "meter_id string, time timestamp, import double")


def test_nulls_negatives_and_missing_hours(spark):
    s = _series(spark, [(0, 5.0), (60, None), (180, -2.0), (240, 0.0)])
    assert [r.time for r in quality.detect_nulls(s).collect()] == [T0 + dt.timedelta(hours=1)]
    assert [r.import_ if hasattr(r, "import_") else r["import"] for r in quality.detect_negatives(s).collect()] == [-2.0]
    miss = quality.detect_missing_hours(s).collect()
    assert [(r.time, r.anomaly_type, r.anomaly_severity) for r in miss] == [
        (T0 + dt.timedelta(hours=2), "missing_hour", "medium")]
    q = quality.quality_by_meter(s).first()
    assert (q.total_rows, q.null_count, q.negative_count, q.missing_count, q.expected_hours) == (4, 1, 1, 1, 5)
    assert (q.null_pct, q.negative_pct, q.missing_pct) == (25.0, 25.0, 20.0)


def test_off_hour_readings_never_fill_an_hour(spark):
    s = _series(spark, [(10, 1.0), (70, 1.0)])
    got = sorted(r.time for r in quality.detect_missing_hours(s).collect())
    assert got == [T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)]


def test_summary_of_empty_input_has_zero_counts_and_null_shares(spark):
    empty = _series(spark, [(0, 1.0)]).limit(0)
    r = quality.quality_summary(quality.quality_by_meter(empty)).collect()
    assert len(r) == 1
    assert (r[0].total_rows, r[0].missing_count, r[0].null_pct, r[0].missing_pct) == (0, 0, None, None)


def test_samples_keep_first_five_and_count_the_rest(spark):
    s = _series(spark, [(60 * k, None) for k in range(8)])
    out = quality.anomaly_samples(quality.detect_all(s)).collect()
    assert sorted(r.sample_rank for r in out) == [1, 2, 3, 4, 5]
    assert {r.remaining for r in out} == {3}
