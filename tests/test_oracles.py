"""Jobs against their reference SQL in DuckDB, over the sf0.01 tables."""
import math
import os

import duckdb
import pytest

from gridlens.plans import forecasting, hourly, minute, spikes, units

TABLES = ["minute_readings", "weather_observations", "hourly_measures", "meter_payloads", "meter_registry",
          "unit_energy_payloads"]

CASES = {
    "hourly_rollup": (minute.hourly_rollup, minute.HOURLY_ROLLUP_SQL),
    "meter_statistics": (minute.meter_statistics, minute.METER_STATISTICS_SQL),
    "minute_coverage": (minute.minute_coverage, minute.MINUTE_COVERAGE_SQL),
    "daily_base_load": (minute.daily_base_load, minute.DAILY_BASE_LOAD_SQL),
    "daily_peaks": (minute.daily_peaks, minute.DAILY_PEAKS_SQL),
    "weekend_ratio": (minute.weekend_ratio, minute.WEEKEND_RATIO_SQL),
    "day_completeness": (hourly.day_completeness, hourly.DAY_COMPLETENESS_SQL),
    "parse_weather": (minute.parse_weather, minute.PARSE_WEATHER_SQL),
    "ingest_hourly_measures": (minute.ingest_hourly_measures, minute.INGEST_HOURLY_MEASURES_SQL),
    "hour_of_day_profile": (minute.hour_of_day_profile, minute.HOUR_OF_DAY_PROFILE_SQL),
    "detect_nulls": (hourly.detect_nulls, hourly.DETECT_NULLS_SQL),
    "detect_negatives": (hourly.detect_negatives, hourly.DETECT_NEGATIVES_SQL),
    "detect_missing_hours": (hourly.detect_missing_hours, hourly.DETECT_MISSING_HOURS_SQL),
    "quality_by_meter": (hourly.quality_by_meter, hourly.QUALITY_BY_METER_SQL),
    "quality_summary": (hourly.quality_summary, hourly.QUALITY_SUMMARY_SQL),
    "gap_report": (hourly.gap_report, hourly.GAP_REPORT_SQL),
    "register_delta": (hourly.register_delta, hourly.REGISTER_DELTA_SQL),
    "minute_of_day_profile": (minute.minute_of_day_profile, minute.MINUTE_OF_DAY_PROFILE_SQL),
    "day_of_week_profile": (minute.day_of_week_profile, minute.DAY_OF_WEEK_PROFILE_SQL),
    "weekday_weekend_profile": (minute.weekday_weekend_profile, minute.WEEKDAY_WEEKEND_PROFILE_SQL),
    "load_summary": (minute.load_summary, minute.LOAD_SUMMARY_SQL),
    "peak_hour_distribution": (minute.peak_hour_distribution, minute.PEAK_HOUR_DISTRIBUTION_SQL),
    "late_arrival_report": (minute.late_arrival_report, minute.LATE_ARRIVAL_REPORT_SQL),
    "parse_energy_series": (units.parse_energy_series, units.PARSE_ENERGY_SERIES_SQL),
    "variability": (units.variability_query, units.VARIABILITY_SQL),
    "last_complete_week": (units.last_complete_week, units.LAST_COMPLETE_WEEK_SQL),
    "daily_profile_matrix": (minute.daily_profile_matrix, minute.DAILY_PROFILE_MATRIX_SQL),
    "power_factor": (minute.power_factor, minute.POWER_FACTOR_SQL),
    "representative_days": (minute.representative_days, minute.REPRESENTATIVE_DAYS_SQL),
    "hourly_temperature_dataset": (minute.hourly_temperature_dataset, minute.HOURLY_TEMPERATURE_DATASET_SQL),
    "model_hours": (minute.model_hours, minute.MODEL_HOURS_SQL),
    "detect_all": (hourly.detect_all, hourly.DETECT_ALL_SQL),
    "anomaly_samples": (hourly.anomaly_samples, hourly.ANOMALY_SAMPLES_SQL),
    "complete_days": (hourly.complete_days, hourly.COMPLETE_DAYS_SQL),
    "continuous_segments": (hourly.continuous_segments, hourly.CONTINUOUS_SEGMENTS_SQL),
    "largest_segment": (hourly.largest_segment, hourly.LARGEST_SEGMENT_SQL),
    "best_covered_meter": (hourly.best_covered_meter, hourly.BEST_COVERED_METER_SQL),
    "backfill_windows": (units.backfill_windows, units.BACKFILL_WINDOWS_SQL),
    "base_peak_split": (forecasting.base_peak_split, forecasting.BASE_PEAK_SPLIT_SQL),
    "describe_power": (minute.describe_power, minute.DESCRIBE_POWER_SQL),
    "load_duration_markers": (minute.load_duration_markers, minute.LOAD_DURATION_MARKERS_SQL),
    "top_peak_hours": (minute.top_peak_hours, minute.TOP_PEAK_HOURS_SQL),
    "historical_peak_hour": (minute.historical_peak_hour, minute.HISTORICAL_PEAK_HOUR_SQL),
    "calendar_features": (minute.calendar_features, minute.CALENDAR_FEATURES_SQL),
    "rolling_spikes": (spikes.rolling_spikes, spikes.ROLLING_SPIKES_SQL),
    "daily_p95_outliers": (spikes.daily_p95_outliers, spikes.DAILY_P95_OUTLIERS_SQL),
    "merge_minute_batches": (minute.merge_minute_batches, minute.MERGE_MINUTE_BATCHES_SQL),
    "latest_reading": (minute.latest_reading, minute.LATEST_READING_SQL),
    "enrich_minute_temperature": (minute.enrich_minute_temperature, minute.ENRICH_MINUTE_TEMPERATURE_SQL),
    "time_intervals": (forecasting.time_intervals, forecasting.TIME_INTERVALS_SQL),
    "assign_interval": (forecasting.assign_interval, forecasting.ASSIGN_INTERVAL_SQL),
    "lag_features": (forecasting.lag_features, forecasting.LAG_FEATURES_SQL),
    "peak_hour_label": (forecasting.peak_hour_label, forecasting.PEAK_HOUR_LABEL_SQL),
    "statistical_forecast": (forecasting.statistical_forecast, forecasting.STATISTICAL_FORECAST_SQL),
    "infer_cadence": (hourly.infer_cadence, hourly.INFER_CADENCE_SQL),
    "cadence_histogram": (hourly.cadence_histogram, hourly.CADENCE_HISTOGRAM_SQL),
    "normalize_profiles": (forecasting.normalize_profiles, forecasting.NORMALIZE_PROFILES_SQL),
    "mean_normalized_profile": (forecasting.mean_normalized_profile, forecasting.MEAN_NORMALIZED_PROFILE_SQL),
    "daily_decomposition": (forecasting.daily_decomposition, forecasting.DAILY_DECOMPOSITION_SQL),
    "daily_temperature_join": (forecasting.daily_temperature_join, forecasting.DAILY_TEMPERATURE_JOIN_SQL),
    "spike_totals": (spikes.spike_totals, spikes.SPIKE_TOTALS_SQL),
    "spikes_by_hour": (spikes.spikes_by_hour, spikes.SPIKES_BY_HOUR_SQL),
    "top_anomaly_days": (spikes.top_anomaly_days, spikes.TOP_ANOMALY_DAYS_SQL),
    "ingest_minute_readings": (minute.ingest_minute_readings, minute.INGEST_MINUTE_READINGS_SQL),
    "parse_minute_payloads": (minute.parse_minute_payloads, minute.PARSE_MINUTE_PAYLOADS_SQL),
    "meter_data_freshness": (minute.meter_data_freshness, minute.METER_DATA_FRESHNESS_SQL),
    "load_duration_curve": (minute.load_duration_curve, minute.LOAD_DURATION_CURVE_SQL),
    "quality_report": (hourly.quality_report, hourly.QUALITY_REPORT_SQL),
    "daily_lag_features": (forecasting.daily_lag_features, forecasting.DAILY_LAG_FEATURES_SQL),
    "training_features": (forecasting.training_features, forecasting.TRAINING_FEATURES_SQL),
    "scale_features": (forecasting.scale_features, forecasting.SCALE_FEATURES_SQL),
    "upcoming_interval_features": (forecasting.upcoming_interval_features, forecasting.UPCOMING_INTERVAL_FEATURES_SQL),
    "morphological_imfs": (forecasting.morphological_imfs, forecasting.MORPHOLOGICAL_IMFS_SQL),
    "signed_branches": (forecasting.signed_branches, forecasting.SIGNED_BRANCHES_SQL),
    "tiered_spikes": (spikes.tiered_spikes, spikes.TIERED_SPIKES_SQL),
    "rapid_increases": (spikes.rapid_increases, spikes.RAPID_INCREASES_SQL),
    "rapid_changes": (spikes.rapid_changes, spikes.RAPID_CHANGES_SQL),
    "resample_mean": (minute.resample_mean, minute.RESAMPLE_MEAN_SQL),
    "full_slot_days": (minute.full_slot_days, minute.FULL_SLOT_DAYS_SQL),
    "parse_hourly_payloads": (minute.parse_hourly_payloads, minute.PARSE_HOURLY_PAYLOADS_SQL),
    "daily_component_features": (forecasting.daily_component_features, forecasting.DAILY_COMPONENT_FEATURES_SQL),
    "component_lag_features": (forecasting.component_lag_features, forecasting.COMPONENT_LAG_FEATURES_SQL),
    "anomaly_timeline": (hourly.anomaly_timeline, hourly.ANOMALY_TIMELINE_SQL),
    "distinct_meters": (hourly.distinct_meters, hourly.DISTINCT_METERS_SQL),
    "rolling_variability": (units.rolling_variability, units.ROLLING_VARIABILITY_SQL),
    "rolling_variability_rows": (units.rolling_variability_rows, units.ROLLING_VARIABILITY_ROWS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    # Floats are rounded only for ordering; values are compared with a tolerance below.
    return tuple((x is None, str(round(x, 4) if isinstance(x, float) else x)) for x in row)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, 'sf0.01', t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, data_root, name):
    job, sql = CASES[name]
    df = job(spark, os.path.join(data_root, "sf0.01"))
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    rel = duck.sql(sql)
    cols = rel.columns
    assert cols == df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
            else:
                assert x == y
