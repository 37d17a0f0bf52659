"""Cases that the shared tables don't show; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlens.operators import anomalies
from gridlens.plans import models
from gridlens.sources import payloads, writers


@pytest.mark.parametrize("watts", [0.7, 2150.3])
def test_constant_power_has_no_spikes(spark, watts):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("M", start + dt.timedelta(minutes=k), watts) for k in range(40)]
    frame = spark.createDataFrame(rows, "meter_id string, timestamp_utc timestamp, active_power_W double")
    flags = anomalies.spike_flags(frame)
    assert flags.where("is_spike or anomaly_mild or anomaly_extreme").count() == 0 and flags.count() == 40


def test_text_after_a_json_array_gives_no_rows(spark):
    bodies = ['[{"Start": "a", "Value": 1}]', '[{"Start": "a", "Value": 1}] trailing', '[{"Start": "a"}], [{"Start": "b"}]', '{"error": 1}', "[]", None, '[{"Start"']
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    sizes = frame.select(F.coalesce(F.size(payloads.json_array(F.col("body"), payloads.ENERGY_RECORD)), F.lit(-1))).collect()
    assert [r[0] for r in sizes] == [1, -1, -1, -1, 0, -1, -1]


def test_rerun_leaves_no_old_partitions(spark, tmp_path):
    for rows in ([("a", 1), ("b", 2)], [("a", 3)]):
        writers.write_table(spark.createDataFrame(rows, "k string, v int"), str(tmp_path / "t"), ["k"])
    assert [(r["k"], r["v"]) for r in spark.read.parquet(str(tmp_path / "t")).collect()] == [("a", 3)]


def test_model_key_follows_files_under_a_uri(spark, tmp_path):
    root, keys = f"file://{tmp_path}", []
    for n in (1, 2):
        spark.range(n).write.mode("overwrite").parquet(f"{root}/hourly_measures.parquet")
        keys.append(models.artifact_path(spark, root))
    assert keys[0] != keys[1]
