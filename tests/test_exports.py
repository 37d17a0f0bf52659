"""Writers: exact round trips and reruns that add no rows."""
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from gridlens.plans import exports, inputs, units


def test_sorted_clean_table_round_trip_and_rerun(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="gridlens-test-"), "minutes")
    first = exports.write_clean_minutes(spark, root, out)
    again = exports.write_clean_minutes(spark, root, out)
    back = spark.read.parquet(out)
    std = inputs.standardized(spark, root)
    assert back.count() == std.count()
    assert first["unparseable_times"] == again["unparseable_times"] == std.filter(F.col("timestamp_utc").isNull()).count()
    assert back.exceptAll(std).count() == 0 and std.exceptAll(back).count() == 0
    got = []
    for name in sorted(f for f in os.listdir(out) if f.endswith(".parquet")):
        t = pq.read_table(os.path.join(out, name), columns=["meter_id", "timestamp_utc"]).to_pylist()
        got += [(r["meter_id"], r["timestamp_utc"]) for r in t]
    nulls_last = sorted(got, key=lambda t: (t[0], t[1] is None, t[1] or 0))
    assert got == nulls_last


def test_hourly_csv_and_hierarchy_files(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="gridlens-test-")
    path = exports.write_hourly_series(spark, root, os.path.join(work, "hourly"), csv=True)
    exports.write_hourly_series(spark, root, path, csv=True)
    text = spark.read.option("header", True).csv(path)
    assert text.count() == inputs.hourly(spark, root).count()
    h = exports.write_hierarchy(spark, root, os.path.join(work, "hierarchy"))
    sites = [d for d in os.listdir(h) if d.startswith("root_id=")]
    assert sites
    back = spark.read.option("header", True).option("sep", ";").csv(h)
    assert back.count() == units.unit_hierarchy_export(spark, root).count()


def test_quality_report_quarantine_and_hourly_means(spark, data_root):
    root, work = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="gridlens-test-")
    paths = exports.write_quality_report(spark, root, os.path.join(work, "quality"), samples=3)
    findings, samples = spark.read.parquet(paths["findings"]), spark.read.parquet(paths["samples"])
    assert spark.read.parquet(paths["summary"]).where("meter_id is null").count() == 1
    assert findings.count() == samples.groupBy("anomaly_type").agg(
        (F.count("*") + F.max("remaining")).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    bad = spark.read.parquet(exports.write_quarantine(spark, root, os.path.join(work, "bad")))
    assert bad.count() == inputs.standardized(spark, root).where("timestamp_utc is null").count() > 0

    means = spark.read.parquet(exports.write_hourly_means(spark, root, os.path.join(work, "means")))
    both = means.join(inputs.rollup(spark, root).withColumnRenamed("active_power_W", "power"), ["meter_id", "time"])
    assert both.count() == means.count() == inputs.rollup(spark, root).count()
    assert both.where("abs(active_power_W - power) > 1e-6 * (1 + abs(power))").count() == 0
    assert {"phase3_voltage_V", "air_temperature"} <= set(means.columns)


@pytest.mark.parametrize("write", [
    exports.write_enriched_minutes, exports.write_hourly_dataset, exports.write_findings, exports.write_meter_statistics,
    exports.write_variability_results, exports.write_rolling_variability, exports.write_unit_series], ids=lambda f: f.__name__)
def test_a_rerun_replaces_the_output(spark, data_root, write):
    out = os.path.join(tempfile.mkdtemp(prefix="gridlens-test-"), "out")
    read = spark.read.parquet if write in (exports.write_enriched_minutes, exports.write_hourly_dataset, exports.write_findings) else spark.read.option("header", True).csv
    root = os.path.join(data_root, "sf0.001")
    first = read(write(spark, root, out)).count()
    assert first == read(write(spark, root, out)).count() > 0
