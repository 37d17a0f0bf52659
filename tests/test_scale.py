"""How jobs behave as their tables grow: what is broadcast, shuffled and read by one task."""
import datetime as dt
import json
import random

from pyspark.sql import functions as F

from gridlens.operators import readings
from gridlens.plans import inputs
from gridlens.sources.tables import MINUTE_READINGS, UNIT_ENERGY_PAYLOADS
from gridlens.streaming.minute_stream import MinuteTables, dated_rows

T0 = dt.datetime(2026, 4, 8)


def test_series_are_not_broadcast_by_the_size_of_their_files(spark, tmp_path):
    # Made-up responses: the files stay far below the 10 MB up to which Spark broadcasts, the parsed values need much more memory.
    spark = spark.newSession()  # with the settings that a session starts with
    rng = random.Random(1)
    hours = [f"2026-03-{d:02d}T{h:02d}:00:00+01:00" for d in range(2, 9) for h in range(24)]
    rows = [(k, f"unit-{k}", "2026-03-02", "2026-03-09", T0, 200, json.dumps([{"Start": h, "Value": rng.random()} for h in hours])) for k in range(500)]
    spark.createDataFrame(rows, UNIT_ENERGY_PAYLOADS).coalesce(1).write.parquet(f"{tmp_path}/unit_energy_payloads.parquet")
    units = spark.range(100_000_000).select(F.concat(F.lit("unit-"), "id").alias("data_href"))
    plan = units.join(inputs.unit_series(spark, str(tmp_path)), "data_href")._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_clean_readings_move_once_and_are_sorted_after_that(spark):
    rows = spark.createDataFrame([], MINUTE_READINGS)
    plan = readings.latest_by_date(readings.standardize_minute(rows.repartition(4)))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning")
    assert "SortAggregate" in above and "Sort" not in below


def test_written_readings_keep_a_few_files_for_each_date(spark, tmp_path):
    rows = [(f"m{k % 7}", (T0 + dt.timedelta(minutes=k)).strftime("%Y-%m-%dT%H:%M:%SZ"), T0, 1) for k in range(4000)]
    raw = spark.createDataFrame(rows, "meter_id string, time string, received_at timestamp, batch_id int")
    for f in MINUTE_READINGS:
        if f.name not in raw.columns:
            raw = raw.withColumn(f.name, F.lit(1.5).cast(f.dataType))
    tables = MinuteTables(str(tmp_path))
    tables.merge(raw.select(*MINUTE_READINGS.names).repartition(40), "one")
    tables.merge(raw.select(*MINUTE_READINGS.names).limit(100), "two")
    assert tables.clean_table(spark).count() == 4000
    files = [f.parent.name for f in tmp_path.glob("clean/date=*/*.parquet")]
    assert len(set(files)) == 3 and max(files.count(d) for d in files) <= 8


def test_a_table_is_not_shuffled_to_find_the_dates_of_a_batch(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    days = spark.range(20).select("id", F.date_add(F.lit("2026-04-01").cast("date"), F.col("id").cast("int")).alias("date"))
    days.write.partitionBy("date").parquet(f"{tmp_path}/table")
    found = dated_rows(spark, f"{tmp_path}/table", days.where("id < 3").select("date").distinct())
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert found.count() == 3
