"""Data-quality findings of an hourly series: missing values, negatives, absent hours.

A series here is ``(meter_id, time, <measure>)`` with ``time`` on whole hours.
Findings share one schema: ``meter_id, time, import, anomaly_type,
anomaly_severity`` (the measure column is always reported as ``import``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import hour_ceil, hour_floor

FINDING_COLUMNS = ["meter_id", "time", "import", "anomaly_type", "anomaly_severity"]


def detect_nulls(series: DataFrame, value: str = "import") -> DataFrame:
    return series.filter(F.col(value).isNull()).select(
        "meter_id", "time", F.col(value).alias("import"),
        F.lit("null_value").alias("anomaly_type"), F.lit("high").alias("anomaly_severity"))


def detect_negatives(series: DataFrame, value: str = "import") -> DataFrame:
    return series.filter(F.col(value) < 0).select(
        "meter_id", "time", F.col(value).alias("import"),
        F.lit("negative_value").alias("anomaly_type"), F.lit("high").alias("anomaly_severity"))


def hour_grid_bounds(series: DataFrame) -> DataFrame:
    """Per meter: first hour (floored), last hour (rounded up) and the grid length."""
    g = series.groupBy("meter_id").agg(F.min("time").alias("_mn"), F.max("time").alias("_mx"))
    g = g.select("meter_id", hour_floor("_mn").alias("_lo"), hour_ceil("_mx").alias("_hi"))
    n = ((F.unix_micros("_hi") - F.unix_micros("_lo")) / 3_600_000_000).cast("bigint") + 1
    return g.withColumn("expected_hours", n)


def hour_grid(bounds: DataFrame) -> DataFrame:
    """Every whole hour from ``_lo`` to ``_hi`` per meter, generated day by day then hour by hour."""
    days = bounds.select("meter_id", "_lo", "_hi",
                         F.explode(F.sequence(F.date_trunc("day", "_lo"), F.date_trunc("day", "_hi"),
                                              F.expr("INTERVAL 1 DAY"))).alias("_day"))
    hours = days.select("meter_id", "_lo", "_hi", "_day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
    hours = hours.select("meter_id", "_lo", "_hi",
                         F.timestamp_micros(F.unix_micros("_day") + F.col("_h").cast("bigint") * 3_600_000_000).alias("time"))
    return hours.filter((F.col("time") >= F.col("_lo")) & (F.col("time") <= F.col("_hi"))).select("meter_id", "time")


def detect_missing_hours(series: DataFrame) -> DataFrame:
    """Grid hours of each meter with no row at exactly that hour (a NULL reading counts as present)."""
    grid = hour_grid(hour_grid_bounds(series))
    present = series.select("meter_id", "time").distinct()
    missing = grid.join(present, ["meter_id", "time"], "left_anti")
    return missing.select("meter_id", "time", F.lit(None).cast("double").alias("import"),
                          F.lit("missing_hour").alias("anomaly_type"), F.lit("medium").alias("anomaly_severity"))


def detect_all(series: DataFrame, value: str = "import") -> DataFrame:
    return (detect_nulls(series, value).unionByName(detect_negatives(series, value))
            .unionByName(detect_missing_hours(series)))


def quality_by_meter(series: DataFrame, value: str = "import") -> DataFrame:
    """Per meter: rows, null / negative / missing-hour counts and shares.

    Missing hours are the grid length minus the distinct hours present, so no
    grid is materialized for the counts.
    """
    per_hour = series.groupBy("meter_id", "time").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(value).isNull()).alias("_nulls"),
        F.count_if(F.col(value) < 0).alias("_neg"))
    g = per_hour.groupBy("meter_id").agg(
        F.sum("_rows").alias("total_rows"), F.sum("_nulls").alias("null_count"),
        F.sum("_neg").alias("negative_count"), F.count(F.lit(1)).alias("_present"),
        F.min("time").alias("_mn"), F.max("time").alias("_mx"))
    lo, hi = hour_floor("_mn"), hour_ceil("_mx")
    expected = ((F.unix_micros(hi) - F.unix_micros(lo)) / 3_600_000_000).cast("bigint") + 1
    g = g.withColumn("expected_hours", expected).withColumn("missing_count", F.col("expected_hours") - F.col("_present"))
    return _with_shares(g.select("meter_id", "total_rows", "null_count", "negative_count", "missing_count",
                                 "expected_hours"))


def _with_shares(counts: DataFrame) -> DataFrame:
    def pct(num: str, den: str):
        return F.when(F.col(den) != 0, 100.0 * F.col(num) / F.col(den))

    return counts.select(
        *[F.col(c).cast("bigint").alias(c) if c != "meter_id" else F.col(c)
          for c in counts.columns],
        pct("null_count", "total_rows").alias("null_pct"),
        pct("negative_count", "total_rows").alias("negative_pct"),
        pct("missing_count", "expected_hours").alias("missing_pct"))


def quality_summary(by_meter: DataFrame) -> DataFrame:
    """One row summing the per-meter counts; shares are NULL when their denominator is 0."""
    cols = ["total_rows", "null_count", "negative_count", "missing_count", "expected_hours"]
    s = by_meter.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return _with_shares(s)


def quality_with_overall(by_meter: DataFrame) -> DataFrame:
    """Per-meter rows plus one overall row whose meter_id is NULL."""
    overall = quality_summary(by_meter).select(F.lit(None).cast("string").alias("meter_id"), "*")
    return by_meter.unionByName(overall)


def anomaly_samples(findings: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` findings per type (by meter, time, import NULL first) and how many remain.

    ``row_number() <= k`` is planned as a partial group limit before the
    shuffle, so each type's window sees at most ``k`` rows per map partition.
    """
    w = Window.partitionBy("anomaly_type").orderBy(F.col("meter_id").asc(), F.col("time").asc(),
                                                   F.col("import").asc_nulls_first())
    top = findings.withColumn("sample_rank", F.row_number().over(w)).filter(F.col("sample_rank") <= k)
    counts = findings.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("_n"))
    return top.join(counts, "anomaly_type").select(
        "anomaly_type", F.col("sample_rank").cast("int").alias("sample_rank"), "meter_id", "time", "import",
        F.greatest(F.col("_n") - k, F.lit(0)).cast("bigint").alias("remaining"))


def anomaly_timeline(findings: DataFrame) -> DataFrame:
    """Each finding's 0-based index in time order within its type and meter, with the type's count.

    A meter's findings of one type are at most its hours, so the window is bounded by a meter's span.
    """
    w = Window.partitionBy("anomaly_type", "meter_id").orderBy("time")
    counts = findings.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("type_count"))
    return findings.withColumn("index", (F.row_number().over(w) - 1).cast("bigint")).join(counts, "anomaly_type") \
        .select("anomaly_type", "meter_id", "time", "import", "index", "type_count")


#: Finding types with their count, the count that their share refers to, and the share, as columns of ``quality_by_meter``.
REPORTED = {
    "null_value": ("null_count", "total_rows", "null_pct"),
    "negative_value": ("negative_count", "total_rows", "negative_pct"),
    "missing_hour": ("missing_count", "expected_hours", "missing_pct"),
}


def report_rows(by_meter: DataFrame, findings: DataFrame, k: int = 5) -> DataFrame:
    """The quality report as rows: a summary of each finding type, the same for each meter, and the first ``k`` findings.

    Totals and meters come from one pass over the per-meter counts (grouping sets).
    """
    counts = sorted({c for count, of, _ in REPORTED.values() for c in (count, of)})
    totals = by_meter.groupingSets([["meter_id"], []], "meter_id").agg(
        F.grouping("meter_id").alias("_all"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    types = F.explode(F.array(*[F.struct(
        F.lit(name).alias("anomaly_type"), F.col(count).alias("finding_count"),
        F.when(F.col(of) != 0, 100.0 * F.col(count) / F.col(of)).alias("pct")) for name, (count, of, _) in REPORTED.items()]))
    none = lambda kind: F.lit(None).cast(kind)
    tallies = totals.select("_all", "meter_id", "total_rows", types.alias("t")).select(
        F.when(F.col("_all") == 1, "summary").otherwise("meter").alias("section"), "meter_id", "t.anomaly_type", none("int").alias("sample_rank"),
        none("timestamp").alias("time"), none("double").alias("value"), F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("t.finding_count").cast("bigint").alias("finding_count"), "t.pct")
    first = anomaly_samples(findings, k).join(findings.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("finding_count")), "anomaly_type")
    return tallies.unionByName(first.select(
        F.lit("sample").alias("section"), "meter_id", "anomaly_type", "sample_rank", "time", F.col("import").alias("value"),
        none("bigint").alias("total_rows"), "finding_count", none("double").alias("pct")))


def report_lines(rows: DataFrame) -> DataFrame:
    """The report as text: ``line`` with its place, ``part, meter_id, row``."""
    part = F.when(F.col("section") == "summary", 1).when(F.col("section") == "meter", 3).otherwise(5)
    kind = F.rpad(F.translate("anomaly_type", "_", " "), 16, " ")
    count = F.concat(kind, F.format_string("%,12d", "finding_count"), F.when(F.col("pct").isNull(), "        -").otherwise(F.format_string("%9.2f %%", "pct")))
    sample = F.concat(kind, F.format_string("%3d of %,d  ", "sample_rank", "finding_count"), "meter_id", F.lit("  "),
                      F.date_format("time", "yyyy-MM-dd HH:mm"), F.when(F.col("value").isNull(), "").otherwise(F.format_string("%14.3f", "value")))
    text = F.when(F.col("section") == "summary", count).when(F.col("section") == "meter", F.concat(F.rpad("meter_id", 12, " "), count)).otherwise(sample)
    body = rows.select(part.alias("part"), F.when(F.col("section") == "meter", F.col("meter_id")).otherwise("").alias("meter_id"),
                       F.concat("anomaly_type", F.when(F.col("sample_rank").isNull(), "").otherwise(F.format_string("%05d", "sample_rank"))).alias("row"), text.alias("line"))
    titles = ["DATA QUALITY REPORT: all meters", "", "BY METER", "", "FIRST FINDINGS OF EACH TYPE"]
    heads = rows.sparkSession.createDataFrame(list(zip((0, 2, 2, 4, 4), titles)), "part int, line string")
    heads = heads.select("part", F.lit("").alias("meter_id"), F.when(F.col("line") == "", "0").otherwise("1").alias("row"), "line")
    return body.withColumn("part", F.col("part").cast("int")).unionByName(heads)
