"""Percentiles over any set of days from one small, mergeable summary of each meter and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.anomalies import TS, P

#: Size of a sketch.  Merged ones then place a value within about half a percent of its rank; a day of up to
#: this many values is kept as it is.
SKETCH_SIZE = 1000


def daily_sketches(clean: DataFrame, value: str = P, ts: str = TS) -> DataFrame:
    """One KLL sketch of the non-null values of each meter and UTC date, with their number."""
    return clean.where(F.col(value).isNotNull()).groupBy("meter_id", F.to_date(ts).alias("date")).agg(
        F.count(value).alias("n_values"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))


def weekly_percentiles(sketches: DataFrame, percentiles: dict[str, float]) -> DataFrame:
    """Percentiles of each meter (level 'meter') and of all meters together ('fleet') in each week from Monday on.

    The fleet's sketches are merged from those of the meters' weeks, not from their days again.
    """
    week = F.date_trunc("week", "date").cast("date").alias("week_start")
    merged = [F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")]
    meters = sketches.groupBy("meter_id", week).agg(*merged)
    fleet = meters.groupBy("week_start").agg(*merged)
    both = meters.withColumn("level", F.lit("meter")).unionByName(
        fleet.select(F.lit("fleet").alias("level"), F.lit(None).cast("string").alias("meter_id"), "*"))
    return both.select("level", "meter_id", "week_start", "n_values",
                       *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in percentiles.items()])
