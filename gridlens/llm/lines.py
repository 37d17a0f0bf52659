"""Remove boilerplate lines that many sites share.

A line's spread is the number of distinct sites it stands on.  One HyperLogLog sketch per line hash
merges by aggregation; lines whose estimate is close to a threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of the registers of a sketch, and its error (about 1.04 / sqrt(registers), times four).
SKETCH_BITS = 10
MARGIN = 0.13
#: Keys over which the rows of each line are dealt in joins, as a third of all documents may hold the same line.
SALTS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\f\v"))


def _hash(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def _is_filled(line: Column) -> Column:
    return _bare(line) != ""


def _hashes(text: Column) -> Column:
    return F.array_distinct(F.transform(F.filter(_lines(text), _is_filled), _hash))


def _holding(places: DataFrame, chosen: DataFrame, by: str) -> DataFrame:
    """The rows of ``places`` whose line is among the ``chosen`` ones; the rows of a line are dealt by the column ``by``."""
    every = chosen.select("line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return places.withColumn("salt", F.pmod(F.hash(by), F.lit(SALTS))).join(every, ["line", "salt"], "left_semi").drop("salt")


def boilerplate(documents: DataFrame, text: str = "text", site: str = "source", min_sites: int = 10,
                min_texts: int | None = None) -> DataFrame:
    """Hashes of the lines that stand on ``min_sites`` sites and in ``min_texts`` different texts.

    Different texts (by default as many as sites) are asked for so that the lines of a document which
    was merely copied to many sites are no boilerplate.  Rows without a site add texts but no site.
    """
    min_texts = min_sites if min_texts is None else min_texts
    places = documents.select(F.explode(_hashes(F.col(text))).alias("line"), F.col(site).cast("string").alias("site"), F.xxhash64(text).alias("body"))
    spread = places.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
        F.hll_sketch_estimate(F.hll_sketch_agg("body", SKETCH_BITS)).alias("texts"))
    above = lambda share: (F.col("sites") >= min_sites * share) & (F.col("texts") >= min_texts * share)
    spread = spread.where(above(1 - MARGIN)).withColumn("sure", above(1 + MARGIN))
    near = _holding(places, spread.where(~F.col("sure")), "body")
    exact = (near.select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("sites"))
             .join(near.select("line", "body").distinct().groupBy("line").agg(F.count("body").alias("texts")), "line")
             .where((F.col("sites") >= min_sites) & (F.col("texts") >= min_texts)))
    return spread.where("sure").select("line").unionByName(exact.select("line"))


def remove_boilerplate(documents: DataFrame, text: str = "text", site: str = "source", key: str = "doc_id", min_sites: int = 10,
                       min_texts: int | None = None) -> DataFrame:
    """The documents without their boilerplate lines, as ``kept`` (a struct of the other columns),
    ``text``, ``n_lines`` and ``n_removed``.

    Lines end at a line feed and are compared without surrounding white space, a carriage return
    included; empty lines stay.  A null
    text stays null.  Every input row gives one row.  Null or repeated keys are harmless: the key only
    brings the hashes of boilerplate lines back to the rows that hold them.
    """
    row = F.coalesce(F.col(key).cast("string"), F.sha2(text, 256))
    places = documents.select(row.alias("row"), F.explode(_hashes(F.col(text))).alias("line"))
    found = _holding(places, boilerplate(documents, text, site, min_sites, min_texts), "row").groupBy("row").agg(F.collect_set("line").alias("drop"))
    rest = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text])
    joined = documents.select(rest.alias("kept"), F.col(text).alias("text"), row.alias("row")).join(found, "row", "left")
    lines = F.split("text", "\n")
    stays = F.filter(lines, lambda x: ~(_is_filled(x) & F.array_contains("drop", _hash(x))))
    cleaned = joined.withColumn("stays", F.when(F.col("drop").isNotNull(), stays))
    return cleaned.select(
        "kept", F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join("stays", "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.size(lines) - F.size("stays")).cast("long").alias("n_removed"))
