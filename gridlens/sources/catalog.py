"""Exported unit catalogs: Latin-1, comma-separated, CRLF text files.

Line 0 is a title, line 1 the header ``unit_id,Name,<one column per
datasource label>``, line 2 a units line; then one row per unit.  Files are
read as binary (the text reader would decode them as UTF-8), decoded as
ISO-8859-1 and split into lines inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Split on commas that are outside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, r'^"(.*)"$', "$1")
    return F.regexp_replace(inner, '""', '"')


def catalog_lines(files: DataFrame) -> DataFrame:
    """One row per physical line: ``path, line_number, line`` (0-based)."""
    text = F.decode(F.col("content"), "ISO-8859-1")
    return files.select("path", F.posexplode(F.split(text, r"\r?\n")).alias("line_number", "line")) \
        .withColumn("line_number", F.col("line_number").cast("int"))


def read_unit_catalog(files: DataFrame, data_type: str = "Energy") -> DataFrame:
    """One row per catalog unit with the endpoint of ``data_type``; units without one are skipped."""
    lines = catalog_lines(files)
    header = lines.filter(F.col("line_number") == 1).select(
        "path", F.transform(F.split("line", _FIELD_SPLIT), _unquote).alias("_hdr"))
    rows = lines.filter(F.col("line_number") >= 3).select(
        "path", "line_number", F.transform(F.split("line", _FIELD_SPLIT), _unquote).alias("_f"))
    j = rows.join(header, "path")

    def field(name: str) -> Column:
        idx = F.array_position(F.col("_hdr"), name)
        return F.when(idx > 0, F.try_element_at(F.col("_f"), idx.cast("int")))

    out = j.select("path", "line_number", field("unit_id").alias("unit_id"), field("Name").alias("name"),
                   field(data_type).alias("api_endpoint"))
    return out.filter(F.col("api_endpoint").isNotNull() & (F.col("api_endpoint") != ""))


def read_catalog_folder(spark: SparkSession, folder: str, data_type: str = "Energy") -> DataFrame:
    """The same over catalog files in a folder, read with the binary file source."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return read_unit_catalog(files, data_type)
