"""Intermediate tables of the operators, and the fixed split of documents by their id."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.session import checkpoint_root


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame as Parquet under ``spark.checkpoint.dir`` and read it back.

    It cuts the lineage, costs one computation and survives the loss of executors.  The folder
    belongs to the cluster's checkpoint retention, like those of ``DataFrame.checkpoint``.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def fold(key: str, folds: int = 5) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``; a null id is fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def bounded(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of ``key``: the same ones in each run."""
    there = frame.count()
    if there <= rows:
        return frame
    return frame.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int((1 << 30) * rows / there))
