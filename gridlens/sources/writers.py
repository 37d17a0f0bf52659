"""Sinks: Parquet tables, sorted tables and text exports.

Every writer overwrites its target folder, so rerunning a job replaces its
output instead of adding rows.  Partitioned writers produce one folder per
key (one file set per meter, site or unit).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")  # a rerun leaves no old partitions
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], ts: str, partitions: int | None = None) -> str:
    """Write ordered by ``keys`` then ``ts`` (missing times last) across and within files.

    Range partitioning keeps the global order in file order without a single
    sorting task.
    """
    order = [F.col(k).asc_nulls_last() for k in keys] + [F.col(ts).asc_nulls_last()]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str, sep: str = ",", partition_by: Sequence[str] = ()) -> str:
    """Headed, UTF-8 text files; timestamps in ISO form."""
    w = (df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("header", True).option("sep", sep).option("encoding", "UTF-8")
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
         .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss"))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def write_text_file(lines: DataFrame, path: str, order: Sequence[str], line: str = "line") -> str:
    """Write the lines in order as one text file, which takes the place of an earlier one as a whole.

    One task writes all lines, so this is for reports.
    """
    spark = lines.sparkSession
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    folder = f"{path}.{uuid.uuid4().hex}.part"
    lines.repartition(1).sortWithinPartitions(*order).select(line).write.text(folder)
    made = hadoop.Path(folder)
    part = next(f.getPath() for f in made.getFileSystem(conf).listStatus(made) if f.getPath().getName().startswith("part-"))
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    target = hadoop.Path(path)
    hadoop.FileContext.getFileContext(made.getFileSystem(conf).getUri(), conf).rename(part, target, overwrite)
    made.getFileSystem(conf).delete(made, True)
    return path
