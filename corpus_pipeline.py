"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)``; ``docs`` has the columns of the documents table (``doc_id,
text, lang, source, n_chars``, and any others), and all stages but the last return them.  ``run`` writes
the result of each stage as Parquet and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import decontaminate, languages, lines, neardup, packing
from gridlens.llm.jobs import tokenizer_text
from gridlens.llm.tables import stored

#: A document stays if its best language has at least this probability.
LEAST_CONFIDENCE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; those without letters or with an unclear language go."""
    found = languages.identify(docs, languages.train(docs))
    return found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_CONFIDENCE)).select("kept.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the lines that many sites share; ``n_chars`` follows the text."""
    found = lines.remove_boilerplate(docs).select("kept.*", "text")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; each text of a repeated id is judged alone."""
    return neardup.one_of_each_group(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than one word in twenty repeats a benchmark item."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.where(~decontaminate.contaminated()).select("kept.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each tokenised document stands in the training sequences."""
    return packing.pack(packing.cut(docs, tokenizer_text()))


STAGES = [
    ("language", keep_identified),
    ("lines", drop_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmarks", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
