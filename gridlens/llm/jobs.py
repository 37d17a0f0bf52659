"""Corpus jobs over the tables of a folder: each applies one operator to the whole of its table.

All take ``(spark, root)``; ``root`` holds documents.parquet, benchmark.parquet, labels.parquet,
embeddings.parquet and pages.parquet.  Models learn from a fixed share of the documents, split by a CRC-32 of the id, so
that the rest can measure them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import addresses, decontaminate, language_model, languages, licenses, lines, neardup, packing, quality, substrings, vectors
from gridlens.llm.tables import fold


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_text(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items: a digest for comparing runs."""
    found = decontaminate.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("kept.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontaminate.contaminated().alias("contaminated"), "spans")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document."""
    found = neardup.near_duplicates(_table(spark, root, "documents").select("doc_id", "text"))
    return found.withColumnRenamed("id", "doc_id")


def boilerplate_removal(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that many sites share."""
    found = lines.remove_boilerplate(_table(spark, root, "documents"))
    return found.select("kept.doc_id", "kept.source", "text", "n_lines", "n_removed")


def repeated_text_removal(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    return substrings.remove_repeats(_table(spark, root, "documents")).drop("rest")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of each document."""
    found = licenses.find_licenses(_table(spark, root, "documents"), keep=["doc_id"])
    return found.select(
        "kept.doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of each document, by a model of four fifths of them and by token frequencies."""
    documents = _table(spark, root, "documents")
    model, counts = language_model.train(documents.where(fold("doc_id") != 1))
    found = language_model.score(documents, model, counts, keep=["doc_id"])
    return found.select("kept.doc_id", (fold("kept.doc_id") == 1).alias("held_out"), "n_tokens", "n_known",
                        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from four fifths of them."""
    documents = _table(spark, root, "documents")
    model = languages.train(documents.where(fold("doc_id") != 0))
    found = languages.identify(documents, model, keep=["doc_id"])
    return found.select("kept.doc_id", (fold("kept.doc_id") == 0).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """The quality of each document, learnt from four fifths of the labelled ones."""
    documents = _table(spark, root, "documents")
    model = quality.train(documents, _table(spark, root, "labels").where(fold("doc_id") != 0))
    found = quality.grade(documents, model, keep=["doc_id"])
    return found.select("kept.doc_id", (fold("kept.doc_id") == 0).alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))


def sequence_packing(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document stands in the training sequences."""
    return packing.pack(packing.cut(_table(spark, root, "documents"), tokenizer_text(tokenizer_folder)))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of the same label."""
    return vectors.near_duplicates(_table(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")


def page_verdicts(spark: SparkSession, root: str, allow: Sequence[str] = ("com/", "www.example.com/en/"),
                  block: Sequence[str] = ("example.com/en/", "net/es/", "net/fr/")) -> DataFrame:
    """Which pages to keep by their addresses: rules decide some, and teach a model that decides the rest."""
    found = addresses.judge(_table(spark, root, "pages"), allow, block, keep=["page_id"])
    return found.select("kept.page_id", "host", "path", "rule", "verdict", "score")
