"""The stages of the corpus pipeline on small made-up rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id string"
SAY = {"en": "the house and garden were with green trees by a river", "de": "das haus und der garten mit den bäumen waren am fluss"}


def say(language, seed, n=80):
    return " ".join(random.Random(seed).choices(SAY[language].split(), k=n))


def row(k, text, lang="en", source="s"):
    return k, text, lang, source, None if text is None else len(text), "clash"


@pytest.fixture
def root(spark, tmp_path):
    spark.createDataFrame([(1, say("en", 500, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def ids(frame):
    return sorted((r["doc_id"] for r in frame.collect()), key=lambda x: (x is None, x))


def test_stages(spark, root):
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    texts = [row(k, say("en" if k % 2 else "de", k), "en" if k % 2 else "de") for k in range(20)]
    odd = [row(50, None), row(51, ""), row(52, "12 34"), row(None, say("en", 60))]
    assert ids(corpus_pipeline.keep_identified(spark, table(texts + odd), root)) == [*range(20), None]

    footed = [row(k, f"{say('en', k)}\nAll about us\r", source=f"s{k}") for k in range(12)]
    cleaned = corpus_pipeline.drop_boilerplate(spark, table(footed), root)
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in cleaned.collect()} == {k: (say("en", k), len(say("en", k))) for k in range(12)}

    repeated = [row(7, say("en", 1)), row(7, say("en", 2)), row(3, say("en", 1)), row(3, say("en", 1))]
    once = corpus_pipeline.keep_one_of_each_group(spark, table(repeated), root)
    assert sorted((r["doc_id"], r["text"]) for r in once.collect()) == [(3, say("en", 1)), (7, say("en", 2))]

    tested = [row(1, say("en", 1)), row(2, say("en", 500, 30) + " " + say("en", 2)), row(3, None)]
    assert ids(corpus_pipeline.keep_uncontaminated(spark, table(tested), root)) == [1, 3]


def test_stages_keep_columns_and_take_empty_tables(spark, root):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, root)
        assert found.count() == 0
        assert name == "packing" or found.columns == docs.columns
