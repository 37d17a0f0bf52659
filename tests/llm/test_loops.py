"""Runs of repeated words against a search with every period (all texts are made up for the tests)."""

import random

from pyspark.sql import functions as F

from gridlens.llm import loops


def every_run(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        k = 0
        while k < len(words) - p:
            end = k
            while end < len(words) - p and words[end] == words[end + p]:
                end += 1
            if end + p - k >= max(6, 4 * p):
                found.setdefault((k, end + p), p)
            k = end + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def looping(rng):
    """Words of a small vocabulary with stretches of up to nine repetitions, one of them seen again later."""
    words = [str(rng.randrange(rng.choice([2, 5, 50]))) for _ in range(rng.choice([0, 5, 6, 30, 90]))]
    for _ in range(rng.randrange(4)):
        own = [str(rng.randrange(rng.choice([2, 50]))) for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 9, 16, 33]))]
        own = (own * rng.randrange(3, 10))[: -rng.randrange(1, len(own) + 1)]
        at = rng.randrange(len(words) + 1)
        words[at:at] = own
    return words + words[: len(words) // 2] * (rng.random() < 0.3)


def test_runs_match_a_search_with_every_period():
    rng = random.Random(3)
    for _ in range(600):
        texts = [looping(rng) for _ in range(rng.randrange(1, 6))]
        want, at = [], 0
        for words in texts:
            want += [(s + at, e + at, p) for s, e, p in every_run(words)]
            at += len(words)
        assert [tuple(r) for r in loops.find_runs([[w.encode() for w in x] for x in texts]).tolist()] == sorted(want, key=lambda r: (r[0], r[2]))


def test_texts_are_collapsed_and_odd_rows_kept(spark):
    rng = random.Random(8)
    texts = [" ".join(looping(rng)) for _ in range(40)]
    texts += [None, "", " \n\t", "no no no no no no", "no no no no no", "a b " * 200_000, "Ja ja " * 9, "é\x0bé é  é é é\ré", texts[0], texts[0]]
    rows = [(k, t, "clash", 7) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    found = {r.kept.doc_id: r for r in loops.collapse(docs).withColumn("best", loops.strongest(F.col("runs"))).collect()}
    assert len(found) == len(texts) and found[0].kept.runs == "clash"
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, len(words), 2)] if len(words) > 10_000 else every_run(words)
        dropped = {i for s, e, p in runs for i in range(s + p, e)}
        r = found[k]
        assert r.n_words == len(words)
        assert [tuple(x) for x in r.runs] == sorted(((s, e - s, p) for s, e, p in runs), key=lambda x: (x[0], x[2]))
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r.best == max(r.runs, key=lambda x: (x.length / x.period, -x.start, -x.period), default=None)
    assert loops.collapse(docs.limit(0)).count() == 0
