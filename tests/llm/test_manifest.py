"""The Merkle manifest against a plain computation over lists (all rows are made up for the tests)."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gridlens.llm import manifest

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, digest string, tree int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree_of(digests):
    """The root of a list of digests, and the proof of each as a list of (before, after)."""
    proofs, at, level = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(level) > 1:
        for k, own in enumerate(at):
            run = own - own % 16
            proofs[k].append(("".join(level[run:own]), "".join(level[own + 1 : run + 16])))
            at[k] = own // 16
        level = [sha("".join(level[k : k + 16])) for k in range(0, len(level), 16)]
    return (level[0] if level else None), proofs


def rows_of():
    rng = random.Random(5)
    rows = [(k, "æ", f"Text {k} ø", "clash", 1) for k in rng.sample(range(10_000), 300)]  # three levels
    rows += [(k, None, None if k % 3 else "", "clash", 1) for k in range(17)]  # a last run of one node
    rows += [(k, "b", "One", "clash", 1) for k in (1, 1, 2)] + [(None, "b", "no id", "clash", 1), (5, "alone", "x" * 70_000, "clash", 1)]
    rng.shuffle(rows)
    return rows


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    own = {}
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        own[name] = (ordered, *tree_of([leaf_of(r) for r in ordered]))
    root, above = tree_of([own[n][1] for n in names])
    return root, sorted((leaf_of(r), own[n][1], str(p + q)) for n, q in zip(names, above, strict=True)
                        for r, p in zip(own[n][0], own[n][2], strict=True))


def test_nodes_and_proofs_match_a_plain_tree(spark):
    rows = rows_of()
    table = spark.createDataFrame(rows, SCHEMA)
    built = manifest.build(table.repartition(5), FIELDS, "doc_id", "source")
    root, want = expected(rows)
    assert built.root == root
    found = manifest.verify(table, built).collect()
    assert sorted((r.leaf, r.subroot, str([tuple(s) for s in r.proof])) for r in found) == want
    assert all(r.verified and r.folded_root == r.root == root for r in found)


def test_changed_missing_and_extra_rows_do_not_verify(spark):
    table = spark.createDataFrame(rows_of(), SCHEMA).where("source = 'æ'")
    built = manifest.build(table, FIELDS, "doc_id", "source")
    ids = [r.doc_id for r in table.orderBy("doc_id").select("doc_id").collect()]
    copy = table.where(F.col("doc_id") != ids[7]).withColumn("text", F.when(F.col("doc_id") == ids[3], "changed").otherwise(F.col("text")))
    copy = copy.unionByName(spark.createDataFrame([(99_999, "æ", "more", "", 0), (1, "new", "more", "", 0)], SCHEMA))
    found = manifest.verify(copy, built).collect()
    bad = {r.key: (r.leaf is None, r.folded_root is None) for r in found if not r.verified}
    assert len(found) == 302 and bad == {ids[3]: (False, False), ids[7]: (False, True), 99_999: (True, True), 1: (True, True)}


@pytest.mark.parametrize("n", [0, 1])
def test_tables_without_a_tree(spark, n):
    table = spark.createDataFrame([(1, None, "x", "", 0)][:n], SCHEMA)
    built = manifest.build(table, FIELDS, "doc_id", "source")
    found = manifest.verify(table, built).collect()
    assert built.root == (leaf_of((1, None, "x")) if n else None) and [r.verified for r in found] == [True] * n
