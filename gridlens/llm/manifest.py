"""Merkle manifest of a table: one root digest that vouches for every row, and proofs against it.

Every row is a leaf.  The leaves of a group (a source, say) form a tree in key order, and the roots
of all groups form the tree above them.  A node carries the interval of leaf ranks that it covers.
A node's parent is therefore the node one level up whose interval contains its own, found by an
equi-join on (tree, start of the bucket of that level), and its siblings are the rest of the parent's
interval.  A node has at most ``FANOUT`` children, so no join key is hot, however large one group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import stored

FANOUT = 16
#: Bits of ``monotonically_increasing_id`` that number the rows of a partition.
_ROW_BITS = 33
_STEPS = "array<struct<before: string, after: string>>"


@dataclass
class Manifest:
    """Written tables: the nodes of each level of the group trees (leaves first) and of the tree of groups."""
    columns: list[str]
    key: str
    group: str
    levels: list[DataFrame]
    group_levels: list[DataFrame]
    root: str | None


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 over all fields of a row: '-' for null, else the value's UTF-8 length, a colon and the value."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _tree(group: str) -> Column:
    """The name of a group's tree: never null, and in the order of the groups with null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))


def _leaves(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Leaves with their rank in their tree (``lo`` = ``hi``) and the tree's number of leaves (``size``).

    Rows are sorted over all partitions and numbered in place; only the counts of each (tree,
    partition) are added up, so that a large tree never has to pass through one task.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id())).withColumn("part", F.shiftright("place", _ROW_BITS))
    every = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = (placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(every).alias("size")))
    lo = F.col("place") + F.col("shift")
    return placed.join(shifts, ["tree", "part"]).select("tree", "size", lo.alias("lo"), lo.alias("hi"), "digest", *[c for c in order if c != "digest"])


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and all levels above them; a tree has no nodes above the level where one is left."""
    out = [stored(leaves)]
    most = out[0].agg(F.max("size")).first()[0] or 0
    while most > FANOUT ** (len(out) - 1):
        width = FANOUT ** len(out)
        below = out[-1].where(F.col("size") > width // FANOUT)
        families = below.groupBy("tree", "size", (F.col("lo") - F.col("lo") % width).alias("lo")).agg(
            F.max("hi").alias("hi"), F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        out.append(stored(families.withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256))))
    return out


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The top node of each tree."""
    tops = [nodes.where(F.col("size") <= FANOUT**k).select("tree", "digest") for k, nodes in enumerate(levels)]
    out = tops[0]
    for more in tops[1:]:
        out = out.unionByName(more)
    return out


def build(table: DataFrame, columns: Sequence[str], key: str, group: str) -> Manifest:
    """The manifest of ``table`` over ``columns``, one tree for each value of ``group``, in the order of ``key``.

    Null keys and null groups come first.  Rows with equal keys are ordered by their digests, and each
    is a leaf of its own.  An empty table has no root.  Other columns are ignored.
    """
    rows = stored(table.select(_tree(group).alias("tree"), F.col(f"`{key}`").alias("key"), row_digest(columns).alias("digest")))
    levels = _levels(_leaves(rows, ["key", "digest"]))
    groups = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    group_levels = _levels(_leaves(groups, ["key"]))
    top = _roots(group_levels).first()
    return Manifest(list(columns), key, group, levels, group_levels, top and top["digest"])


def _with_proofs(levels: list[DataFrame], above: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``nodes`` (default: the leaves) with ``proof``, the siblings on the way up, and what else ``above`` holds for their tree.

    ``above`` has one row for each tree: what continues the proof of its top node.  Nodes outside all
    trees (``size`` is null) get nulls.
    """
    rest = [c for c in above.columns if c != "tree"]
    parents = None
    for k in range(len(levels) - 1, -1, -1):
        own = nodes if k == 0 and nodes is not None else levels[k]
        alone = F.col("size") <= FANOUT**k
        found = (own if parents is None else own.where(alone | F.col("size").isNull())).join(above, "tree", "left" if k == 0 else "inner")
        if parents is not None:
            width = FANOUT ** (k + 1)
            family = parents.select(F.col("tree").alias("_tree"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                                    F.col("children").alias("_children"), *rest)
            below = own.where(~alone)
            inside = ((below["tree"] == family["_tree"]) & (below["lo"] - below["lo"] % width == family["_lo"])
                      & (below["hi"] <= family["_hi"]))
            side = lambda test: F.array_join(F.transform(F.filter("_children", test), lambda c: c["digest"]), "")
            step = F.struct(side(lambda c: c["hi"] < F.col("lo")).alias("before"), side(lambda c: c["lo"] > F.col("hi")).alias("after"))
            below = below.join(family, inside).withColumn("proof", F.concat(F.array(step), F.col("proof")))
            found = found.unionByName(below.select(*found.columns))
        parents = found
    return parents


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda at, step: F.sha2(F.concat(step["before"], at, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, level by level from the leaf, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def verify(delivered: DataFrame, manifest: Manifest) -> DataFrame:
    """Check a delivered copy of a table against its manifest: one row for each leaf and each row that is too many.

    Returns ``key``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof``, ``folded_root`` (from the
    delivered row and the manifest's siblings) and ``verified``.  Rows are paired by group and key; equal
    keys pair in the order of their digests.  A missing row has no folded root, a row that the manifest
    doesn't know has neither leaf nor folded root, and neither is verified.
    """
    root = F.lit(manifest.root).cast("string")
    top = manifest.group_levels[0].select("tree").distinct().withColumn("proof", F.array().cast(_STEPS))
    above = _with_proofs(manifest.group_levels, top).select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "proof")
    nth = F.row_number().over(Window.partitionBy("tree", "key").orderBy("digest"))
    leaves = manifest.levels[0].withColumn("nth", nth)
    copy = delivered.select(_tree(manifest.group).alias("tree"), F.col(f"`{manifest.key}`").alias("key"),
                            row_digest(manifest.columns).alias("digest")).withColumn("nth", nth)
    copy = copy.select(F.col("tree").alias("_tree"), F.col("key").alias("_key"), F.col("nth").alias("_nth"), F.col("digest").alias("received"))
    paired = leaves.join(copy, (leaves["tree"] == copy["_tree"]) & leaves["key"].eqNullSafe(copy["_key"]) & (leaves["nth"] == copy["_nth"]), "full")
    paired = paired.select(F.coalesce("tree", "_tree").alias("tree"), F.coalesce("key", "_key").alias("key"), "size", "lo", "hi", "digest", "received")
    found = _with_proofs(manifest.levels, above, paired)
    found = found.withColumn("proof", F.when(F.col("digest").isNotNull(), F.col("proof")))
    folded = fold(F.col("received"), F.col("proof"))
    return found.select("key", F.col("digest").alias("leaf"), F.when(F.col("digest").isNotNull(), F.col("subroot")).alias("subroot"),
                        root.alias("root"), "proof", folded.alias("folded_root")).withColumn(
                            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
