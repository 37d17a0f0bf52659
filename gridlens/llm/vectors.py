"""Near-duplicate embeddings by lattice hashing.

In each of several tables a vector is projected to two random eight-dimensional spaces and decoded to
the nearest points of the E8 lattice; it also enters the neighbouring cells that it is closest to.
Vectors that meet in a cell are compared by cosine in double precision.

A pair that meets in several cells counts in the smallest common one only, so links are counted where
they are found and no pairs are written.  Equal vectors are compared once and carry their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.graph import components
from gridlens.llm.tables import stored
from gridlens.llm.text import mix

#: Tables, lattice points joined in a cell, neighbouring cells entered, and the scale of the projections.
#: A pair with cosine 0.93 meets with a chance of 0.997, one with 0.95 of 0.9998.
TABLES, POINTS, PROBES, SCALE = 10, 2, 2, 0.5
#: Members of a cell compared as one block, and rows of one task.
BLOCK, TASK_ROWS = 1_000, 20_000


def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8, the steps from a lattice point to its neighbours."""
    whole = [a * np.eye(8)[i] + b * np.eye(8)[j] for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(x) for x in product((0.5, -0.5), repeat=8) if sum(v < 0 for v in x) % 2 == 0]
    return np.array([*whole, *halves])


ROOTS = _roots()


def decode(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: integers or half-integers with an even sum."""

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        error = y - near
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(error[odd]).argmax(1)
        near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def cells(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Codes (signed 64-bit) of the cells that each unit vector enters, sorted by code."""
    draw, found = np.random.default_rng(vectors.shape[1]), []
    for table in range(TABLES):
        at, gain = [], []
        for _ in range(POINTS):
            x = vectors @ draw.normal(size=(vectors.shape[1], 8)) * SCALE
            at.append(decode(x))
            gain.append((x - at[-1]) @ ROOTS.T)
        home, steps = np.concatenate(at, 1), np.argsort(-np.concatenate(gain, 1), 1, kind="stable")[:, :PROBES]
        for probe in range(PROBES + 1):
            point = home.copy()
            if probe:
                which, root = np.divmod(steps[:, probe - 1], len(ROOTS))
                for k in range(POINTS):
                    point[which == k, 8 * k : 8 * k + 8] += ROOTS[root[which == k]]
            code = mix(labels.astype(np.int64).astype(np.uint64) * np.uint64(TABLES) + np.uint64(table) + np.uint64(vectors.shape[1] << 40))
            for column in np.rint(2 * point).astype(np.int64).astype(np.uint64).T:
                code = mix(code * np.uint64(0x9E3779B97F4A7C15) + column)
            found.append(code.view(np.int64))
    return np.sort(np.stack(found, 1), 1)


def _unit(rows: list) -> np.ndarray:
    x = np.array(rows, float)
    x /= np.abs(x).max(1, keepdims=True)  # keeps squares in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2048):
            part = batch.slice(at, 2048)
            frame = pd.DataFrame({"id": part.column("id").to_pylist(), "label": part.column("label").to_pylist(), "vector": part.column("vector").to_pylist()})
            for _, same in frame.groupby(frame["vector"].str.len()):
                codes = cells(_unit(same["vector"].tolist()), same["label"].to_numpy())
                yield pa.RecordBatch.from_pydict({"id": pa.array(same["id"], pa.int64()), "codes": pa.array(list(codes), pa.list_(pa.int64()))})


def _met_before(code: int, codes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For the rows ``left`` x ``right`` of a cell: whether a pair shares a smaller code too."""
    done = np.zeros((len(left), len(right)), bool)
    sides = []
    for rows in (left, right):
        own = codes[rows]
        at, column = np.nonzero(own < code)
        sides.append((own[at, column], at))
    for value in np.intersect1d(sides[0][0], sides[1][0]):
        done[np.ix_(*(at[own == value] for own, at in sides))] = True
    return done


def _smallest_reached(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both sides of a link matrix: the smallest id that each row or column reaches."""
    a, b = left.copy(), right.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.where(near, b[None, :], top).min(1))
        new_b = np.minimum(b, np.where(near, new_a[:, None], top).min(0))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def link_counts(own: DataFrame, threshold: float) -> DataFrame:
    """``id, to, n``: parts of each vector's number of links, and an id that it reaches by them.

    ``own`` has distinct vectors: ``id, label, vector, copies``.
    """
    entered = stored(own.select("id", "label", "vector").mapInArrow(_entered, "id long, codes array<long>"))
    places = entered.select("id", F.explode("codes").alias("code"))
    size = places.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    shared = places.join(size, "code").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")  # each pair of blocks is one unit of work
    shared = stored(shared.select("id", "code", "block", other).select(
        "id", "code", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block"))
    tasks = max(1, -(-shared.count() // TASK_ROWS))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["code", "x", "y", "id"], ignore_index=True)
        ids, block, copies = (frame[c].to_numpy() for c in ("id", "block", "copies"))
        keys = frame[["code", "x", "y"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)]) if len(keys) else []
        out = []
        for a, b in zip(starts, [*starts[1:], len(keys)], strict=True):
            code, x, y = keys[a]
            unit, codes = _unit(frame["vector"].iloc[a:b].tolist()), None
            left, right = np.flatnonzero(block[a:b] == x), np.flatnonzero(block[a:b] == y)
            near = unit[left] @ unit[right].T >= threshold
            if x == y:
                np.fill_diagonal(near, False)
            if not near.any():
                continue
            codes = np.array(frame["codes"].iloc[a:b].tolist())
            near &= ~_met_before(code, codes, left, right)
            if not near.any():
                continue
            own = ids[a:b]
            to_left, to_right = _smallest_reached(near, own[left], own[right])
            out.append((own[left], to_left, near @ copies[a:b][right]))
            if x != y:
                out.append((own[right], to_right, copies[a:b][left] @ near))
        found = pd.DataFrame({c: np.concatenate([o[k] for o in out]) if out else np.zeros(0, np.int64) for k, c in enumerate(("id", "to", "n"))})
        return found[found["n"] > 0].groupby(["id", "to"], as_index=False)["n"].sum()

    unit = F.pmod(F.xxhash64("code", "x", "y"), F.lit(tasks)).alias("task")
    return (shared.select("*", unit).join(own.select("id", "vector", "copies"), "id").join(entered, "id")
            .groupBy("task").applyInPandas(compare, "id long, to long, n long"))


def near_duplicates(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    threshold: float = 0.93) -> DataFrame:
    """Links between vectors of the same label: ``id, n_links, component_id, kept``.

    Two vectors are linked when their cosine is at least ``threshold``.  ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest id reachable and ``kept`` marks it.  Vectors
    that are null, empty, zero or hold a null or non-finite component, and rows without label or id,
    are linked with nothing.  Every input row gives one row, judged by its own vector where ids repeat.
    """
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    node = F.when(usable, F.xxhash64("label", "vector")).alias("node")
    rows = rows.select("id", "label", "vector", node)
    own = stored(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("id").alias("first"), F.count("*").alias("copies")))
    links = stored(link_counts(own.withColumnRenamed("node", "id"), threshold))
    reached = own.join(components(links.select(F.col("id").alias("src"), F.col("to").alias("dst"))).withColumnRenamed("id", "node"), "node", "left")
    reached = reached.select("node", "first", "copies", F.coalesce("component_id", "node").alias("component"))
    smallest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    counted = links.groupBy(F.col("id").alias("node")).agg(F.sum("n").alias("n"))
    groups = reached.join(smallest, "component").join(counted, "node", "left").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    linked = rows.where("node is not null").select("id", "node").join(groups, "node").select("id", "n_links", "component_id")
    alone = rows.where("node is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
