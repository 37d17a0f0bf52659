"""Near-duplicate documents: sets of word shingles compared through SetSketch registers.

A register holds the exponent of the smallest of exponentially distributed values, one for each
shingle, taken from consecutive truncated intervals; registers merge by their maximum, and two sets
agree in a register about as often as they share shingles.  Bands of registers find candidates, the
likelihood of all registers together estimates their similarity, and full shingle sets decide.

Documents with equal sets count as one from the start.  Candidates are compared in two rounds: first
every document with the most connected one of each of its bands, then the sketches of documents that
still are in different groups, band by band in blocks.  Only groups with members whose sketches allow
the wanted similarity go on to the comparison of full sets, so pages that merely share a template cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from gridlens.llm.graph import components
from gridlens.llm.tables import stored
from gridlens.llm.text import WordHashes, map_text, mix, shingle_hashes, tokens

SHINGLE = 5
#: Registers of a sketch and the base of their exponents; one byte holds them for sets of up to a million shingles.
REGISTERS = 512
BASE = 1.1
#: Registers in a band: sets with similarity 0.75 share one of the 73 bands but for about 1 case in 100,000.
BAND = 7
BANDS = REGISTERS // BAND
#: Sketches of a band that are compared with another block of as many at once.
BLOCK = 2_000
#: Shingles of the documents that one task compares with a hub; a longer document stays whole.
BLOCK_SHINGLES = 500_000


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a set of 64-bit hashes.

    Element d has one value in each of the intervals [log(m / (m-j)), log(m / (m-j-1))), in ascending
    order, each for another register (the order is a permutation drawn by the hash).  Once every
    register has a value below the next interval, later values can't change any.
    """
    m = REGISTERS
    least, first = np.full(m, np.inf), 0
    start = (shingles & np.uint64(m - 1)).astype(np.int64)[:, None]
    step = ((shingles >> np.uint64(20)) & np.uint64(m - 1)).astype(np.int64)[:, None] | 1
    while len(shingles) and first < m and least.max() >= first:
        # about as many intervals at once as it takes to reach every register
        j = np.arange(first, min(m, first + 1 + 8 * m // len(shingles)))
        uniform = mix(shingles[:, None] + j.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)
        np.minimum.at(least, ((start + j * step) & (m - 1)).ravel(), (j + uniform * 2.0**-53).ravel())
        first = int(j[-1]) + 1
    exponents = np.floor(np.log(-np.log1p(-np.minimum(least, m - 1e-9) / m)) / -np.log(BASE))
    return np.clip(exponents + 25, 0, 255).astype(np.uint8)


def similarity(above: np.ndarray, below: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs of sets.

    ``above`` and ``below`` count the registers in which the first set is larger and smaller; the
    sizes of the sets are known.  The likelihood is maximised over a grid.
    """
    u = (size_a / (size_a + size_b))[:, None]
    v, grid = 1 - u, np.linspace(0, 1, 201)[None, :]
    top = np.minimum(u / v, v / u)
    j = grid * top
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = np.clip(chance(u - v * j), 1e-9, 1), np.clip(chance(v - u * j), 1e-9, 1)
    same = np.clip(1 - more - less, 1e-9, 1)
    a, b = above[:, None], below[:, None]
    return np.take_along_axis(j, (a * np.log(more) + b * np.log(less) + (REGISTERS - a - b) * np.log(same)).argmax(1)[:, None], 1)[:, 0]


def _sketches(documents: DataFrame, text: str, key: str) -> DataFrame:
    fields = [StructField("n_shingles", LongType()), StructField("same", BinaryType()), StructField("registers", BinaryType())]

    def make():
        hashes = WordHashes()

        def of(body: bytes | None) -> tuple:
            found = shingle_hashes(hashes.of(tokens(body)), SHINGLE)
            if not len(found):
                return 0, None, None
            return len(found), xxhash.xxh3_128_digest(found.tobytes()), sketch(found).tobytes()

        return of

    rows = documents.select(F.col(key).cast("long").alias("id"), _text_key(text).alias("node"), F.col(text).alias("text"))
    return map_text(rows, fields, make, "text", ["id", "node"]).select("kept.*", "n_shingles", "same", "registers")


def _text_key(text: str) -> Column:
    """A hash of a text that isn't negative."""
    return F.xxhash64(text).bitwiseAND((1 << 63) - 1)


def _bands(sketches: DataFrame) -> DataFrame:
    """``band`` (a hash of the band's number and registers) and ``id`` for each band of each sketch."""
    at = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    return sketches.select("id", "registers", at.alias("k")).select(
        F.xxhash64("k", F.expr(f"substring(registers, k * {BAND} + 1, {BAND})")).alias("band"), "id")


def _least(threshold: float) -> float:
    """The smallest estimate that allows a similarity of ``threshold``: four standard errors are left."""
    return threshold - 4 * (threshold * (1 - threshold) / REGISTERS) ** 0.5


def _likely(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose sketches allow a similarity of ``threshold``: ``a, b`` and the size of ``b``."""
    side = lambda x: sketches.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n{x}"), F.col("registers").alias(f"r{x}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                x, y = (_registers(part.column(c)) for c in ("ra", "rb"))
                sizes = [part.column(c).to_numpy().astype(float) for c in ("na", "nb")]
                good = pa.array(similarity((x > y).sum(1), (x < y).sum(1), *sizes) >= _least(threshold))
                yield pa.RecordBatch.from_arrays([part.column(c).filter(good) for c in ("a", "b", "nb")], ["a", "b", "size"])

    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(
        (F.least("na", "nb") >= threshold * F.greatest("na", "nb")))
    return sized.select("a", "b", "na", "nb", "ra", "rb").mapInArrow(run, "a long, b long, size long")


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _differing(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The number of registers in which the rows differ, added up eight at a time."""
    lanes = (x != y).view(np.uint64).sum(1)
    return lanes.view(np.uint8).reshape(-1, 8).sum(1)


def _verified(tasks: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (``src, dst``) found by comparing full shingle sets.

    ``tasks`` has rows ``group, part, asks, id``: in each group and part, every document that asks is
    compared with every one that doesn't; one link to each group is enough.
    """

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        hashes, sets = WordHashes(), {}
        for i, body in zip(frame["id"], frame["body"], strict=True):
            if i not in sets:
                sets[i] = shingle_hashes(hashes.of(tokens(bytes(body))), SHINGLE)
        base, asks = (frame.loc[frame["asks"] == x, "id"].drop_duplicates().tolist() for x in (False, True))
        sizes = np.array([len(sets[i]) for i in base])
        every = np.concatenate([sets[i] for i in base]) if base else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(base)), sizes)
        order = np.argsort(every, kind="stable")
        every, owner, links = every[order], owner[order], []
        for i in asks:
            own = sets[i]
            low, high = np.searchsorted(every, own, "left"), np.searchsorted(every, own, "right")
            some = high > low
            counts = high[some] - low[some]
            at = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts) + np.repeat(low[some], counts)
            common = np.bincount(owner[at], minlength=len(base))
            near = 100 * common >= percent * (sizes + len(own) - common)
            links += [(i, base[k]) for k in np.flatnonzero(near) if base[k] != i]
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    return tasks.join(texts, "id").groupBy("group", "part").applyInPandas(compare, "src long, dst long")


def _star_tasks(pairs: DataFrame) -> DataFrame:
    """Tasks for pairs of a hub ``a`` and a member ``b``; the members of a large hub are dealt to parts."""
    parts = pairs.groupBy("a").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("long").alias("parts"))
    dealt = pairs.join(parts, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")))
    hubs = dealt.select("a", "part").distinct().select(F.col("a").alias("group"), "part", F.lit(True).alias("asks"), F.col("a").alias("id"))
    return hubs.unionByName(dealt.select(F.col("a").alias("group"), "part", F.lit(False).alias("asks"), F.col("b").alias("id")))


def _band_tasks(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows ``task, part, id, component_id`` for every band in which different components meet.

    ``shared`` has ``band, id``, ``labels`` has ``id, component_id`` of every document in it.  Bands
    with the same members count once.  A large band is dealt to parts, with a task for each two parts
    and for each alone (``part`` is then -1).
    """
    met = shared.join(labels, "id")
    bands = (met.groupBy("band").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.count("*").alias("n"),
                                     F.bit_xor(F.xxhash64("id")).alias("members")).where("low < high")
             .groupBy("n", "members").agg(F.min("band").alias("band")).select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("own")
    dealt = met.join(bands, "band").select("band", "id", "component_id", own, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return dealt.select(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                        F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("part"), "id", "component_id")


def _apart(tasks: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Pairs of components (``a < b``) with members that share a task and whose sketches allow ``threshold``."""
    most = REGISTERS * (1 - threshold) + 4 * (REGISTERS * threshold * (1 - threshold)) ** 0.5
    batch_of = lambda pairs: pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        task, part, ids, component, size = (rows.column(c).to_numpy() for c in ("task", "part", "id", "component_id", "n_shingles"))
        registers, found = _registers(rows.column("registers")), np.zeros((0, 2), np.int64)
        for step in range(1, len(ids)):  # each row with the one so many rows later; sizes ascend in a task
            near = (task[:-step] == task[step:]) & (size[:-step] >= threshold * size[step:])
            if not near.any():
                break
            i = np.flatnonzero(near & (component[:-step] != component[step:]) & ((part[:-step] != part[step:]) | (part[step:] == -1)))
            i = i[_differing(registers[i], registers[i + step]) <= most]
            for i in np.split(i, range(1024, len(i), 1024)):  # an estimate takes some kilobytes for each pair
                x, y = registers[i], registers[i + step]
                i = i[similarity((x > y).sum(1), (x < y).sum(1), size[i].astype(float), size[i + step].astype(float)) >= _least(threshold)]
                found = np.unique(np.concatenate([found, np.sort(np.stack([component[i], component[i + step]], 1), 1)]), axis=0)
            if len(found) > 100_000:
                yield batch_of(found)
                found = found[:0]
        if len(found):
            yield batch_of(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            task = rows.column("task").to_numpy()
            whole = int(np.argmax(task == task[-1])) if len(task) else 0  # the last task may go on in the next batch
            yield from compare(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest is not None:
            yield from compare(rest)

    rows = tasks.join(sketches, "id").select("task", "part", "id", "component_id", "n_shingles", "registers")
    return rows.repartition("task").sortWithinPartitions("task", "n_shingles", "id").mapInArrow(run, "a long, b long").distinct()


def _component_tasks(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Tasks that compare the members of pairs of components ``a, b``.

    ``labels`` has ``id, component_id, n_shingles``.  The members of the smaller component ask those
    of the larger one, in blocks of bounded size.
    """
    sizes = labels.groupBy("component_id").agg(F.sum("n_shingles").alias("size"))
    for end in "ab":
        pairs = pairs.join(sizes.select(F.col("component_id").alias(end), F.struct("size", "component_id").alias(f"of_{end}")), end)
    pairs = stored(pairs.select(F.least("of_a", "of_b").alias("x"), F.greatest("of_a", "of_b").alias("y")).select(
        F.col("x.component_id").alias("c"), F.col("x.size").alias("asking"), F.col("y.component_id").alias("group"), F.col("y.size").alias("asked")))
    blocks = lambda size: F.ceil(size / BLOCK_SHINGLES).cast("long")
    grid = pairs.groupBy("group").agg(blocks(F.sum("asking")).alias("rows"), blocks(F.first("asked")).alias("columns"))
    member, place = labels.select("id", F.col("component_id").alias("c")), lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    each = lambda n, part: F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col(n) - 1), part)).alias("part")
    ask = pairs.select("c", "group").join(member, "c").join(grid, "group").select(
        "group", each("columns", lambda k: place("rows") * F.col("columns") + k), F.lit(True).alias("asks"), "id")
    asked = grid.withColumn("c", F.col("group")).join(member, "c").select(
        "group", each("rows", lambda k: k * F.col("columns") + place("columns")), F.lit(False).alias("asks"), "id")
    return ask.unionByName(asked)


def _linked(documents: DataFrame, text: str, key: str, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sketches of all rows; one row (``id, node``) for each different set of shingles; links between their nodes.

    An id may have several texts, so sets are compared under ``node``, the hash of one of their texts.
    """
    sketches = stored(_sketches(documents, text, key))
    known = sketches.where("same is not null and id is not null")
    kept = stored(known.groupBy("same").agg(F.min(F.struct("id", "node", "n_shingles", "registers")).alias("x")).select("same", "x.*"))
    own = kept.select(F.col("node").alias("id"), "n_shingles", "registers")

    bands = _bands(own)
    often = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(bands.join(often, "band"))
    ids = stored(own.select("id", "n_shingles").join(shared.select("id").distinct(), "id"))
    owners = kept.select(F.col("node").alias("id"), F.col("id").alias("owner"))
    bodies = documents.select(_text_key(text).alias("id"), F.col(key).cast("long").alias("owner"), F.col(text).cast("binary").alias("body"))
    texts = stored(bodies.join(owners.join(ids, "id"), ["id", "owner"], "left_semi").dropDuplicates(["id", "owner"]).select("id", "body"))
    degree = shared.groupBy("id").agg(F.sum("n").alias("degree"))
    ranked = shared.join(degree, "id").groupBy("band").agg(F.max(F.struct("degree", F.negative("id").alias("no"))).alias("hub"))
    pairs = shared.select("band", "id").join(ranked.select("band", (-F.col("hub.no")).alias("a")), "band").where("id != a")
    likely = stored(_likely(pairs.select("a", F.col("id").alias("b")).distinct(), own, percent / 100))
    links = stored(_verified(_star_tasks(likely), texts, percent))

    labels = stored(ids.join(components(links), "id", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
    apart = stored(_apart(_band_tasks(shared.select("band", "id"), labels.drop("n_shingles")), own, percent / 100))
    return sketches, kept, links.unionByName(_verified(_component_tasks(apart, labels), texts, percent))


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 75) -> DataFrame:
    """Groups of near-duplicate documents: ``id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at
    least ``percent`` / 100; a text of fewer words is one shingle.  ``component_id`` is the smallest
    id reachable by links and ``kept`` marks it.  Null, empty and blank texts are linked with nothing.
    Every input row gives one row; rows that repeat an id share the group of that id's texts.  Rows
    with a null id are never linked and have a null ``component_id``.
    """
    sketches, kept, named = _linked(documents, text, key, percent)
    owners = kept.select(F.col("node").alias("id"), F.col("id").alias("owner"))
    copies = (sketches.where("id is not null").join(kept.select("same", F.col("id").alias("dst")), "same")
              .where("id != dst").select(F.col("id").alias("src"), "dst"))
    for end in ("src", "dst"):
        named = named.join(owners.select(F.col("id").alias(end), "owner"), end).drop(end).withColumnRenamed("owner", end)
    found = components(named.unionByName(copies))
    return sketches.join(found, "id", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))


def one_of_each_group(documents: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 75) -> DataFrame:
    """The documents without near-duplicates: of each group of linked texts, the one with the smallest id.

    Texts are linked as in ``near_duplicates``, but each text of a repeated id is judged alone, so an id
    keeps those of its texts that no other document has.  Rows that repeat both id and text count once.
    Null, empty and blank texts and rows with a null id stay.  All columns are returned.
    """
    sketches, kept, links = _linked(documents, text, key, percent)
    group = kept.join(components(links).withColumnRenamed("id", "node"), "node", "left").withColumn("group", F.coalesce("component_id", "node"))
    first = group.groupBy("group").agg(F.min(F.struct("id", "node")).alias("x")).select("x.*")
    gone = sketches.where("same is not null and id is not null").select("id", "node").distinct().join(first, ["id", "node"], "left_anti")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col(key).cast("long").alias("id"), _text_key(text).alias("node"))
    return rows.join(gone, ["id", "node"], "left_anti").dropDuplicates(["id", "node"]).select("row.*")
