"""Score documents with a hashed maximum-entropy language model.

A token's probability is that of its class given the tokens before it, times that of the token within
its class.  The most frequent tokens are classes of their own; the others share classes by their last
two characters, where their probability is their relative frequency.  The class is predicted by a
softmax over hashed features: the token before, the one before that (a skip feature) and both.

Weights are updated by gradients that every task sums over all its tokens.  An update moves a weight by
the log ratio of observed to expected counts, divided by the number of features, which never lowers the
likelihood.  Token counts cover the whole training text: frequent tokens are broadcast (their number is
bounded), the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from gridlens.llm.tables import stored
from gridlens.llm.text import CACHED_WORDS, SLICE_ROWS, map_text, tokens

#: Tokens that are classes of their own, classes of all others, and hashed values of each feature.
SINGLE, SHARED, HASHED, FEATURES = 24, 40, 1 << 13, 3
CLASSES = SINGLE + SHARED
#: Frequent tokens whose counts are broadcast (16 bytes each).
HEAD = 500_000
UPDATES = 2
#: Times that each feature value counts as seen with the average classes, against chance.
SMOOTHING = 40
#: Tokens that one step handles at a time.
STEP = 2_048
#: Tokens whose expected classes are added up at a time (8 bytes for each token and class).
BLOCK = 32_768
#: The token that ends each text; white space can't be part of another token.
END = b" "
_LINES = 64
_READ = ["token", "n", "codes"]


class _Tokens(dict):
    """Numbers for the tokens that a task has met, with what is known of each: hash, class and count.

    The lowest bits of a hash give the class that the token would share.  ``look_up`` gives class and
    count for an array of hashes; it is asked once for each new token.
    """

    def __init__(self, look_up: Callable | None = None):
        super().__init__()
        self.look_up, self.new, self.known = look_up, [], [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        self.size = 0

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        self.new.append(value - value % 64 + xxhash.xxh32_intdigest(word[-3:] if word[-1] > 127 else word[-2:]) % SHARED)
        number = self[word] = len(self)
        return number

    def of(self, body: bytes | None) -> tuple[np.ndarray, ...]:
        """Hash, class and count of each token of a text and of its end."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self.size = 0
        found = [*tokens(body), END]
        at = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        if self.new:
            hashes, self.new = np.array(self.new, np.uint64), []
            parts = [hashes, *(self.look_up(hashes) if self.look_up else ())]
            size = self.size + len(hashes)
            for k, part in enumerate(parts):
                if size > len(self.known[k]):
                    self.known[k] = np.concatenate([self.known[k], np.zeros(size, self.known[k].dtype)])
                self.known[k][self.size : size] = part
            self.size = size
        return tuple(x[at] for x in (self.known if self.look_up else self.known[:1]))


class TokenModel:
    """Counts of frequent tokens, totals of the classes, and the weights of the class model."""

    def __init__(self, head: np.ndarray, counts: np.ndarray, total: int, distinct: int, class_tokens: np.ndarray, class_distinct: np.ndarray):
        order = np.argsort(head)
        self.head, self.counts, self.total, self.distinct = head[order], counts[order], total, distinct
        top = np.argsort(-self.counts, kind="stable")[:SINGLE]
        self.alone = self.head[top] & np.uint64(0xFFFFFFFF)
        self.single = np.full(len(head), -1)
        self.single[top] = np.arange(len(top))
        inside = class_tokens.astype(float), class_distinct.astype(float)  # less the tokens that stand alone
        np.subtract.at(inside[0], (self.head[top] % np.uint64(64)).astype(int), self.counts[top])
        np.subtract.at(inside[1], (self.head[top] % np.uint64(64)).astype(int), 1)
        self.class_room = np.log(np.maximum(inside[0], 0) + 0.5 * (np.maximum(inside[1], 0) + 1))
        mass = np.r_[self.counts[top].astype(float), np.zeros(SINGLE - len(top)), np.maximum(inside[0], 0)] + 0.5
        self.prior = np.log(mass / mass.sum()).astype(np.float32)
        self.weights = np.zeros((FEATURES * HASHED, CLASSES), np.float32)

    def look_up(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each token; the count is -1 where only the full table can tell."""
        at = np.minimum(np.searchsorted(self.head, text), max(0, len(self.head) - 1))
        known = self.head[at] == text if len(self.head) else np.zeros(len(text), bool)
        single = np.where(known, self.single[at], -1) if len(self.head) else np.full(len(text), -1)
        return np.where(single >= 0, single, SINGLE + (text % np.uint64(64)).astype(int)), np.where(known, self.counts[at] if len(self.head) else 0, -1)

    def classes(self, codes: np.ndarray) -> np.ndarray:
        """The class of each token, told by 32 bits of its hash."""
        found = SINGLE + (codes % np.uint64(64)).astype(np.int64)
        for k, own in enumerate(self.alone):
            found[codes == own] = k
        return found

    def features(self, text: np.ndarray) -> np.ndarray:
        """Rows of the weights for each token: a column for each feature.  A text starts after two ends."""
        text = text & np.uint64(0xFFFFFFFF)
        one, two = np.r_[np.uint64(0), text[:-1]], np.r_[np.zeros(2, np.uint64), text[:-2]][: len(text)]
        values = [one, two + np.uint64(1), one * np.uint64(0xC2B2AE3D27D4EB4F) + two]
        rows = np.empty((len(text), FEATURES), np.int64)
        for k, v in enumerate(values):
            rows[:, k] = (v * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASHED.bit_length() + 1)).astype(np.int64) + k * HASHED
        return rows

    def _logits(self, rows: np.ndarray) -> np.ndarray:
        x = self.weights[rows[:, 0]]
        x += self.weights[rows[:, 1]]
        x += self.weights[rows[:, 2]]
        x += self.prior
        return x

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of all classes for each token."""
        x = self._logits(rows)
        np.exp(x, out=x)
        x /= x.sum(1, keepdims=True)
        return x

    def log_chosen(self, rows: np.ndarray, classes: np.ndarray) -> float:
        """The sum of the natural log probabilities of the tokens' classes."""
        x = self._logits(rows)
        own = x[np.arange(len(classes)), classes].sum(dtype=float)
        return float(own - np.log(np.exp(x, out=x).sum(1)).sum(dtype=float))


def _read(texts: DataFrame) -> DataFrame:
    """Token counts of each task (``token, n``), and each text as ``codes``: 32 bits of each token's hash.

    The texts are read and cut into tokens once; the updates work on the codes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found, size = _Tokens(), [], 0

        def told() -> pa.RecordBatch:
            token, n = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n), pa.nulls(len(n), pa.binary())], _READ)

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                own = [known.of(body.as_py())[0] for body in batch.column(0).slice(at, SLICE_ROWS)]
                none = pa.nulls(len(own), pa.int64())
                yield pa.RecordBatch.from_arrays([none, none, pa.array([x.astype(np.uint32).tobytes() for x in own], pa.binary())], _READ)
                found += own
                size += sum(map(len, own))
                if size > 4_000_000:
                    yield told()
                    found, size = [], 0
        if found:
            yield told()

    return texts.mapInArrow(run, "token long, n long, codes binary")


def _gradients(codes: DataFrame, shared, expected: bool) -> np.ndarray:
    """Counts of (feature value, class) over all tokens: observed, or expected by the model.

    Each task sums its own; the sums are added up in groups of bounded size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model = shared.value
        held, size = [], 0
        total = np.zeros((FEATURES * HASHED, CLASSES), order="F" if expected else "C")  # expected counts are added class by class

        def add() -> None:
            rows, classes = np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held])
            if not expected:
                for k in range(FEATURES):
                    total.reshape(-1)[:] += np.bincount(rows[:, k] * CLASSES + classes, minlength=total.size)
                return
            for first in range(0, len(rows), BLOCK):
                part = rows[first : first + BLOCK]
                chances = np.empty((CLASSES, len(part)))
                for a in range(0, len(part), STEP):
                    chances[:, a : a + STEP] = model.chances(part[a : a + STEP]).T
                for k in range(FEATURES):
                    values = part[:, k] - k * HASHED
                    for c in range(CLASSES):
                        total[k * HASHED : (k + 1) * HASHED, c] += np.bincount(values, chances[c], HASHED)

        for batch in batches:
            for body in batch.column(0):
                text = np.frombuffer(body.as_py(), np.uint32).astype(np.uint64)
                held.append((model.features(text), model.classes(text)))
                size += len(text)
                if size > (BLOCK if expected else 2_000_000):
                    add()
                    held, size = [], 0
        if held:
            add()
        blocks = total.astype(np.float32, order="C").reshape(_LINES, -1)
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array([task] * _LINES, pa.int64()), pa.array(range(_LINES), pa.int64()), pa.array([b.tobytes() for b in blocks])],
                                         ["task", "line", "sums"])

    def added(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float32).astype(float) for x in frame["sums"]).astype(np.float32)
        return pd.DataFrame({"task": [frame["task"].iloc[0] // 64], "line": [frame["line"].iloc[0]], "sums": [total.tobytes()]})

    sums = stored(codes.mapInArrow(run, "task long, line long, sums binary"))
    while True:  # 64 tasks' sums at a time
        last = (sums.agg(F.max("task")).first()[0] or 0) < 64
        sums = stored(sums.groupBy("line", F.floor(F.col("task") / 64).alias("of")).applyInPandas(added, "task long, line long, sums binary"))
        if last:
            break
    lines = {r["line"]: np.frombuffer(bytes(r["sums"]), np.float32) for r in sums.collect()}
    return np.concatenate([lines[k] for k in sorted(lines)]).reshape(-1, CLASSES).astype(float) if lines else np.zeros((FEATURES * HASHED, CLASSES))


def train(documents: DataFrame, text: str = "text") -> tuple[TokenModel, DataFrame]:
    """The model, and the counts of all tokens (``token, n``) of the training documents."""
    spark = documents.sparkSession
    texts = documents.select(F.col(text).cast("binary").alias("body"))
    read = stored(_read(texts))
    codes = read.where("codes is not null").select("codes")
    counts = stored(read.where("token is not null").groupBy("token").agg(F.sum("n").alias("n")))
    frequencies = sorted(((r["n"], r["count"]) for r in counts.groupBy("n").count().collect()), reverse=True)
    least, held = 1 << 62, 0
    for n, tokens_of in frequencies:  # the head: all tokens down to a count, as many as fit
        held += tokens_of
        if held > HEAD:
            break
        least = n
    head = counts.where(F.col("n") >= least).toArrow()
    by_class = {r["c"]: r for r in counts.groupBy(F.col("token").bitwiseAND(63).alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    sums = [np.array([by_class[c][x] if c in by_class else 0 for c in range(SHARED)]) for x in "nv"]
    model = TokenModel(head["token"].to_numpy().view(np.uint64), head["n"].to_numpy(), int(sums[0].sum()), int(sums[1].sum()), *sums)
    observed = None
    for update in range(UPDATES):
        shared = spark.sparkContext.broadcast(model)
        if observed is None:
            observed = _gradients(codes, shared, expected=False)
            expected = observed.sum(1, keepdims=True) * np.exp(model.prior)  # all weights are 0
        else:
            expected = _gradients(codes, shared, expected=True)
        smooth = SMOOTHING * np.exp(model.prior)
        model.weights = (model.weights + np.log((observed + smooth) / (expected + smooth)) / FEATURES).astype(np.float32)
    return model, counts


def _scorer(model: TokenModel) -> Callable[[bytes | None], tuple]:
    known, room = _Tokens(model.look_up), float(np.log(model.total + 0.5 * (model.distinct + 1)))

    def score(body: bytes | None) -> tuple:
        text, classes, counts = known.of(body)
        rows, chosen = model.features(text), 0.0
        for a in range(0, len(text), STEP):
            chosen += model.log_chosen(rows[a : a + STEP], classes[a : a + STEP])
        inside, seen = classes >= SINGLE, counts >= 0
        chosen -= float(model.class_room[classes[inside] - SINGLE].sum())
        logs = np.log(counts + 0.5, where=seen, out=np.zeros(len(text)))
        rest, times = np.unique(text[~seen], return_counts=True)
        return (len(text), int(seen.sum()), (float(logs.sum()) - len(text) * room) / np.log(10),
                (chosen + float(logs[inside].sum())) / np.log(10), rest.view(np.int64), times)

    return score


def score(documents: DataFrame, model: TokenModel, counts: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Log10 probabilities of whole texts: ``kept`` (a struct of ``keep``), ``n_tokens``, ``n_known``,
    ``base_score`` (smoothed token frequencies alone) and ``score`` (the model).

    The end of a text counts as a token, so null and empty texts have one.  Every input row gives one row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    fields = [StructField("n_tokens", LongType()), StructField("head_known", LongType()), StructField("base", DoubleType()), StructField("own", DoubleType()),
              StructField("rare", ArrayType(LongType())), StructField("times", ArrayType(LongType()))]
    found = stored(map_text(documents, fields, lambda: _scorer(shared.value), text, keep).withColumn("row", F.monotonically_increasing_id()))
    rare = found.select("row", F.inline(F.arrays_zip("rare", "times"))).withColumnRenamed("rare", "token").join(counts, "token", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    return found.drop("rare", "times").join(rare, "row", "left").select(
        "kept", "n_tokens", (F.col("head_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("base") + logs).alias("base_score"), (F.col("own") + logs).alias("score"))
