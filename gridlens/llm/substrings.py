"""Remove text that repeats anywhere in a corpus: suffixes sorted by a distributed, prefix-aware merge sort.

A repeated string of 200 bytes holds the same 40-byte strings in both places, so the one with the
smallest hash marks the same spot, its anchor, in both.  Only suffixes that start at anchors whose
40 bytes occur more than once are sorted.  Each task sorts its suffixes into runs, leaves out the
prefix that a suffix shares with the one before it, and sends the runs to the task of their anchors.
There a loser tree merges them; it knows how much each head shares with the last suffix put out, and
never compares those bytes again.  From the order and the shared prefixes follows, together with the
bytes before each anchor, which 200-byte strings occur twice.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from gridlens.llm.tables import stored
from gridlens.llm.text import SLICE_ROWS, map_text, mix

#: Length of a repeated string, and of the shorter strings among which its anchor is chosen.
LENGTH, GRAM = 200, 40
BEFORE = LENGTH - GRAM
#: Bytes of a long text that are searched for anchors at a time.
PIECE = 1 << 22
#: Suffixes that one task sorts into a run, and that one task merges.
RUN, MERGED = 50_000, 60_000
#: Slots of the table that tells whether an anchor's bytes occur more than once; a full slot only costs work.
SLOTS = 1 << 27
_RANDOM = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)


def anchors(body: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: position, hash of its 40 bytes, first and last start of the strings it marks.

    Long texts are worked off piece by piece; an anchor at a border then stands in two rows.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(body) - LENGTH + 1, PIECE):
        at, grams, first, last = _anchors(body[start : start + PIECE + LENGTH - 1])
        found.append((at + start, grams, first + start, last + start))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _anchors(body: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    h, sums, size, factor = _RANDOM[np.frombuffer(body, np.uint8)], {}, 1, 0x9E3779B97F4A7C15
    while size <= GRAM:  # hashes of 2, 4, 8, ... bytes
        if GRAM & size:
            sums[size] = h
        h = h[: len(h) - size] * np.uint64(factor) + h[size:]
        size, factor = 2 * size, factor * factor % 2**64
    grams, done, count = np.zeros(1, np.uint64), 0, len(body) - GRAM + 1
    for size in sorted(sums, reverse=True):
        grams = grams * np.uint64(0xC2B2AE3D27D4EB4F) + sums[size][done : done + count]
        done += size
    grams = mix(grams)
    least, size, wide = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64), 1, BEFORE + 1
    while 2 * size <= wide:
        least, size = np.minimum(least[: len(least) - size], least[size:]), 2 * size
    least = np.minimum(least[: count - wide + 1], least[wide - size : wide - size + count - wide + 1])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return at[first], grams[at[first]], first, np.r_[first[1:], len(at)] - 1


def shared_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of two strings that agree in the first ``start`` bytes."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[start:size], "big") ^ int.from_bytes(b[start:size], "big")
    return size - (differ.bit_length() + 7) // 8


def encode(suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Front-code sorted suffixes: what each shares with the one before, the length of the rest, the rests."""
    shared = [0] * bool(suffixes) + [shared_prefix(a, b) for a, b in zip(suffixes, suffixes[1:], strict=False)]
    rests = [s[k:] for s, k in zip(suffixes, shared, strict=True)]
    return np.array(shared, np.uint8), np.array([len(r) for r in rests], np.uint8), b"".join(rests)


def decode(shared: np.ndarray, lengths: np.ndarray, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """The suffixes of a front-coded run, each with what it shares with the one before."""
    last, at = b"", 0
    for k, n in zip(shared.tolist(), lengths.tolist(), strict=True):
        last = last[:k] + rests[at : at + n]
        at += n
        yield k, last


def merge(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree; gives the run of each suffix and what it shares with the last one.

    Every head carries the length it shares with the last suffix put out.  Of two heads the one that
    shares more is smaller; only heads that share equally much are compared, from there on.
    """
    leaves = 1 << max(0, (len(runs) - 1).bit_length())
    heads: list[tuple[int, bytes] | None] = [next(r, None) for r in runs] + [None] * (leaves - len(runs))
    heads = [h and (0, h[1]) for h in heads]

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared length becomes that with the winner where they tied."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (a, b) if y is None else (b, a)
        if x[0] != y[0]:
            return (a, b) if x[0] > y[0] else (b, a)
        k = shared_prefix(x[1], y[1], x[0])
        if x[1][k : k + 1] <= y[1][k : k + 1]:
            heads[b] = (k, y[1])
            return a, b
        heads[a] = (k, x[1])
        return b, a

    losers, winners = [0] * leaves, [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if leaves > 1 else 0
    while heads[best] is not None:
        yield best, heads[best][0]
        heads[best] = next(runs[best], None)
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_starts(shared: np.ndarray, before: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which strings occur twice, for suffixes in sorted order.

    ``before`` holds the bytes before each anchor, nearest first; a suffix marks the strings that start
    ``low`` to ``high`` bytes before it.  The result has a column for each of these distances.
    """
    found, left = np.zeros((len(shared), BEFORE + 1), bool), np.zeros(len(shared), np.uint64)
    for back in range(BEFORE + 1):
        if back:
            left = left * np.uint64(0x9E3779B97F4A7C15) + _RANDOM[before[:, back - 1]]
        rows = np.flatnonzero((low <= back) & (back <= high))
        if len(rows) > 1:
            right = np.cumsum(shared < LENGTH - back).astype(np.uint64)  # equal where the rest of the string is
            same = mix(mix(right) + left)[rows]
            order = np.argsort(same, kind="stable")
            equal = same[order[1:]] == same[order[:-1]]
            found[rows[order], back] = np.r_[False, equal] | np.r_[equal, False]
    return found


class _Runs:
    """Suffixes of one task, put out as sorted runs by part."""

    def __init__(self, parts: int):
        self.parts, self.rows, self.done = parts, {}, []

    def add(self, key: int, body: bytes, often: np.ndarray) -> None:
        at, grams, first, last = anchors(body)
        slot = grams & np.uint64(SLOTS - 1)
        some = np.flatnonzero((often[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1)
        for a, g, p, q in zip(at[some].tolist(), grams[some].tolist(), first[some].tolist(), last[some].tolist(), strict=True):
            same = (a - p, a - q, body[p : q + LENGTH])
            if same in self.rows:  # all that it marks occurs twice: one of them stands for both
                part, other, b = self.rows[same]
                self.done += [(key, p, q + LENGTH)] + ([(other, b - a + p, b - a + q + LENGTH)] if other is not None else [])
                self.rows[same] = part, None, b
            else:
                self.rows[same] = (g >> 32) % self.parts, key, a
        # what follows the anchor is in the marked strings themselves

    def out(self) -> Iterator[pa.RecordBatch]:
        by: defaultdict[int, list] = defaultdict(list)
        for (high, low, marked), (part, key, a) in self.rows.items():
            by[part].append((marked[high:], marked[:high][::-1], low, high, key, a))
        rows = []
        for part, own in by.items():
            own.sort(key=lambda x: x[0])
            shared, lengths, rests = encode([x[0] for x in own])
            rows.append((part, shared.tobytes(), lengths.tobytes(), rests, b"".join(x[1].ljust(BEFORE, b"\0") for x in own),
                         np.array([[x[2], x[3], x[4] is None, x[4] or 0, x[5]] for x in own], np.int64).tobytes(), None))
        rows += [(-1, *[None] * 5, [dict(zip(("key", "start", "end"), x, strict=True)) for x in self.done[k : k + 10_000]]) for k in range(0, len(self.done), 10_000)]
        self.rows, self.done = {}, []
        for at in range(0, len(rows), 64):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at : at + 64], strict=True), _RUN_TYPES, strict=True)], _RUN_NAMES)


_SPAN = "array<struct<key:bigint,start:bigint,end:bigint>>"
_RUN_NAMES = ["part", "shared", "lengths", "rests", "before", "numbers", "done"]
_RUN_TYPES = [pa.int64(), *[pa.binary()] * 5, pa.list_(pa.struct([(c, pa.int64()) for c in ("key", "start", "end")]))]
_RUN_SCHEMA = f"part long, shared binary, lengths binary, rests binary, before binary, numbers binary, done {_SPAN}"


def _merged(frame: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of a part and give the repeated ranges of its texts."""
    runs = [decode(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8), c) for a, b, c in zip(frame["shared"], frame["lengths"], frame["rests"], strict=True)]
    starts = np.r_[0, np.cumsum([len(x) for x in frame["shared"]])][:-1]
    order, shared, nth = [], [], starts.tolist()
    for run, k in merge(runs):
        order.append(nth[run])
        shared.append(k)
        nth[run] += 1
    before = np.frombuffer(b"".join(frame["before"]), np.uint8).reshape(-1, BEFORE)[order]
    low, high, known, key, at = np.frombuffer(b"".join(frame["numbers"]), np.int64).reshape(-1, 5)[order].T
    found = repeated_starts(np.array(shared), before, low, high)
    found[known > 0] = False
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, near), (_, far) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return pd.DataFrame({"key": key[row], "start": at[row] - far + 1, "end": at[row] - near + LENGTH})


def repeated_ranges(documents: DataFrame, text: str = "text") -> DataFrame:
    """``key`` (the xxhash64 of a text) and ``ranges`` of its bytes that repeat elsewhere, possibly overlapping."""
    spark = documents.sparkSession
    long = documents.where(F.octet_length(text) >= LENGTH).select(F.xxhash64(text).alias("key"), F.col(text).cast("binary").alias("body"))
    grams = map_text(long, [StructField("grams", ArrayType(LongType()))], lambda: lambda b: (anchors(b)[1].view(np.int64),), "body", ["key"])
    often = stored(grams.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"))
    parts = max(1, -(-(often.agg(F.sum("n")).first()[0] or 0) // MERGED))
    slot = F.col("gram").bitwiseAND(SLOTS - 1)
    bits = often.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(gram & 63 as int))").alias("bit")).groupBy("word").agg(
        F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(SLOTS >> 6, "<i8")
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(table.view(np.uint8))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _Runs(parts)
        for batch in batches:
            for key, body in zip(batch.column(0), batch.column(1), strict=True):
                own.add(key.as_py(), body.as_py(), shared.value)
                if len(own.rows) >= RUN or len(own.done) >= 4 * RUN:
                    yield from own.out()
        yield from own.out()

    sent = stored(long.mapInArrow(runs, _RUN_SCHEMA))
    found = sent.where("part >= 0").groupBy("part").applyInPandas(_merged, "key long, start long, end long")
    found = found.unionByName(sent.where("part < 0").select(F.inline("done")))
    return found.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def _remover(body: bytes | None, ranges: list) -> tuple:
    body = body or b""
    spans: list[list[int]] = []
    for a, b in sorted((r["start"], r["end"]) for r in ranges or []):
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], b)
        else:
            spans.append([a, b])
    kept, last = [], 0
    for a, b in spans:
        kept.append(body[last:a])
        last = b
    return body, b"".join(kept) + body[last:], spans


def remove_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept_sha256, rest`` of each document.

    Each byte that a 200-byte string covers which also starts anywhere else, in the same document or
    another, is removed; strings are judged on the input and never cross documents.  ``rest`` holds the
    remaining bytes and need not be valid UTF-8.  Null texts count as empty; every input row gives one row.
    """
    read = documents.select(F.col(key).alias("id"), F.xxhash64(text).alias("key"), F.col(text).cast("binary").alias("body"))
    joined = read.join(repeated_ranges(documents, text), "key", "left").select("id", "body", "ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows = []
                for body, ranges in zip(part.column(1), part.column(2), strict=True):
                    whole, rest, spans = _remover(body.as_py(), ranges.as_py())
                    rows.append((len(whole), len(whole) - len(rest), len(spans), hashlib.sha256(rest).hexdigest(), rest))
                types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]],
                                                 ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "rest"])

    kind = documents.schema[key].dataType.simpleString()
    found = joined.mapInArrow(run, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, rest binary")
    return found.withColumnRenamed("id", key)
