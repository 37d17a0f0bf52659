"""Find stretches in which a text repeats the same few words over and over, and collapse them.

The word ids of a text are compressed by Re-Pair: repeated pairs of symbols become a new symbol, round
after round.  A run of repeated words crosses the middle of the smallest symbol that contains it, or a
border between two final symbols.  So each symbol is searched once, for runs across its middle; what is
found holds at every place where the symbol was put, and the longest intervals are the runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from gridlens.llm.text import mix

#: A run has at least this many words, and at least this many times its period.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Texts are searched together up to this many bytes; a longer one is searched alone.
SLICE_BYTES = 1 << 20
#: Periods below this are tried one by one; longer ones come from repeated stretches of words.
_SHORT = 8

_RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
_FIELDS = [StructField("n_words", LongType()), StructField("runs", ArrayType(_RUN)), StructField("text", StringType())]


class _Numbers(dict):
    """Words numbered in the order in which they are asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One id for each word of each text, different between texts, and how often that id occurs."""
    ids = _Numbers()
    flat = np.fromiter(map(ids.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
    own = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    _, words, counts = np.unique(own * (len(ids) + 1) + flat, return_inverse=True, return_counts=True)
    return words, counts[words]


def compress(words: np.ndarray, counts: np.ndarray, same_text: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Re-Pair in rounds: (borders between the final symbols, replaced pairs of each round).

    ``same_text[i]`` tells whether words i and i+1 belong to one text.  In each round a pair is replaced
    where it is more frequent than the pairs that overlap it, so the most frequent pair is replaced at
    all its places.  A pair seen once can't become frequent later; its border is final, and only symbols
    beside open borders are looked at again.  A round is (pair, start, middle, end) of each place.
    """
    linked = np.append(same_text & (counts[:-1] > 1) & (counts[1:] > 1), False)
    final, ties = [np.flatnonzero(same_text & ~linked[:-1]) + 1], np.random.default_rng(0)  # ties in text order would take many rounds
    symbol, start, end, rounds, names = words, np.arange(len(words)), np.arange(1, len(words) + 1), [], len(words)
    while linked.any():
        near = linked.copy()
        near[1:] |= linked[:-1]
        symbol, start, end, linked = symbol[near], start[near], end[near], linked[near]
        at = np.flatnonzero(linked)
        _, pair, often = np.unique(symbol[at] * names + symbol[at + 1], return_inverse=True, return_counts=True)
        open_ = often[pair] > 1
        final.append(start[at[~open_] + 1])
        linked[at[~open_]] = False
        at, pair = at[open_], pair[open_]
        rank = np.zeros(len(symbol) + 2, np.int64)
        rank[at + 1] = often[pair] * (len(often) + 1) + ties.permutation(len(often))[pair] + 1
        place = np.arange(len(rank))  # of overlapping places of one pair (x x x), every second one goes first
        first = np.maximum.accumulate(np.where(np.append(True, rank[1:] != rank[:-1]), place, 0))
        rank = np.where(rank > 0, 2 * rank + 1 - (place - first) % 2, 0)
        chosen = (rank[at + 1] > rank[at]) & (rank[at + 1] > rank[at + 2])
        at, pair = at[chosen], pair[chosen]
        rounds.append((pair, start[at], end[at], end[at + 1]))
        symbol, end = symbol.copy(), end.copy()
        symbol[at], end[at], linked[at] = names + pair, end[at + 1], linked[at + 1]
        stays = np.ones(len(symbol), bool)
        stays[at + 1] = False
        symbol, start, end, linked = symbol[stays], start[stays], end[stays], linked[stays]
        names += len(often)
    return np.concatenate(final), rounds


class _Crossing:
    """Runs across given borders, each within its own window."""

    def __init__(self, words: np.ndarray, border: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.words, self.border, self.low, self.high = words, border, low, high
        self.left, self.right = border.copy(), border.copy()  # how far runs found at a border reach
        self.found: list[np.ndarray] = []

    def extend(self, which: np.ndarray, anchor: np.ndarray, period: int, words_from: int, words_to: int) -> None:
        """Widen the repetition at ``anchor`` (a word that equals the one a period later) as far as it goes.

        It counts where two periods of it lie on the anchor's side of the border, as half of any run does.
        """
        own = self.words[words_from:words_to]
        differ = np.concatenate([[-1], np.flatnonzero(own[:-period] != own[period:]), [len(own) - period]]) + words_from
        after = np.searchsorted(differ, anchor)
        start, end = differ[after - 1] + 1, differ[after] + period
        least = max(LEAST_WORDS, LEAST_PERIODS * period)
        border = self.border[which]
        runs = (end - start >= least) & np.where(anchor >= border, end >= border + 2 * period, start <= border - 2 * period)
        which, start, end = which[runs], start[runs], end[runs]
        np.minimum.at(self.left, which, start)
        np.maximum.at(self.right, which, end)
        start, end = np.maximum(start, self.low[which]), np.minimum(end, self.high[which])
        fits = end - start >= least
        self.found.append(np.stack([which[fits], start[fits], end[fits], np.full(fits.sum(), period)]))

    def short(self) -> None:
        """Periods below ``_SHORT``: on one side of the border, two words equal those one period away."""
        n = len(self.words)
        for period in range(1, min(_SHORT, n // LEAST_PERIODS + 1)):
            equal = self.words[:-period] == self.words[period:]
            twice = np.append(equal[:-1] & equal[1:], np.zeros(period + 2, bool))
            if not twice.any():
                continue
            b = self.border
            ahead = twice[np.minimum(b, n)] & (b + 2 * period > self.right)
            back = b - period - 2
            behind = (back >= 0) & twice[back] & (b - 2 * period < self.left)
            which = np.concatenate([np.flatnonzero(ahead), np.flatnonzero(behind)])
            if len(which):
                self.extend(which, np.concatenate([b[ahead], b[behind] - 1 - period]), period, 0, n)

    def long(self, counts: np.ndarray, text_of: np.ndarray, bounds: np.ndarray) -> None:
        """Longer periods: beside the border stand 2^k words that recur 2^k to 2^(k+1) words away."""
        at, value, size = np.flatnonzero(counts > 1), self.words.astype(np.uint64), 1
        longest = int(np.diff(bounds).max(initial=0))
        with np.errstate(over="ignore"):
            while len(at) and LEAST_PERIODS * size <= longest:
                order = np.argsort(value[at], kind="stable")
                new = np.append(True, value[at][order][1:] != value[at][order][:-1])
                group = np.cumsum(new) - 1
                often = np.bincount(group)[group] > 1
                if size >= _SHORT:
                    self._recurring(at[order][often], group[often], size, text_of, bounds)
                keep = np.zeros(len(self.words) + size, bool)
                keep[at[order][often]] = True
                at = np.flatnonzero(keep[: len(self.words)] & keep[size:])
                longer = np.zeros_like(value)  # of twice as many words; equal words give equal values
                longer[at] = mix(value[at] * np.uint64(0x9E3779B97F4A7C15) + value[at + size] + np.uint64(size))
                value, size = longer, 2 * size

    def _recurring(self, at: np.ndarray, group: np.ndarray, size: int, text_of: np.ndarray, bounds: np.ndarray) -> None:
        if not len(at):
            return
        n = len(self.words) + 1
        keys, group_of = group * n + at, np.full(n, -1)
        group_of[at] = group
        ways = []
        for side in (1, -1):  # the words after the border recur later; those before it stood earlier
            b = self.border if side == 1 else self.border - size
            known = np.flatnonzero((b >= 0) & (group_of[b] >= 0))
            b = b[known]
            # Where both stretches lie within a run of a shorter period, a longer one is only a multiple of it.
            covered = (self.right[known] - self.border[known] if side == 1 else self.border[known] - self.left[known]) - size
            near, far = np.maximum(size, covered + 1), 2 * size - 1
            low, high = (b + near, b + far) if side == 1 else (b - far, b - near)
            base = group_of[b] * n
            first, last = np.searchsorted(keys, base + np.maximum(low, 0)), np.searchsorted(keys, base + np.clip(high, -1, n - 1), "right")
            many = np.where(near <= far, np.maximum(last - first, 0), 0)
            which = np.repeat(known, many)
            other = keys[np.repeat(first - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())] % n
            own = np.repeat(b, many)
            ways.append((which, np.minimum(own, other), np.abs(own - other)))
        which, anchor, period = (np.concatenate(x) for x in zip(*ways, strict=True))
        text = text_of[anchor]
        order = np.lexsort((text, period))
        cuts = np.flatnonzero(np.diff(period[order]) | np.diff(text[order])) + 1
        for part in np.split(order, cuts) if len(order) else []:
            p, t = int(period[part[0]]), text[part[0]]
            b, a = self.border[which[part]], anchor[part]
            open_ = np.where(a >= b, b + 2 * p > self.right[which[part]], b - 2 * p < self.left[which[part]])
            if open_.any():
                self.extend(which[part][open_], a[open_], p, int(bounds[t]), int(bounds[t + 1]))


def find_runs(texts: list[list[bytes]]) -> np.ndarray:
    """All runs of the texts, laid end to end, as rows (start, end, period), sorted by start and period."""
    bounds = np.append(0, np.cumsum([len(x) for x in texts]))
    if bounds[-1] < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    words, counts = _numbered(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    final, rounds = compress(words, counts, text_of[1:] == text_of[:-1])
    # One place stands for each symbol; final borders stand for themselves, with the whole text as window.
    borders = [(final, bounds[text_of[final]], bounds[text_of[final] + 1])]
    places, symbols = [], len(final)
    for pair, start, middle, end in rounds:
        _, first, symbol = np.unique(pair, return_index=True, return_inverse=True)
        borders.append((middle[first], start[first], end[first]))
        places.append((symbol + symbols, start))
        symbols += len(first)
    border, low, high = (np.concatenate(x) for x in zip(*borders, strict=True))
    search = high - low >= LEAST_WORDS
    number = np.flatnonzero(search)
    crossing = _Crossing(words, border[search], low[search], high[search])
    crossing.short()
    crossing.long(counts, text_of, bounds)
    if not any(x.size for x in crossing.found):
        return np.zeros((0, 3), np.int64)
    which, start, end, period = np.concatenate(crossing.found, 1)
    which = number[which]
    out = [np.stack([start, end, period], 1)]
    if places:  # translate what a symbol holds to all places of the symbol
        symbol, at = (np.concatenate(x) for x in zip(*places, strict=True))
        order = np.argsort(symbol, kind="stable")
        symbol, at = symbol[order], at[order]
        first, last = np.searchsorted(symbol, which), np.searchsorted(symbol, which, "right")
        many = last - first
        moved = at[np.repeat(first - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())] - np.repeat(low[which], many)
        out.append(np.stack([np.repeat(start, many) + moved, np.repeat(end, many) + moved, np.repeat(period, many)], 1))
    every = np.concatenate(out)
    every = every[np.lexsort((-every[:, 1], every[:, 0], every[:, 2]))]
    reach = every[:, 1] + every[:, 2] * (len(words) + 1)  # of one period, an interval within another is a part of it
    every = every[np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _collapsed(bodies: list[bytes | None]) -> Iterator[tuple]:
    texts = [(body or b"").split() for body in bodies]
    runs = find_runs(texts)
    bounds = np.append(0, np.cumsum([len(x) for x in texts]))
    change = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    stays = np.cumsum(change) == 0
    cut = np.searchsorted(runs[:, 0], bounds)
    for k, own in enumerate(texts):
        found = runs[cut[k] : cut[k + 1]]
        if len(found):
            own = [own[i] for i in np.flatnonzero(stays[bounds[k] : bounds[k + 1]])]
        yield (len(texts[k]), [(int(s - bounds[k]), int(e - s), int(p)) for s, e, p in found], b" ".join(own).decode("utf-8", "replace"))


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """Rows in order, about ``SLICE_BYTES`` at a time: (first row, texts)."""
    first, own, size = 0, [], 0
    for k, text in enumerate(texts):
        body = text.as_py()
        if own and size + len(body or b"") > SLICE_BYTES:
            yield first, own
            first, own, size = k, [], 0
        own.append(body)
        size += len(body or b"")
    if own:
        yield first, own


def collapse(documents: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Every document with its runs, and its text without their repetitions.

    A run is a stretch of words with smallest period p (words p apart are equal) that has at least six
    words and four periods and can't be widened.  Returns ``kept`` (a struct of the columns ``keep``,
    default all), ``n_words``, ``runs`` (``start`` from 0, ``length``, ``period``, all in words; sorted by
    start and period) and ``text``: the words joined by one space, without those that a run holds after
    its first period.  Words end at ASCII white space and are compared as they are.  Null and empty texts
    have no words, no runs and an empty text; every input row gives one row.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in (documents.columns if keep is None else keep)])
    source = documents.select(kept.alias("kept"), F.col(text).cast("binary").alias("body"))
    schema = StructType([StructField("kept", source.schema["kept"].dataType), *_FIELDS])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bodies in _slices(batch.column(1)):
                columns = [pa.array(x, f.type) for x, f in zip(zip(*_collapsed(bodies), strict=True), list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(bodies)).cast(arrow.field(0).type), *columns], schema=arrow)

    return source.mapInArrow(run, schema)


def strongest(runs) -> F.Column:
    """Of an array of runs, the one with the greatest exact length / period; ties go to the first."""
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
