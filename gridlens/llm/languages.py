"""Language identification by word-first backoff.

Known words score by their log frequency in each language; a word that the model has not seen is
scored by its longest known character n-grams, from five characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from gridlens.llm.tables import bounded, stored
from gridlens.llm.text import CACHED_WORDS, map_text

UNKNOWN = "und"
LONGEST = 5
#: Words whose scores one task remembers.
MOST_SEEN = 400_000
_WORD = re.compile(r"[^\W\d_]+")


def _text(body: bytes | None) -> str:
    return body.decode("utf-8", "replace").lower() if body else ""


def _grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word between marks for its start and end; one character stands alone."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[k : k + size] for k in range(len(marked) - size + 1)]


class _Seen(dict):
    """Rows of a table with the scores of the words that a task has met; a full table is started anew."""

    def __init__(self, of: Callable[[str], np.ndarray], languages: int):
        super().__init__()
        self.of, self.table = of, np.zeros((max(20_000, 2_000_000 // max(1, languages)), languages))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.of(word)
        return row

    def total(self, found: list[str]) -> np.ndarray:
        if len(self) > MOST_SEEN:
            self.clear()
        return self.table[np.fromiter(map(self.__getitem__, found), np.int64, len(found))].sum(0)


class LanguageModel:
    """Log frequencies of words and character n-grams by language, as plain arrays."""

    def __init__(self, languages: list[str], rows: dict[tuple[int, str], int], logs: np.ndarray, priors: np.ndarray):
        self.languages, self.rows, self.logs, self.priors = languages, rows, logs, priors

    def scorer(self):
        """A function from a text to (language, probability)."""
        logs, flat = self.logs, np.zeros(len(self.languages))

        def of(word: str) -> np.ndarray:
            at = self.rows.get((0, word))
            if at is not None:
                return logs[at]
            for size in range(LONGEST, 0, -1):
                if known := [k for g in _grams(word, size) if (k := self.rows.get((size, g))) is not None]:
                    return logs[known].mean(0)
            return flat

        seen = _Seen(of, len(self.languages))

        def score(body: bytes | None) -> tuple[str, float]:
            found = _WORD.findall(_text(body))
            if not self.languages or not any(c.isalpha() for w in found for c in w):
                return UNKNOWN, 0.0
            total = self.priors + seen.total(found)
            best = int(total.argmax())
            return self.languages[best], float(1 / np.exp(total - total[best]).sum())

        return score


def train(documents: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          max_documents: int = 20_000, max_entries: int = 60_000) -> LanguageModel:
    """Learn from the labelled rows of ``documents``.

    The model is fitted on about ``max_documents`` rows at most (chosen by a hash of ``key``, the
    same ones in each run) and keeps ``max_entries`` words and as many n-grams of each length, which
    bounds what is broadcast.  Entries rank by their share in the language that uses them most, so a
    small language keeps its frequent words beside large ones.  Rows without language or text teach
    nothing.
    """
    labelled = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(key, language, text)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[str, Counter] = defaultdict(Counter)

        def told() -> Iterator[pa.RecordBatch]:
            for name, own in found.items():
                grams: Counter = Counter()
                for word, n in own.items():
                    for size in range(1, LONGEST + 1):
                        for g in _grams(word, size):
                            grams[size, g] += n
                entries = [(0, w, n) for w, n in own.items()] + [(*k, n) for k, n in grams.items()]
                for at in range(0, len(entries), 50_000):
                    sizes, names, numbers = zip(*entries[at : at + 50_000], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(sizes)), pa.array(sizes, pa.int32()), pa.array(names),
                                                      pa.array(numbers, pa.int64())], ["language", "size", "gram", "n"])
            found.clear()

        for batch in batches:
            for name, body in zip(batch.column(0), batch.column(1), strict=True):
                found[name.as_py()].update(_WORD.findall(_text(body.as_py())))
            if sum(map(len, found.values())) > CACHED_WORDS:
                yield from told()
        yield from told()

    table = bounded(labelled, key, max_documents).select(language, F.col(text).cast("binary")).mapInArrow(
        counts, "language string, size int, gram string, n long").groupBy("language", "size", "gram").agg(F.sum("n").alias("n"))
    table = stored(table)
    sums = table.groupBy("language", "size").agg(F.sum("n").alias("all"))
    languages = sorted({r["language"] for r in sums.select("language").distinct().collect()})
    by_gram = stored(table.join(F.broadcast(sums), ["language", "size"]).groupBy("size", "gram").agg(
        F.max(F.col("n") / F.col("all")).alias("share"), F.map_from_entries(F.collect_list(F.struct("language", "n"))).alias("by")))
    at, rows, logs, priors = {x: k for k, x in enumerate(languages)}, {}, [], np.zeros(len(languages))
    for size in range(LONGEST + 1):
        kept = by_gram.where(F.col("size") == size).orderBy(F.desc("share"), "gram").limit(max_entries).collect()
        counts = np.zeros((len(kept), len(languages)))
        for k, r in enumerate(kept):
            rows[size, r["gram"]] = len(rows)
            for x, n in r["by"].items():
                counts[k, at[x]] = n
        total = counts.sum(0)
        logs.append(np.log((counts + 0.5) / (total + 0.5 * max_entries)))
        if size == 0:
            priors = np.log((total + 1) / (total.sum() + len(languages)))
    return LanguageModel(languages, rows, np.concatenate(logs), priors)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The language of each document: ``kept`` (struct of ``keep``), ``lang_pred`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0; of equally likely languages the first
    in alphabetical order is taken.  Every input row gives one row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return map_text(documents, fields, lambda: shared.value.scorer(), text, keep)
