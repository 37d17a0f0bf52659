"""Find passages of benchmark items in documents.

All windows of 13 consecutive words of the normalised items (an item with fewer words is one
window) form an Aho-Corasick automaton over words; every text is scanned once, and hits are
mapped back to character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from gridlens.llm.tables import stored
from gridlens.llm.text import map_text, word_spans, words

WINDOW = 13
#: Windows in one automaton (about 100 MB); a larger benchmark is scanned in blocks.
BLOCK_WINDOWS = 50_000
#: Stands for every word that no item holds.
_OTHER = "\x00"

_SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
_FIELDS = [StructField("n_words", LongType()), StructField("runs", ArrayType(_SPAN)),
           StructField("spans", ArrayType(_SPAN)), StructField("items", ArrayType(StringType()))]


def _blocks(benchmark: DataFrame, item: str, text: str, size: int) -> Iterator[dict[tuple, set]]:
    """Windows and the ids of their items, ``size`` distinct windows at a time."""
    found: dict[tuple, set] = {}
    some = False
    for name, body in benchmark.select(F.col(item).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        own = words(body and bytes(body))
        for k in range(max(1, len(own) - WINDOW + 1) if own else 0):
            found.setdefault(tuple(own[k : k + WINDOW]), set()).update([name] if name is not None else [])
            if len(found) >= size:
                yield found
                found, some = {}, True
    if found or not some:
        yield found


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scanner(windows):
    """The function that scans a text for the windows of one block."""
    letters: dict[bytes, str] = {}
    automaton = ahocorasick.Automaton()
    for window, items in windows.value:
        for word in window:
            if word not in letters:  # one character for each word, past the surrogates
                letters[word] = chr(len(letters) + 1 + 0x800 * (len(letters) + 1 >= 0xD800))
        automaton.add_word("".join(letters[w] for w in window), (len(window), items))
    automaton.make_automaton()
    searches = len(automaton) > 0

    def scan(body: bytes | None) -> tuple:
        own = words(body)
        if not own or not searches:
            return len(own), [], [], []
        runs, items = [], set()
        for end, (size, names) in automaton.iter("".join([letters.get(w, _OTHER) for w in own])):
            runs.append((end + 1 - size, end + 1))
            items.update(names)
        if not runs:
            return len(own), [], [], []
        runs, at = _merged(runs), word_spans(body)
        place = lambda k: len(body[:k].decode("utf-8", "replace"))
        return len(own), runs, [(place(at[a][0]), place(at[b - 1][1])) for a, b in runs], sorted(items)

    return scan


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", keep: Sequence[str] | None = None, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """For each document: which of its words stand in a benchmark window.

    Returns ``kept`` (a struct of the columns ``keep``, default all), ``n_words``, ``n_hit`` (words
    inside any occurrence), ``runs`` (word ranges hit, end exclusive), ``spans`` (their character
    ranges in the original text) and ``items`` (ids with an occurring window, as sorted strings).
    Null and empty texts have no words and no hits; items without words match nothing; items with
    a null id count as hits without being listed.  Every input row gives one row, repeated ones too.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in (documents.columns if keep is None else keep)])
    none = {f.name: F.array().cast(f.dataType).alias(f.name) for f in _FIELDS[1:]}
    found = documents.select(row.alias("row"), F.col(text).alias("body"), *none.values())
    blocks = _blocks(benchmark, item, item_text, block_windows)
    block = next(blocks)
    while block is not None:
        after = next(blocks, None)
        windows = documents.sparkSession.sparkContext.broadcast([(w, tuple(sorted(x))) for w, x in block.items()])
        rest = ["row"] if after is None else ["row", "body"]
        scanned = map_text(found, _FIELDS, lambda windows=windows: _scanner(windows), "body", [*rest, *none])
        found = scanned.select(*[f"kept.{c}" for c in rest], "n_words",
                               *[F.array_distinct(F.concat(f"kept.{c}", c)).alias(c) for c in none])
        if after is not None:
            found = stored(found)
        block = after
    hit = F.aggregate(  # ranges of several blocks may overlap
        F.array_sort("runs"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to")),
        lambda s, r: F.struct((s["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], s["to"]))).alias("n"),
                              F.greatest(s["to"], r["end"]).alias("to")), lambda s: s["n"])
    return found.select(F.col("row").alias("kept"), "n_words", hit.alias("n_hit"), "runs", "spans",
                        F.array_sort("items").alias("items"))


def contaminated(share: int = 20):
    """Whether at least one word in ``share`` is hit."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
