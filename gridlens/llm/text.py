"""Words, word hashes and the row-by-row text map that the operators share.

Texts are handled as UTF-8 bytes: lower-casing A-Z and splitting at ASCII characters never
touches a multi-byte character, so offsets in the normalised text are offsets in the original.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

_UPPER = bytes(range(0x41, 0x5B))
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_NORMAL = bytes.maketrans(_UPPER + _SEPARATORS, _UPPER.lower() + b" " * len(_SEPARATORS))
_WORD = re.compile(rb"[^ ]+")

#: Rows handed to Python code at a time, so that a run of long texts stays small in memory.
SLICE_ROWS = 256
#: Distinct words whose hashes one task remembers.
CACHED_WORDS = 500_000


def normalize(body: bytes) -> bytes:
    """A-Z in lower case, every other ASCII character but letters and digits a space; same length."""
    return body.translate(_NORMAL)


def words(body: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return normalize(body).split() if body else []


def word_spans(body: bytes) -> list[tuple[int, int]]:
    """Byte offsets of ``words(body)`` in the original text."""
    return [m.span() for m in _WORD.finditer(normalize(body))]


def tokens(body: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case."""
    return body.lower().split() if body else []


class WordHashes(dict):
    """64-bit hashes by word; it forgets all words once it holds ``CACHED_WORDS``."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, found: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, sorted; a shorter text is one run, an empty one none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n, out = len(hashes) - size + 1, np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return np.unique(mix(out + np.uint64(size)))


def map_text(documents: DataFrame, fields: Sequence[StructField], make: Callable[[], Callable[[bytes | None], tuple]],
             text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Apply a text function to every row.

    ``make`` runs once in each task and returns the function from a text (bytes or None) to the
    values of ``fields``.  The columns ``keep`` (default: all) travel in one struct column named
    ``kept``, so their names can't clash with those of the results.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in (documents.columns if keep is None else keep)])
    source = documents.select(kept.alias("kept"), F.col(text).cast("binary").alias("body"))
    schema = StructType([StructField("kept", source.schema["kept"].dataType), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                found = list(zip(*(of(x.as_py()) for x in part.column(1)), strict=True))
                columns = [pa.array(x, f.type) for x, f in zip(found, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow.field(0).type), *columns], schema=arrow)

    return source.mapInArrow(run, schema)
