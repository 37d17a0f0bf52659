"""Pack tokenised documents into training sequences of bounded length.

A document is cut into full sequences and a remainder; the remainders are packed first-fit
decreasing, with a tournament tree over the free room of the open sequences, independently in
randomised groups of documents.
"""

from __future__ import annotations

import json
import re
import zlib

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from gridlens.llm.tables import stored
from gridlens.llm.text import CACHED_WORDS, map_text

CAPACITY = 2048
#: Pieces packed together; the padding of a group is a fraction of one sequence.
GROUP_PIECES = 20_000
#: Printable Latin characters, none of which composes with another.
_LATIN = re.compile(r"[!-~\u00a1-\u024f]+")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length: longest first, each into the first sequence with room.

    A tournament tree holds the largest free room below each node, so a search takes one walk down.
    """
    leaves = 1 << max(0, (len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    at, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[k]), 1
        while node < leaves:
            node *= 2
            node += room[node] < need
        at[k], offset[k] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return at, offset


class _PieceIds(dict):
    """Token ids (little-endian unsigned 32-bit) by the pieces that the tokenizer cuts a text into."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenize = tokenizer.model.tokenize
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self.tokenize(piece if piece.isascii() else self.as_bytes(piece)[0][0])
        value = self[piece] = np.array([x.id for x in found], "<u4").tobytes()
        return value


class TokenIds(dict):
    """Token ids (little-endian unsigned 32-bit) by run of bytes without ASCII white space.

    The tokenizer never joins characters across white space, so a text's ids are those of its runs.
    Runs of Latin characters are put in lower case and cut by the tokenizer's own pattern, which
    spares the cost of its normaliser; all others, and all runs for a tokenizer that is built
    otherwise, are encoded as they are.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, spec = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        self.special = [x["content"] for x in spec["added_tokens"]]
        steps = [[x["type"] for x in (spec[k] or {}).get(inner, [])] for k, inner in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        self.cut = None
        if steps == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]:
            self.cut = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
            self.pieces = _PieceIds(self.tokenizer)

    def __missing__(self, run: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = run.decode("utf-8", "replace")
        if self.cut is None or not _LATIN.fullmatch(text) or any(x in text for x in self.special):
            value = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            text = text.lower()
            value = self.pieces[text] if text.isalpha() else b"".join(map(self.pieces.__getitem__, self.cut(text)))
        self[run] = value
        return value

    def of(self, body: bytes) -> bytes:
        return b"".join(map(self.__getitem__, body.split()))


_PIECE = StructType([StructField(c, LongType()) for c in ("start", "length", "ids_crc32")])
_FIELDS = [StructField("doc_tokens", LongType()), StructField("pieces", ArrayType(_PIECE))]


def cut(documents: DataFrame, tokenizer_json: str, end_id: int = 1, capacity: int = CAPACITY, text: str = "text",
        key: str = "doc_id") -> DataFrame:
    """The pieces of each tokenised document: ``doc_id, start, length, ids_crc32, doc_tokens``.

    ``tokenizer_json`` is the content of a tokenizer file.  ``end_id`` ends every document, so a
    null or empty text is one piece of one id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        ids, end = TokenIds(shared.value), np.array([end_id], "<u4").tobytes()

        def of(body: bytes | None) -> tuple:
            own = (ids.of(body) if body else b"") + end
            step = 4 * capacity
            return len(own) // 4, [(k // 4, len(x := own[k : k + step]) // 4, zlib.crc32(x)) for k in range(0, len(own), step)]

        return of

    found = map_text(documents, _FIELDS, make, text, [key])
    return found.select(F.col(f"kept.{key}").alias(key), "doc_tokens", F.inline("pieces"))


def pack(pieces: DataFrame, key: str = "doc_id", capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    Groups of about ``group_pieces`` pieces are dealt by a hash of the piece, so that one document or
    a run of copies never fills a group; repeated rows are packed like any others.
    """
    pieces = stored(pieces)
    groups = max(1, -(-pieces.count() // group_pieces))
    columns = [key, "start", "length", "ids_crc32", "doc_tokens"]
    schema = StructType([*[pieces.schema[c] for c in columns], StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def one(frame: pd.DataFrame) -> pd.DataFrame:
        at, offset = first_fit_decreasing(frame["length"].to_numpy(), capacity)
        return frame[columns].assign(sequence_id=(frame["pack"].to_numpy().astype(np.int64) << 32) + at, offset=offset)

    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id(), key, "start"), F.lit(groups)).cast("long")
    return pieces.select(*columns, dealt.alias("pack")).groupBy("pack").applyInPandas(one, schema)
