"""SentencePiece ids of whole texts, and texts from ids.

SentencePiece writes spaces as a marker and puts one before the text.  If no
piece holds a marker behind another character, merging never crosses from one
marked word to the next, so each word can be segmented on its own.  A task keeps
a table of the words that it has met: every distinct word goes through the
library once, and a text's ids are those of its words, joined by position.

Results equal the library's own.  Null texts count as empty and give no ids.
Text that looks like a control piece is ordinary text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from votestar.llm.common import blocks, read_table, widened

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
TABLE_BYTES = 192 << 20  # of a task's words and their ids, about
_BLOCK = 4 << 20
_ENTRY = 240  # bytes of a table entry besides its letters
_SPACES = re.compile(f"\\A |  |{MARKER}")
_MARKED = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
_CROSSING = re.compile(f"[^{MARKER}]{MARKER}")


class WordTable:
    """Ids of marked words, each segmented once.  The table starts afresh when it
    outgrows ``most`` bytes, which changes no result."""

    def __init__(self, processor: SentencePieceProcessor, most: int = TABLE_BYTES):
        pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
        if any(map(_CROSSING.search, pieces)):
            raise ValueError("the model has pieces that run from one word into the next")
        if processor.normalize(" \N{LATIN SMALL LIGATURE FI}  ") != f"{MARKER * 2}\N{LATIN SMALL LIGATURE FI}{MARKER * 2}":
            raise ValueError("the model changes texts before it segments them")
        self.processor, self.most = processor, most
        self.marker = processor.piece_to_id(MARKER)
        self.table: dict[str, bytes] = {}
        self.held = 0

    @staticmethod
    def words(text: str) -> list[str]:
        """The marked words of a text, each without its first marker, which the
        library puts back."""
        if _SPACES.search(text):
            return [word[1:] for word in _MARKED.findall(" " + text)]
        return text.split(" ") if text else []

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of ``texts`` as the bytes of 32-bit integers."""
        if self.held > self.most:
            self.table.clear()
            self.held = 0
        parts = list(map(self.words, texts))
        new = [word for word in set().union(*parts) if word not in self.table]
        for word, ids in zip(new, self.processor.encode(new, num_threads=1)):
            # The library gives nothing for a marker alone.
            self.table[word] = array("i", ids if word else [self.marker]).tobytes()
            self.held += _ENTRY + 4 * len(word)
        return [b"".join(map(self.table.__getitem__, words)) for words in parts]


@cache
def _table(model: str) -> WordTable:
    return WordTable(SentencePieceProcessor(model_file=model))


def _id_column(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _decoded(model: str, ids: list[bytes]) -> pa.Array:
    lists = [np.frombuffer(x, "<i4").tolist() for x in ids]
    return pa.array(_table(model).processor.decode(lists, num_threads=1) if lists else [], pa.string())


def _with_columns(df: DataFrame, source: str, added: str, make: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns declared in ``added``, which ``make`` gives for the
    column ``source``."""
    new = re.findall("`(.*?)`", added)
    df = df.drop(*new)
    names = df.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, source, _BLOCK):
            yield pa.RecordBatch.from_arrays([*batch.columns, *make(batch.column(names.index(source)))], names=[*names, *new])

    return df.mapInArrow(add, widened(df, added))


def encode_texts(df: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with ``ids``: the ids of ``text``.  ``model`` is the model file's
    path, the same on every machine.  A column of that name is replaced."""
    return _with_columns(df, text, f"`{ids}` array<int>",
                         lambda x: [_id_column(_table(model).encode([t or "" for t in x.to_pylist()]))])


def decode_ids(df: DataFrame, model: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with ``decoded``: the text that ``ids`` stand for."""
    def make(column: pa.Array) -> list[pa.Array]:
        numbers = column.fill_null([]).flatten().to_numpy(zero_copy_only=False).astype("<i4")
        ends = np.cumsum([0, *pc.list_value_length(column).fill_null(0).to_pylist()])
        return [_decoded(model, [numbers[a:b].tobytes() for a, b in zip(ends, ends[1:])])]

    return _with_columns(df, ids, f"`{decoded}` string", make)


def round_trip(df: DataFrame, model: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one pass."""
    def make(texts: pa.Array) -> list[pa.Array]:
        found = _table(model).encode([t or "" for t in texts.to_pylist()])
        return [_id_column(found), _decoded(model, found)]

    return _with_columns(df, text, f"`{ids}` array<int>, `{decoded}` string", make)


def document_piece_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text
    that they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = round_trip(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
