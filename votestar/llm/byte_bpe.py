"""Byte-level BPE ids of whole texts, and texts from ids.

A text is cut by the split pattern; each cut is encoded on its own.  Rather
than merging pairs again and again, the encoder walks from left to right,
takes the longest token first and steps back when two neighbours could not
stand side by side after merging.  Whether they can is worked out once a pair
and remembered.  A sequence whose neighbours all fit is exactly the one that
merging by rank gives, and every position is left at most once without
success, so the time is linear in the text.

Null texts count as empty and give no ids.  Text that looks like a special
token is ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.llm.common import blocks, read_table, widened

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 400_000
_BLOCK = 4 << 20
_TWO_SPACES = re.compile(r"\s\s")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


class Remembered(dict):
    """Results of ``make`` by key; starts afresh when it holds too many."""

    def __init__(self, make: Callable, most: int = _REMEMBERED):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self.make(key)
        if len(key) < 64:
            self[key] = value
        return value


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    ``encode`` gives the ids of a string.  The split pattern always cuts before
    a space that follows another character than white space, so the parts
    between such places are encoded once and remembered."""

    def __init__(self, encode: Callable[[str], list[int]], most: int = _REMEMBERED):
        pack = lambda ids: struct.pack(f"<{len(ids)}I", *ids)
        self.part = Remembered(lambda part: pack(encode(part)), most)
        self.word = Remembered(lambda word: pack(encode(" " + word)), most)

    def ids(self, text: str) -> bytes:
        if _TWO_SPACES.search(text):
            return b"".join(map(self.part.__getitem__, _BEFORE_SPACE.split(text)))
        first, *words = text.split(" ")
        return self.part[first] + b"".join(map(self.word.__getitem__, words))


class BytePairs:
    """Encodes by backtracking over the tokens of ``ranks`` (bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens = {number: token for token, number in ranks.items()}
        self.split = regex.compile(split)
        self.trie = ahocorasick.Automaton()
        self.longest = max(map(len, ranks))
        # By Latin-1 text that starts a token: the longest token that starts it in
        # turn; and by token, the next shorter one that starts it.
        self.prefix: dict[str, int | None] = {}
        self.shorter: dict[int, int | None] = {}
        for token in sorted(ranks):
            letters, held = token.decode("latin-1"), None
            self.trie.add_word(letters, len(token))
            for end in range(1, len(letters)):
                held = self.prefix.setdefault(letters[:end], held)
            self.shorter[ranks[token]] = held
            self.prefix[letters] = ranks[token]
        self.fits = lru_cache(_REMEMBERED)(self.neighbours)
        self.halves = cache(self.split_token)
        self.whole = cache(lambda token: self.merged(self.tokens[token]) == [token])
        self.born = lambda token: token if len(self.tokens[token]) > 1 else -1
        self.lefts, self.rights = (cache(lambda token, side=side: self.spine(token, side)) for side in (0, 1))
        self.piece = Remembered(self.encode_piece)

    def spine(self, token: int, side: int) -> tuple[tuple[int, int], ...]:
        """The parts of ``token`` that lie at one end (0: left, 1: right) while
        it is merged, each with the rank of the merge that ends it."""
        found, until = [], len(self.ranks)
        while True:
            found.append((token, until))
            halves = self.halves(token)
            if halves is None:
                return tuple(found)
            token, until = halves[side], token

    def split_token(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives ``token``; none for a single byte."""
        parts = self.merged(self.tokens[token], 2)
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def neighbours(self, a: int, b: int) -> bool:
        """Whether merging leaves token ``b`` whole behind ``a`` (-1: the start).

        A merge across the border happens if both parts there exist at once and
        their joint rank comes before the merges that end them; of equal ranks
        the left one comes first."""
        if not self.whole(b):
            return False
        if a < 0:
            return True
        for one, one_ends in self.rights(a):
            for other, other_ends in self.lefts(b):
                if max(self.born(one), self.born(other)) <= min(one_ends, other_ends):
                    joint = self.ranks.get(self.tokens[one] + self.tokens[other])
                    if joint is not None and joint < one_ends and joint <= other_ends:
                        return False
        return True

    def merged(self, data: bytes, least: int = 1) -> list[int]:
        """Ids after merging the neighbours of lowest rank first, while more than
        ``least`` parts remain; for short input."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > least:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode()
        if data in self.ranks:
            return [self.ranks[data]]
        letters, tokens, shorter, prefix = data.decode("latin-1"), self.tokens, self.shorter, self.prefix
        path, starts = [-1], [0]  # -1: before the first token
        untried: dict[int, int | None] = {}  # by start: the longest token not yet tried; none: nothing fits from here
        while (at := starts[-1]) < len(data):
            number = untried[at] if at in untried else prefix[letters[at:at + self.trie.longest_prefix(
                letters[at:at + self.longest])]]
            while number is not None:
                end = at + len(tokens[number])
                if untried.get(end, number) is not None and self.fits(path[-1], number):
                    break
                number = shorter[number]
            if number is None:
                untried[at] = None
                path.pop()
                starts.pop()
            else:
                untried[at] = shorter[number]
                path.append(number)
                starts.append(end)
        return path[1:]

    def encode(self, text: str) -> list[int]:
        return [number for piece in self.split.findall(text) for number in self.piece[piece]]


def bytes_of(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that ``ids`` (little-endian unsigned 32-bit integers) stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a rank file: base64 text and a number on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, file)}


@cache
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(BytePairs(read_ranks(path)).encode)


@cache
def _tokens(path: str) -> dict[int, bytes]:
    return {number: token for token, number in read_ranks(path).items()}


def encode_texts(df: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with ``ids``: the ids of ``text``, as the bytes of little-endian
    unsigned 32-bit integers.  ``ranks`` is the rank file's path, the same on
    every machine.  A column of that name is replaced."""
    return _with_binary(df, text, {ids: lambda x: _encoder(ranks).ids(x.decode())})


def decode_ids(df: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with ``decoded``: the bytes that ``ids`` stand for."""
    return _with_binary(df, ids, {decoded: lambda x: bytes_of(x, _tokens(ranks))})


def round_trip(df: DataFrame, ranks: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one pass, by one Python process a task."""
    return _with_binary(df, text, {ids: lambda x: _encoder(ranks).ids(x.decode()),
                                   decoded: lambda x: bytes_of(x, _tokens(ranks))})


def _with_binary(df: DataFrame, source: str, steps: dict[str, Callable[[bytes], bytes]]) -> DataFrame:
    """``df`` with one column for each step, made from the column before it; the
    first from ``source``.  Nulls count as empty."""
    df = df.drop(*steps)
    names, at = [*df.columns, *steps], df.columns.index(source)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, source, _BLOCK):
            values, columns = batch.column(at).cast(pa.binary()).to_pylist(), batch.columns
            for make in steps.values():
                values = [make(x or b"") for x in values]
                columns.append(pa.array(values, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.mapInArrow(add, widened(df, ", ".join(f"`{name}` binary" for name in steps)))


def document_ids(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text
    that they decode to."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = round_trip(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
