"""Removal of passages that repeat across documents, byte by byte.

Every byte goes that a 50-byte string covers which also starts in a document
with a smaller key.  The work is that of a suffix array, but neither all
suffixes nor whole texts are sorted:

1. Every 50-byte string has one anchor: the 16 bytes in it with the least hash
   (the leftmost of equals).  Equal strings have equal anchors, so only suffixes
   at anchors, about one in twenty, need comparing.
2. Anchors that occur in one document alone drop out.  Groups of documents send
   each anchor's hash once, however many of their documents hold it.
3. The others are dealt to ranges of their leading bytes, bounded by splitters
   from a sample.  A splitter is a whole anchor, so equal strings never lie on
   both sides of a boundary.  Each range sorts its strings by their leading
   bytes, then by the rest, and compares neighbours.
4. A phrase that stands in much of the corpus would fill one range.  Strings
   around such an anchor are dealt by what is next to it: two equal strings also
   share the 17 bytes before their anchor or the 17 behind it.

Null texts count as empty.  Rows equal in key and text are one document.  A
null key counts as greater than all others.  Texts may be as long as Spark holds
them: their strings are worked out in steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.llm.common import read_table, unused, widened

LENGTH = 50  # bytes of a string that counts as a repeat
GRAM = 16  # bytes of an anchor
REACH = LENGTH - GRAM  # an anchor starts at most so far into a string
SAMPLE_DOCUMENTS = 1000  # the splitters come from about so many documents
SPLITTERS = 4096  # at most; ranges that need more are split by a hash of the anchor
COMMON = 40  # an anchor in more groups of documents is dealt by its neighbourhood
_SIDE = REACH // 2  # bytes beside a common anchor that every string there shares on one side
_GROUP = 3 << 20  # bytes of text in a group of documents
_RANGE = 3 << 20  # bytes of text whose strings are compared together, on average
_STEP = 1 << 20  # strings whose anchors are found at once
_NO_KEY = (1 << 63) - 1
_LOW = np.uint64(2 * _STEP - 1)
_RECORD = np.dtype([("key", "<i8"), ("at", "<u4"), ("first", "u1"), ("last", "u1"), ("text", "u1", REACH + LENGTH)])


def _words(data: np.ndarray, at: int, count: int) -> np.ndarray:
    """The 8 bytes behind each of ``count`` places, from ``at`` on."""
    return np.ndarray((count,), "<u8", data, at, (1,))


def _mixed(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    value = one * np.uint64(0x9E3779B97F4A7C15) + (other ^ other >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xFF51AFD7ED558CCD)
    value ^= value >> np.uint64(32)
    return value


class Texts:
    """The texts of one group of documents in a fixed order, end to end."""

    def __init__(self, table: pa.Table, key: str, text: str):
        keys = [_NO_KEY if k is None else k for k in table.column(key).to_pylist()]
        texts = [x or b"" for x in table.column(text).cast(pa.binary()).to_pylist()]
        order = sorted(range(len(keys)), key=lambda i: (keys[i], texts[i]))
        self.order = order
        self.keys = np.array([keys[i] for i in order], np.int64)
        self.texts = [texts[i] for i in order]
        self.bounds = np.cumsum([0, *map(len, self.texts)])
        # Room before and behind lets every anchor's surroundings be read.
        self.data = np.frombuffer(b"".join([bytes(REACH), *self.texts, bytes(LENGTH)]), np.uint8)

    def anchors(self) -> tuple[np.ndarray, ...]:
        """For each anchor: hash, place, first and last place of its strings, and document row."""
        strings = int(self.bounds[-1]) - LENGTH + 1
        parts = [self._anchors(begin, min(_STEP, strings - begin)) for begin in range(0, strings, _STEP)]
        parts = [np.concatenate(column) for column in zip(*parts)] or [np.zeros(0, kind) for kind in (np.uint64, *[np.int64] * 3)]
        return *parts, np.searchsorted(self.bounds, parts[2], side="right") - 1

    def _anchors(self, begin: int, strings: int) -> tuple[np.ndarray, ...]:
        """``anchors`` without rows, for the ``strings`` that start from ``begin`` on."""
        count = strings + REACH
        hashed = _mixed(_words(self.data, REACH + begin, count), _words(self.data, REACH + 8 + begin, count))
        low, width = hashed & ~_LOW | np.arange(count, dtype=np.uint64), 1
        while width * 2 <= REACH + 1:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:strings], low[REACH + 1 - width:][:strings])
        whole = np.ones(strings, bool)  # whether a string stays within its document
        for end in self.bounds[np.searchsorted(self.bounds, begin, "right"):np.searchsorted(self.bounds, begin + strings + LENGTH)] - begin:
            whole[max(0, end - LENGTH + 1):end] = False
        place = np.flatnonzero(whole)
        anchor = (low[place] & _LOW).astype(np.int64)
        new = np.ones(len(place), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(place))[:len(first)] - 1
        return hashed[anchor[first]], anchor[first] + begin, place[first] + begin, place[last] + begin


def _six(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _from_six(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _short(hashed: np.ndarray) -> np.ndarray:
    """46 bits of the hash, with a free one below."""
    return hashed >> np.uint64(18) << np.uint64(1)


def _split(numbers: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple]:
    """For each value of ``numbers``: it and its part of every array."""
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    cuts = np.flatnonzero(np.diff(numbers, prepend=-1))
    for begin, end in zip(cuts, [*cuts[1:], len(numbers)]):
        yield int(numbers[begin]), *(a[order[begin:end]] for a in arrays)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [(x.split()[0], kinds[x.split()[1]]) for x in schema.split(", ")]
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(fields)})


def repeated(records: np.ndarray) -> np.ndarray:
    """For every string of ``records``, record by record, whether one with a
    smaller key holds it too.  Sorts by the leading 8 bytes, then by the rest."""
    count = records["last"].astype(np.int64) - records["first"] + 1
    begin = np.cumsum(count) - count
    owner = np.repeat(np.arange(len(records)), count)
    width = REACH + LENGTH
    at = owner * width + records["first"][owner] + np.arange(len(owner)) - begin[owner]
    data = np.concatenate([records["text"].ravel(), np.zeros(8, np.uint8)])
    words = _words(data, 0, len(data) - 7)
    lead, rest = words[at], np.zeros(len(at), np.uint64)
    for step in (8, 16, 24, 32, 40, LENGTH - 8):
        rest = _mixed(rest, words[at + step])
    order = np.lexsort((rest, lead))
    lead, rest, key = lead[order], rest[order], records["key"][owner[order]]
    new = np.ones(len(order), bool)
    new[1:] = (lead[1:] != lead[:-1]) | (rest[1:] != rest[:-1])
    least = np.minimum.reduceat(key, np.flatnonzero(new)) if len(key) else key
    found = np.zeros(len(order), bool)
    found[order] = key > least[np.cumsum(new) - 1]
    return found


def _runs(records: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Byte ranges (begin, end) covered by the strings marked in ``found``."""
    count = records["last"].astype(np.int64) - records["first"] + 1
    owner = np.repeat(np.arange(len(records)), count)[found]
    place = (records["at"][owner].astype(np.int64) - REACH + records["first"][owner]
             + (np.arange(len(found)) - (np.cumsum(count) - count).repeat(count))[found])
    if not len(place):
        return np.zeros((0, 2), np.int32)
    new = np.flatnonzero(np.diff(place, prepend=-9) != 1)
    return np.column_stack([place[new], place[np.append(new[1:], len(place)) - 1] + LENGTH]).astype(np.int32)


def _leads(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The anchors at the places ``at``, as bytes that compare like them."""
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, GRAM)[at]).view(f"S{GRAM}").ravel()


def _splitters(docs: DataFrame, key: str, text: str, count: int, most: int) -> np.ndarray:
    """Anchors that part the texts' anchors evenly.  Tasks send the driver a few
    anchors from each of about ``SAMPLE_DOCUMENTS`` texts."""
    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts = Texts(pa.Table.from_batches([batch.slice(row, 1)]), key, text)
                leads = _leads(texts.data[REACH:], texts.anchors()[1])
                leads = leads[::len(leads) // 64 + 1]
                yield pa.RecordBatch.from_arrays([pa.array([x.ljust(GRAM, b"\0") for x in leads.tolist()], pa.binary())], ["lead"])

    part = F.pmod(F.xxhash64(F.lit("splitters"), text), F.lit(1 << 30)) < F.lit(int(min(1, SAMPLE_DOCUMENTS / max(1, count)) * (1 << 30)))
    sample = docs.select(key, text).where(part & (F.octet_length(text) >= LENGTH))
    leads = np.sort(np.array(sample.mapInArrow(some, "lead binary").toArrow().column(0).to_pylist(), f"S{GRAM}"))
    return np.unique(leads[np.linspace(0, len(leads) - 1, most + 1).astype(int)[1:-1]]) if len(leads) else leads


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with ``kept`` (the bytes of ``text`` that stay), ``n_removed`` and
    ``n_spans`` (runs of removed bytes).  Columns of these names are replaced."""
    df = df.drop("kept", "n_removed", "n_spans")
    total, count = df.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0)), F.count(text)).first()
    groups, ranges, buckets = (max(1, math.ceil(total / size)) for size in (_GROUP, _RANGE, 5 * _GROUP))
    own = unused(df, "_group")
    docs = df.withColumn(own, F.pmod(F.xxhash64(key, text), F.lit(groups)).cast("int"))
    splitters = _splitters(df, key, text, count, min(ranges, SPLITTERS))
    parts = max(1, ranges // SPLITTERS)  # of a range between two splitters
    common, side = COMMON, np.uint64(ranges)

    def hashes(table: pa.Table) -> pa.Table:
        texts = Texts(table, key, text)
        hashed, _, _, _, row = texts.anchors()
        short, key_of = _short(hashed), texts.keys[row]
        order = np.lexsort((key_of, short))
        short, key_of = short[order], key_of[order]
        first = np.flatnonzero(np.diff(short, prepend=np.uint64(1)))
        end = np.append(first[1:], len(short))[:len(first)] - 1
        short = short[first] | (key_of[first] != key_of[end]).astype(np.uint64)
        group = table.column(own)[0].as_py()
        return _table([(bucket, group, _six(part)) for bucket, part in
                       _split((short >> np.uint64(1)).astype(np.int64) % buckets, short)], seen_schema)

    def shared(table: pa.Table) -> pa.Table:
        parts = [_from_six(x) for x in table.column("hashes").to_pylist()]
        short = np.concatenate(parts)
        bare = short >> np.uint64(1)
        order = np.argsort(bare)
        first = np.flatnonzero(np.diff(bare[order], prepend=~bare[order[:1]]))
        held = np.diff(first, append=len(bare))  # groups of documents that hold the anchor
        several = (held > 1) | (np.bitwise_or.reduceat(short[order], first) & np.uint64(1) > 0)
        keep, often = np.zeros(len(bare), bool), np.zeros(len(bare), np.uint64)
        keep[order], often[order] = np.repeat(several, held), np.repeat(held > common, held)
        short, rows, at = bare << np.uint64(1) | often, [], 0
        for group, part in zip(table.column("_group").to_pylist(), parts):
            chosen = short[at:at + len(part)][keep[at:at + len(part)]]
            at += len(part)
            if len(chosen):
                rows.append((group, _six(chosen)))
        return _table(rows, shared_schema)

    def beside(records: np.ndarray, hashed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ranges of the strings around common anchors: those that reach at least
        ``_SIDE`` bytes before the anchor, then the others, which reach as far behind it."""
        for begin, chosen in ((REACH - _SIDE, records["first"] <= REACH - _SIDE), (REACH + GRAM, records["last"] > REACH - _SIDE)):
            part, mark = records[chosen], hashed[chosen] + np.uint64(begin)
            if begin < REACH:
                part["last"] = np.minimum(part["last"], REACH - _SIDE)
            else:
                part["first"] = np.maximum(part["first"], REACH - _SIDE + 1)
            flat = np.concatenate([part["text"].ravel(), np.zeros(8, np.uint8)])
            for step in (0, 8, _SIDE - 8):
                mark = _mixed(mark, _words(flat, 0, len(flat) - 7)[np.arange(len(part)) * (REACH + LENGTH) + begin + step])
            yield (mark % side).astype(np.int64), part

    def suffixes(table: pa.Table, wanted: pa.Table) -> pa.Table:
        if not table.num_rows or not wanted.num_rows:
            return _table([], suffix_schema)
        texts = Texts(table, key, text)
        hashed, at, first, last, row = texts.anchors()
        asked = np.sort(np.concatenate([_from_six(x) for x in wanted.column("hashes").to_pylist()]))
        short = _short(hashed)
        held = np.isin(short, asked & ~np.uint64(1))
        hashed, at, first, last, row = hashed[held], at[held], first[held], last[held], row[held]
        often = np.isin(short[held] | np.uint64(1), asked)
        records = np.zeros(len(at), _RECORD)
        records["key"], records["at"] = texts.keys[row], at
        records["first"], records["last"] = first - at + REACH, last - at + REACH
        column = np.arange(REACH + LENGTH)
        records["text"] = np.lib.stride_tricks.sliding_window_view(texts.data, REACH + LENGTH)[at]
        records["text"][(column < records["first"][:, None]) | (column >= records["last"][:, None] + LENGTH)] = 0
        # Of equal surroundings within the group, those of the smallest key speak for all.
        mark = records["first"].astype(np.uint64) << np.uint64(8) | records["last"]
        flat = np.concatenate([records["text"].ravel(), np.zeros(8, np.uint8)])
        words = _words(flat, 0, len(flat) - 7)
        for step in range(0, REACH + LENGTH, 8):
            mark = _mixed(mark, words[np.arange(len(at)) * (REACH + LENGTH) + min(step, REACH + LENGTH - 8)])
        order = np.lexsort((records["key"], mark))
        new = np.diff(mark[order], prepend=~mark[order[:1]]) != 0
        lead_key = records["key"][order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else records["key"]
        later = np.zeros(len(at), bool)
        later[order] = records["key"][order] > lead_key
        group = table.column(own)[0].as_py()
        sure = records[later]
        count = sure["last"].astype(np.int64) - sure["first"] + 1
        rows = [(group, group, b"", _runs(sure, np.ones(count.sum(), bool)).tobytes())]
        records, at, hashed, often = records[~later], at[~later], hashed[~later], often[~later]
        bucket = np.searchsorted(splitters, _leads(texts.data[REACH:], at)) * parts + (hashed % np.uint64(parts)).astype(np.int64)
        for of, part in (((bucket, records),) if not often.any() else
                         ((bucket[~often], records[~often]), *beside(records[often], hashed[often]))):
            rows += [(b, group, chosen.tobytes(), b"") for b, chosen in _split(of, part)]
        return _table(rows, suffix_schema)

    def compare(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, _RECORD) for x in table.column("suffixes").to_pylist()]
        groups_of = table.column("_group").to_pylist()
        rows = [(group, known) for group, known in zip(groups_of, table.column("removed").to_pylist()) if known]
        found, at = repeated(np.concatenate(parts)), 0
        for group, part in zip(groups_of, parts):
            size = int((part["last"].astype(np.int64) - part["first"] + 1).sum())
            if size and found[at:at + size].any():
                rows.append((group, _runs(part, found[at:at + size]).tobytes()))
            at += size
        return _table(rows, removed_schema)

    schema = widened(df, "kept binary, n_removed long, n_spans long")
    names = df.columns

    def cut(table: pa.Table, removed: pa.Table) -> pa.Table:
        texts = Texts(table, key, text)
        change = np.zeros(int(texts.bounds[-1]) + 1, np.int32)
        for runs in removed.column("removed").to_pylist():
            runs = np.frombuffer(runs, np.int32).reshape(-1, 2)
            np.add.at(change, runs[:, 0], 1)
            np.add.at(change, runs[:, 1], -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        kept, n_removed, n_spans = [], [], []
        for data, a, b in zip(texts.texts, texts.bounds, texts.bounds[1:]):
            part = gone[a:b]
            n_removed.append(int(part.sum()))
            n_spans.append(int(part[:1].sum()) + int((part[1:] & ~part[:-1]).sum()))
            kept.append(np.frombuffer(data, np.uint8)[~part].tobytes() if n_removed[-1] else data)
        table = table.select(names).take(pa.array(texts.order, pa.int64()))
        for name, values, kind in (("kept", kept, pa.binary()), ("n_removed", n_removed, pa.int64()), ("n_spans", n_spans, pa.int64())):
            table = table.append_column(name, pa.array(values, kind))
        return table

    seen_schema = "bucket int, _group int, hashes binary"
    shared_schema = "_group int, hashes binary"
    suffix_schema = "bucket int, _group int, suffixes binary, removed binary"
    removed_schema = "_group int, removed binary"
    by_group = docs.groupBy(own)
    wanted = by_group.applyInArrow(hashes, seen_schema).groupBy("bucket").applyInArrow(shared, shared_schema)
    found = by_group.cogroup(wanted.groupBy("_group")).applyInArrow(suffixes, suffix_schema)
    removed = found.groupBy("bucket").applyInArrow(compare, removed_schema)
    return by_group.cogroup(removed.groupBy("_group")).applyInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of smaller documents."""
    docs = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
