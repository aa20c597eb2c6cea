"""Classes of nearly equal documents.

Documents are compared by their shingles, runs of five words in lower case.
ProbMinHash draws a signature from a document's shingles, weighted by one plus the
logarithm of their count: each shingle arrives at random times, the oftener the
greater its weight, and lands in a random register, which keeps the earliest.
A shingle stops once it can't be first anywhere.  Two signatures agree in a register
with the probability Jaccard similarity of the weighted shingles.

Documents that agree in all registers of a band are candidates; a pair counts
when the Jaccard similarity of their sets of shingles is ``SIMILARITY`` or more.
Bands are short enough to find such pairs even if one text repeats half of its
shingles fifty times, which lowers the weighted similarity to about 0.55.
A class holds all documents that such pairs connect.

A bucket of candidates never yields all its pairs.  First its members are
compared with two of them.  Only where members of different classes remain are
they compared with one another, in blocks.  Equal texts count once.  A text of less
than five words is one shingle; null texts count as empty, and empty texts
equal one another only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.llm.byte_bpe import Remembered
from votestar.llm.common import blocks, read_table, stored, unused
from votestar.operators.graph import connected_components

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 3
BLOCK_ROWS = 1000  # members of a bucket that are compared at once
_REGISTERS = BANDS * ROWS
_BLOCK = 3 << 20
_word = Remembered(lambda word: xxhash.xxh3_64_intdigest(word), 50_000)


def _mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ value >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ value >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return value ^ value >> np.uint64(31)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every text's different shingles, by row and hash."""
    words = [text.lower().split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    padded = np.maximum(sizes, WORDS * (sizes > 0))  # short texts are filled up with zeros
    ends = np.cumsum(padded)
    codes = np.zeros(int(padded.sum()) + WORDS, np.uint64)
    for begin, found in zip((ends - padded).tolist(), words):
        codes[begin:begin + len(found)] = np.fromiter(map(_word.__getitem__, found), np.uint64, len(found))
    value = np.zeros(len(codes) - WORDS, np.uint64)
    for step in range(WORDS):
        value = _mix(value + codes[step:step + len(value)] * np.uint64(2 * step + 1))
    row = np.repeat(np.arange(len(texts)), padded)
    whole = np.arange(len(value)) + WORDS <= ends[row]
    row, value = row[whole], value[whole]
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    places = np.flatnonzero(first)
    return row[places], value[places], np.diff(places, append=len(row))


def signatures(row: np.ndarray, value: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """ProbMinHash of weighted elements: for each row, the one that was first in each register."""
    first_time = np.full(rows * _REGISTERS, np.inf)
    winner = np.zeros(rows * _REGISTERS, np.uint64)
    time, arrival = np.zeros(len(row)), 0
    while len(row):
        arrival += 1
        draw = _mix(value + np.uint64(arrival * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        register = row * _REGISTERS + (_mix(draw) % np.uint64(_REGISTERS)).astype(np.int64)
        np.minimum.at(first_time, register, time)
        won = first_time[register] == time
        winner[register[won]] = value[won]
        going = time < first_time.reshape(rows, _REGISTERS).max(axis=1)[row]
        row, value, weight, time = row[going], value[going], weight[going], time[going]
    return winner.reshape(rows, _REGISTERS)


def _bands(df: DataFrame) -> DataFrame:
    """``node`` and its ``bands``: one number for each, null for a text without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", _BLOCK):
            row, value, count = shingles([x or "" for x in batch.column(2).to_pylist()])
            signed = signatures(row, value, 1 + np.log(count), batch.num_rows).reshape(-1, BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signed.shape[:2]).copy()
            for step in range(ROWS):
                band = _mix(band + signed[:, :, step] * np.uint64(2 * step + 3))
            full = np.isin(np.arange(batch.num_rows), row)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(band.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
            lists = pc.if_else(pa.array(full), lists, pa.scalar(None, lists.type))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=["id", "node", "bands"])

    return df.select("id", "node", "text").mapInArrow(sign, f"id {df.schema['id'].dataType.simpleString()}, node string, bands array<long>")


def _shingle_sets(df: DataFrame) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", _BLOCK):
            row, value, _ = shingles([x or "" for x in batch.column(1).to_pylist()])
            short = (value >> np.uint64(32)).astype("<u4")
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
            sets = [np.unique(short[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["node", "shingles"])

    return df.select("node", "text").mapInArrow(collect, "node string, shingles binary")


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (``src``, ``dst``) whose Jaccard similarity is at least ``least``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                one, other = np.frombuffer(one, "<u4"), np.frombuffer(other, "<u4")
                both = np.sort(np.concatenate([one, other]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= least * (len(both) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("one")), "src")
            .join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("other")), "dst"))
    return both.select("src", "dst", "one", "other").mapInArrow(compare, "src string, dst string")


def _links_left(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs that join classes (``label``) which still share a bucket (``band``).

    Such a bucket is cut into blocks, and each task compares the members of two
    blocks.  It returns one pair for two classes that it joins, not all of them."""
    def join(table: pa.Table) -> pa.Table:
        nodes, labels, blocks_of = (table.column(c).to_pylist() for c in ("node", "label", "block"))
        apart = table.column("low")[0].as_py() != table.column("high")[0].as_py()
        side = np.array(blocks_of)
        found = [np.frombuffer(x, "<u4") for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in found])
        owner = np.repeat(np.arange(len(found)), sizes)
        _, code = np.unique(np.concatenate(found), return_inverse=True)
        holders = owner[np.argsort(code, kind="stable")]
        starts = np.concatenate([[0], np.cumsum(np.bincount(code))])
        names = {label: n for n, label in enumerate(dict.fromkeys(labels))}
        part = np.array([names[label] for label in labels])
        pairs, at = [], 0
        for row, size in enumerate(sizes):
            own = code[at:at + size]
            at += size
            common = np.bincount(np.concatenate([holders[starts[c]:starts[c + 1]] for c in own]), minlength=len(found))
            near = (common >= least * (size + sizes - common)) & (part != part[row])
            if apart:
                near &= side != side[row]
            for other in np.flatnonzero(near):
                if part[other] != part[row]:
                    pairs.append((nodes[row], nodes[other]))
                    part[part == part[other]] = part[row]
        return pa.table({"src": pa.array([a for a, _ in pairs], pa.string()), "dst": pa.array([b for _, b in pairs], pa.string())})

    labels = members.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    open_ = (labels.groupBy("band").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
             .select("band", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    dealt = (members.join(open_, "band").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "label"))
    return dealt.join(sets, "node").groupBy("band", "low", "high").applyInArrow(join, "src string, dst string").distinct()


def duplicate_classes(df: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``df`` with ``class_id``, the least ``key`` in the document's class, and
    ``class_key``, which tells classes apart even if keys repeat.  Columns of
    these names are replaced."""
    df = df.drop("class_id", "class_key")
    words = F.coalesce(F.col(text), F.lit(""))
    docs = df.select(F.col(key).alias("id"), F.md5(words).alias("node"), words.alias("text"))
    nodes = stored(_bands(docs).groupBy("node").agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "signatures")
    members = nodes.select("node", F.explode("bands").alias("band"))
    full = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    buckets = stored(members.join(full, "band"), "buckets")
    chosen = nodes.join(buckets.select("node").distinct(), "node", "left_semi").select("id", "node")
    sets = stored(_shingle_sets(docs.join(chosen.withColumnRenamed("id", "_id"), "node")
                                .where(F.col("id").eqNullSafe(F.col("_id")))), "shingles")

    star = (buckets.select("node", F.explode(F.array("low", "high")).alias("dst")).where("node <> dst")
            .select(F.least("node", "dst").alias("src"), F.greatest("node", "dst").alias("dst")).distinct())
    links = stored(_similar(star, sets, least), "links")
    labels = connected_components(chosen.select("node", F.col("node").alias("label")), links)

    more = stored(_links_left(buckets.select("band", "node").join(labels, "node"), sets, least), "links")
    if more.limit(1).count():
        labels = connected_components(chosen.select("node", F.col("node").alias("label")), links.unionByName(more))

    node = unused(df, "_node")
    classes = nodes.select("node", "id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least_id = classes.groupBy("label").agg(F.min("id").alias("class_id"))
    class_of = classes.join(least_id, "label").select(F.col("node").alias(node), "class_id", F.col("label").alias("class_key"))
    return df.withColumn(node, F.md5(words)).join(class_of, node).drop(node)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id")
