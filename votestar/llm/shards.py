"""Shards of nearly equal size that never split a group of equal texts.

Groups are packed by best fit decreasing: from the largest down, each enters
the shard with the least room that still holds it.  The capacity, the same for
every shard, is the smallest found at which the wanted number of shards
suffices.

Groups of one size fill the same shard until it has no room for another, so the
driver packs runs of equal sizes.  It gets one row for each distinct size, of
which there are few: d different sizes need at least d * d / 2 bytes of text.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.llm.common import read_table, stored
from votestar.operators.dimensions import lookup_keys
from votestar.operators.keys import assign_dense_ids
from votestar.spec import Dimension

LARGE = 1000  # a group with more than one in so many rows is joined on its own


class RoomTree:
    """The room left in each bin, in a balanced search tree (a treap whose
    priorities come from a fixed sequence, so that results repeat)."""

    def __init__(self):
        self.root = None
        self.seed = 1

    def add(self, room: int, number: int) -> None:
        self.seed = self.seed * 6364136223846793005 + 1442695040888963407 & (1 << 64) - 1
        low, high = self._split(self.root, (room, number))
        self.root = self._merge(self._merge(low, [(room, number), self.seed, None, None]), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        if high[2] is None:
            best, high = high[0], high[3]
        else:
            above = high
            while above[2][2] is not None:
                above = above[2]
            best, above[2] = above[2][0], above[2][3]
        self.root = self._merge(low, high)
        return best

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def pack_runs(runs: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Best fit decreasing of ``runs`` (size and count, sizes falling, none above
    ``capacity``): size, count and bin of each part of a run."""
    tree, bins, found = RoomTree(), 0, []
    for size, count in runs:
        while count:
            place = tree.take(size)
            if place is None:
                place, bins = (capacity, bins), bins + 1
            some = min(count, place[0] // size) if size else count
            tree.add(place[0] - some * size, place[1])
            found.append((size, some, place[1]))
            count -= some
    return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size; ``sizes`` must fall and none exceed ``capacity``."""
    runs = [(size, len(list(equal))) for size, equal in groupby(sizes)]
    return [number for _, count, number in pack_runs(runs, capacity) for _ in range(count)]


def fewest_bins(runs: list[tuple[int, int]], bins: int) -> list[tuple[int, int, int]]:
    """``pack_runs`` at the smallest capacity found for which ``bins`` do.  What is
    larger than an equal part of the rest has a bin alone."""
    total, alone = sum(size * count for size, count in runs), []
    while runs and len(alone) < bins - 1 and runs[0][0] * (bins - len(alone)) > total:
        (size, count), *rest = runs
        alone.append((size, 1, len(alone)))
        total, runs = total - size, [(size, count - 1), *rest] if count > 1 else rest
    if not runs:
        return alone
    bins -= len(alone)
    used = lambda packed: max(number for *_, number in packed) + 1
    low = max(runs[0][0], -(-total // bins))
    slack = 0
    while used(packed := pack_runs(runs, low + slack)) > bins:
        slack = max(1, low // 65536, slack * 2)
    least = slack // 2
    for _ in range(6):
        middle = (least + slack) // 2
        if middle in (least, slack):
            break
        tried = pack_runs(runs, low + middle)
        if used(tried) <= bins:
            packed, slack = tried, middle
        else:
            least = middle
    return alone + [(size, count, number + len(alone)) for size, count, number in packed]


def assign_shards(df: DataFrame, group: str, size: str, shards: int = 16) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place
    there, gapless from 0).  Rows with equal ``group`` share a shard; a group
    larger than an equal part has a shard alone.  Rows without a group
    (null) form one; a row without a size counts nothing.  Columns ``shard`` and
    ``slot`` are replaced."""
    df = df.drop("shard", "slot")
    spark = df.sparkSession
    rows = df.select(F.struct(*(F.col(c) for c in df.columns)).alias("row"), F.col(group).alias("key"),
                     F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")), "groups")
    runs = sorted(map(tuple, groups.groupBy("size").count().collect()), reverse=True)
    parts, at = [], 0
    for length, count, shard in fewest_bins(runs, shards):
        parts.append((length, at, at := at + count, shard))
    # Groups stand as they were packed, so each part of a run takes the next ones.
    ordered = assign_dense_ids(groups, [F.col("size").desc(), "key"])
    dealt = (ordered.join(spark.createDataFrame(parts, "size long, begin long, end long, shard int"), "size")
             .where("ID > begin AND ID <= end").select("key", "rows", "shard"))
    total, first, before = groups.agg(F.sum("rows")).first()[0] or 0, [], 0
    for shard, count in sorted(map(tuple, dealt.groupBy("shard").agg(F.sum("rows")).collect())):
        first.append((shard, before))
        before += count
    # Large groups, of which there are few, meet their rows by broadcast, and so does that of nulls.
    large = F.col("key").isNull() | (F.col("rows") > total // LARGE)
    few = F.broadcast(dealt.where(large).select(F.col("key").alias("large"), F.col("shard").alias("theirs")))
    rows = (rows.join(few, F.col("key").eqNullSafe(F.col("large")), "left")
            .select("row", "theirs", F.when(F.col("theirs").isNull(), F.col("key")).alias("key")))
    others = dealt.where(~large).select("key", F.col("shard").alias("ID"))
    rows = lookup_keys(rows, others, Dimension("groups", ("key",), "own", key=("key",)))
    placed = assign_dense_ids(rows.select(F.coalesce("theirs", "own").alias("shard"), "row"), ["shard", "row"])
    return (placed.join(F.broadcast(spark.createDataFrame(first, "shard int, before long")), "shard")
            .select("row.*", "shard", (F.col("ID") - 1 - F.col("before")).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards whose bytes are nearly equal; a document
    counts its text's UTF-8 bytes and one more.  A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("text_md5")), "sizes")
    return assign_shards(docs, "text_md5", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
