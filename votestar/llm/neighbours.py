"""Nearest vectors by inner product.

Every query is held against all vectors, part by part.  A sample of the vectors
gives each query a bar first: as many products as a result needs reach it, so
whatever lies below can't be among the nearest.  Vectors are rotated at random
and scanned in blocks of dimensions.  After each block a test asks whether the
inner product can still reach the bar.  Of a product that does, the blocks so far
hold the same share as of the query's squared length, give or take what the part
of the candidate across the query adds: close to normal, and the smaller the more
alike the two are.  Candidates that lag further behind are abandoned.  Those that
remain are scored on the original vectors, in double precision.

Vectors aren't kept in lists of which a query sees only the nearest: where they
form no clusters, true neighbours lie in all lists.  The work grows with the
number of queries times that of vectors.

Equal vectors are searched once: a candidate carries its smallest numbers, and
equal queries share one search.  A task holds one part of the vectors and one of
the queries, neither of which grows with the table.

Vectors that are null or all zero, or have another length than most of the
sample, or hold a null or non-finite component take no part.  Rows equal in
number and vector count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votestar.llm.common import read_table

SAMPLE = 20_000  # vectors that the bars are taken from, at most
PART_ROWS = 20_000  # vectors, or queries, in a part
LEAST_ROWS = 1000  # smaller parts aren't worth a task
SPREADS = 4.5  # standard deviations by which a candidate may lag and stay
FEW = 0.05  # share of candidates that is scored without a look at further blocks
_COLUMNS = 16  # dimensions in a block
_QUERIES = 128  # queries that are multiplied at once


def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(1).standard_normal((width, width)))[0]


class Part:
    """Vectors rotated and kept by blocks of columns, with their lengths."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.turn = vectors, rotation(vectors.shape[1])
        turned = vectors @ self.turn
        self.cuts = range(0, vectors.shape[1], _COLUMNS)
        self.blocks = [np.ascontiguousarray(turned[:, at:at + _COLUMNS].T) for at in self.cuts]
        self.lengths = np.linalg.norm(vectors, axis=1)

    def reaching(self, queries: np.ndarray, bars: np.ndarray) -> np.ndarray:
        """For each query, which vectors can have an inner product of its bar or more."""
        width, turned = queries.shape[1], queries @ self.turn
        lengths = np.linalg.norm(queries, axis=1)
        bars = (bars - 1e-12 * self.lengths.max() * lengths)[:, None]  # products are rounded
        tested = np.where(bars < 0, -np.inf, bars)  # below 0 a greater product may begin with less
        across = np.sqrt(np.maximum(np.outer(lengths, self.lengths) ** 2 - tested ** 2, 0))
        part = np.zeros((len(queries), len(self.vectors)))
        for at, block in zip(self.cuts, self.blocks):
            part += turned[:, at:at + _COLUMNS] @ block
            if at + _COLUMNS >= width:
                return part >= bars
            share = (np.linalg.norm(turned[:, :at + _COLUMNS], axis=1) / lengths)[:, None] ** 2
            lag = SPREADS * np.sqrt(np.maximum(share * (1 - share), 0) / (width - 1))
            stay = part >= share * tested - lag * across
            part[~stay] = -np.inf
            if stay.mean() < FEW:
                break
        return stay


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_vectors(df: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", count: int = 20) -> DataFrame:
    """For each row that ``queries`` marks, its ``count`` nearest other rows:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller number."""
    spark = df.sparkSession
    sound = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                       & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = df.where(sound & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: x + F.lit(0).cast("float")).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.withColumn("mark", F.xxhash64("vector")).distinct()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("id", "mark")).limit(SAMPLE).select("vector").toArrow().column(0)
    if not len(sample):
        return empty
    widths = np.array([len(v) for v in sample])
    width = int(np.bincount(widths).argmax())
    rows = rows.where(F.size("vector") == width)
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    some = _matrix(sample.filter(pa.array(widths == width))).astype(np.float32)
    spread = min(spark.sparkContext.defaultParallelism, total // LEAST_ROWS)
    parts, shares = max(1, spread, -(-total // PART_ROWS)), max(1, -(-asking // PART_ROWS))

    # Equal vectors: the smallest numbers of each, as many as a result can need.
    same = Window.partitionBy("mark", "vector").orderBy("id")
    ranked = rows.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= count + 1)
    groups = ranked.groupBy("mark", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    asked = rows.where("asks").groupBy("mark", "vector").agg(F.min("id").alias("query"))

    def with_bars(batches):
        for batch in batches:
            bars = np.full(batch.num_rows, -np.inf)
            if len(some) > count:
                vectors, known = _matrix(pa.chunked_array([batch.column(0)])), some.T.astype(np.float64)
                for at in range(0, len(vectors), _QUERIES):
                    bars[at:at + _QUERIES] = np.partition(vectors[at:at + _QUERIES] @ known, -count - 1, axis=1)[:, -count - 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bars)], names=[*batch.schema.names, "bar"])

    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    held = (groups.select("vector", "ids", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias("part"))
            .withColumn("share", every(shares)))
    probes = (asked.select("vector", "query").mapInArrow(with_bars, "vector array<float>, query long, bar double")
              .withColumn("share", F.pmod(F.xxhash64("query"), F.lit(shares)).cast("int")).withColumn("part", every(parts)))

    def search(vectors: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if vectors.num_rows and asking.num_rows:
            part, ids = Part(_matrix(vectors.column("vector"))), vectors.column("ids").to_pylist()
            numbers, queries = asking.column("query").to_pylist(), _matrix(asking.column("vector"))
            bars = asking.column("bar").to_numpy()
            for begin in range(0, len(queries), _QUERIES):
                some_queries = slice(begin, begin + _QUERIES)
                reaching = part.reaching(queries[some_queries], bars[some_queries])
                for query, values, stay in zip(numbers[some_queries], queries[some_queries], reaching):
                    at = np.flatnonzero(stay)
                    score = np.einsum("ij,j->i", part.vectors[at], values)
                    bar = np.partition(score, -count - 1)[-count - 1] if len(score) > count else -np.inf
                    hits = sorted((-s, i) for r, s in zip(at[score >= bar], score[score >= bar]) for i in ids[r])
                    found += [(query, i, -s) for s, i in hits[:count + 1]]
        return pa.table({name: pa.array([f[n] for f in found], kind) for n, (name, kind) in enumerate(
            (("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})

    hits = held.groupBy("part", "share").cogroup(probes.groupBy("part", "share")).applyInArrow(
        search, "query long, vec_id long, score double")
    order = (F.col("score").desc(), F.col("vec_id"))
    best = (hits.withColumn("_n", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .where(F.col("_n") <= count + 1).drop("_n"))
    members = (rows.where("asks").select(F.col("id").alias("query_id"), "mark", "vector")
               .join(asked, ["mark", "vector"]).select("query_id", "query"))
    ranks = Window.partitionBy("query_id").orderBy(*order)
    return (members.join(best, "query").where("vec_id <> query_id").withColumn("rank", F.row_number().over(ranks))
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
