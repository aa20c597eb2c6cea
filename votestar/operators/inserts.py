"""Adding a few members to a large numbered dimension without sorting it again.

A dimension's IDs follow its members' order, so a new member moves all those behind
it.  The new members are few: they are sorted, and one pass over the stored ones
counts how many stand before each.  Those counts say where IDs shift, and by how
much; the stored members are neither sorted nor shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votestar.operators.dimensions import distinct_members, merge_dimension
from votestar.spec import Dimension

MOST_NEW = 100_000  # members in a batch; more are merged by sorting all members


def order_bytes(df: DataFrame, columns) -> Column:
    """Bytes that compare as the rows of ``df`` do by ``columns`` (text or whole
    numbers), nulls first."""
    parts = []
    for name in columns:
        value = F.col(name)
        if isinstance(df.schema[name].dataType, T.StringType):
            # A zero byte ends the text; one inside it goes on with a 2, which no end does.
            value = F.concat(F.replace(value, F.lit("\0"), F.lit("\0\2")), F.lit("\0"))
        else:
            value = F.lpad((value.cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("string"), 20, "0")
        parts.append(F.coalesce(F.concat(F.lit("\1"), value), F.lit("\0")))
    return F.concat(*parts).cast("binary")


def insert_members(new_rows: DataFrame, stored: DataFrame, dim: Dimension, most: int = MOST_NEW) -> DataFrame:
    """The distinct union of the members in ``new_rows`` and ``stored``, numbered
    from 1: what ``merge_dimension`` gives.  ``stored`` must be numbered by
    ``dim.order`` without gaps.  A batch of more than ``most`` members is merged by
    sorting."""
    order = list(dict.fromkeys((*dim.order, *dim.columns)))
    new = distinct_members(new_rows, dim.columns).dropna(how="any", subset=list(dim.key))
    new = new.select(*[F.col(c).cast(stored.schema[c].dataType) for c in dim.columns])
    batch = new.withColumn("_order", order_bytes(new, order)).limit(most + 1).toArrow()
    if batch.num_rows > most:
        return merge_dimension(new_rows, stored, dim)
    batch = batch.sort_by("_order")
    keys = batch.column("_order").to_pylist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held = np.zeros(len(keys) + 1, np.int64), np.zeros(len(keys) + 1, bool)
        for rows in batches:
            for key in rows.column(0).to_pylist():
                place = bisect_left(keys, key)
                before[place] += 1
                held[place] |= place < len(keys) and keys[place] == key
        some = np.flatnonzero(before)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(before[some]), pa.array(held[some])], ["place", "n", "held"])

    counts = (stored.select(order_bytes(stored, order)).mapInArrow(count, "place long, n long, held boolean")
              .groupBy("place").agg(F.sum("n").alias("n"), F.max("held").alias("held")).collect())
    before, held = np.zeros(len(keys) + 1, np.int64), np.zeros(len(keys) + 1, bool)
    for row in counts:
        before[row.place], held[row.place] = row.n, row.held
    added = np.flatnonzero(~held[:-1])
    starts = np.cumsum(before)[added]  # stored members before each added one

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids + np.searchsorted(starts, ids)), *rows.columns[1:]], rows.schema.names)

    stored = stored.select("ID", *dim.columns)
    if not len(added):
        return stored
    columns = [batch.column(c).take(pa.array(added)) for c in dim.columns]
    ids = pa.array(starts + np.arange(1, len(added) + 1), pa.int64())
    fresh = stored.sparkSession.createDataFrame(pa.table([ids, *columns], names=stored.columns), stored.schema)
    return stored.mapInArrow(shift, stored.schema).unionByName(fresh)
