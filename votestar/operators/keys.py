"""Dense, ordered surrogate keys at scale.

``row_number()`` over a window with no partition moves every row into a single
task.  Instead the rows are range-partitioned by the full sort order (a global
sort), each row takes its position inside its range from
``monotonically_increasing_id`` (partition index in the high bits, position in
the low 33 bits), and the result is checkpointed so the sampled range bounds
and positions are frozen.  Per-range row counts -- one small row per
partition, a bound set by the partition count and not by the data -- give each
range its offset, which is broadcast back.  IDs are exactly 1..n in the
requested order, independent of how the input was split; rows equal in
the whole order take consecutive IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votestar.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _order(c) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def assign_dense_ids(df: DataFrame, order: list, id_col: str = "ID") -> DataFrame:
    """Number the rows of ``df`` 1..n in ascending ``order`` (nulls first,
    binary text order) and put ``id_col`` first.  Any existing ``id_col`` is
    replaced.  Rows equal in the whole order take consecutive IDs."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    if id_col in df.columns:
        df = df.drop(id_col)
    cols = df.columns
    # The input position breaks ties last, so a large group of identical rows
    # can still be split across several ranges instead of one task.
    ranked = (df.withColumn("_tie", F.monotonically_increasing_id())
              .orderBy(*[_order(c) for c in order], F.col("_tie"))
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    ranked = ranked.select(
        *cols,
        F.shiftright("_mid", 33).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).alias("_pos"))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = offsets.select("_part", F.coalesce("_off", F.lit(0)).alias("_off"))
    out = ranked.join(F.broadcast(offsets), "_part")
    return out.select((F.col("_off") + F.col("_pos") + 1).cast("bigint").alias(id_col), *cols)
