"""Generic star-schema building blocks over any DataFrame.

* ``distinct_members``  one row per distinct attribute tuple.
* ``extract_dimension`` distinct members with a non-null natural key, sorted
  and numbered 1..n.
* ``extract_dimensions`` several dimensions from one reading of their source.
* ``max_per_key``       one row per natural key, each column's maximum taken
  independently (IDs compared as numbers).
* ``merge_dimension``   distinct union of new and stored members, renumbered.
* ``lookup_keys``       attach each fact row's surrogate key, keeping every row.
* ``project_fact``      keep only the foreign keys, in dimension order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votestar.operators.keys import assign_dense_ids
from votestar.spec import Dimension, StarSchema


def distinct_members(df: DataFrame, columns) -> DataFrame:
    """Distinct tuples of ``columns``; nulls compare equal to each other."""
    return df.select(*columns).distinct()


def extract_dimension(df: DataFrame, dim: Dimension) -> DataFrame:
    """Members of ``dim`` found in ``df``, numbered in ``dim.order``.

    Tuples with a null in the natural key never become members.
    """
    members = distinct_members(df, dim.columns).dropna(how="any", subset=list(dim.key))
    return assign_dense_ids(members, list(dim.order))


def extract_dimensions(df: DataFrame, dims: Sequence[Dimension],
                       measures: dict[str, Column] | None = None) -> dict[str, DataFrame]:
    """All ``dims`` of ``df`` by name, each as ``extract_dimension`` gives it.

    ``df`` is read once: one aggregation has a grouping set for each dimension, and
    one sort numbers all members.  ``measures`` are aggregates that every dimension
    keeps after its columns.  The dimensions may have 64 columns in all, and no two
    may have the same ones."""
    measures = measures or {}
    made_of = [[c for c in dim.columns if c not in dim.greatest] for dim in dims]
    columns = list(dict.fromkeys(c for own in made_of for c in own))
    marks = [sum(1 << i for i, c in enumerate(reversed(columns)) if c not in own) for own in made_of]
    if len(set(marks)) < len(marks):
        raise ValueError("two dimensions have the same columns")
    greatest = {c: f"_greatest_{c}" for dim in dims for c in dim.greatest}
    found = df.groupingSets([[F.col(c) for c in own] for own in made_of], *columns).agg(
        F.grouping_id(*columns).alias("_set"), *(F.max(c).alias(name) for c, name in greatest.items()),
        *(measure.alias(f"_measure_{name}") for name, measure in measures.items()))
    members = []
    for dim, mark in zip(dims, marks):
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in dim.key])
        values = [F.col(greatest[c] if c in dim.greatest else c).alias(c) for c in dict.fromkeys((*dim.order, *dim.columns))]
        members.append(F.when((F.col("_set") == mark) & complete,
                              F.struct(*values, *(F.col(f"_measure_{name}").alias(name) for name in measures))))
    names = [f"_{i}" for i in range(len(dims))]
    found = found.select(*(member.alias(name) for member, name in zip(members, names)))
    held = reduce(lambda a, b: a | b, [F.col(name).isNotNull() for name in names])
    # Nulls come first, so the members of the last dimension do, then the one before.
    numbered = assign_dense_ids(found.where(held), names)
    sizes = numbered.agg(*(F.count(name).alias(name) for name in names)).first()
    tables, before = {}, 0
    for dim, name in reversed(list(zip(dims, names))):
        fields = [F.col(name)[c].alias(c) for c in (*dim.columns, *measures)]
        tables[dim.name] = numbered.where(F.col(name).isNotNull()).select((F.col("ID") - before).alias("ID"), *fields)
        before += sizes[name]
    return {dim.name: tables[dim.name] for dim in dims}


def max_per_key(dim_df: DataFrame, key, columns=None) -> DataFrame:
    """One row per non-null natural key with each other column's maximum,
    chosen independently; a numeric ``ID`` compares as a number."""
    key = [key] if isinstance(key, str) else list(key)
    columns = [c for c in (columns or dim_df.columns) if c not in key]
    return (dim_df.dropna(how="any", subset=key)
            .groupBy(*key).agg(*[F.max(c).alias(c) for c in columns]))


def merge_dimension(new_rows: DataFrame, stored: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct union of new and stored members, renumbered from 1.

    A changed attribute adds a member; nothing is updated or deleted, so
    merging the same rows again changes nothing.
    """
    stored = stored.select(*[F.col(c).cast(new_rows.schema[c].dataType) for c in dim.columns])
    both = new_rows.select(*dim.columns).unionByName(stored)
    return extract_dimension(both, dim)


def lookup_keys(fact: DataFrame, dim_df: DataFrame, dim: Dimension) -> DataFrame:
    """Attach ``dim.id_column`` to every fact row: the greatest ``ID`` among
    members with the row's natural key; null when a key part is null or no
    member matches.  The row count is preserved (the lookup side has one row
    per key, so the left join cannot multiply rows)."""
    key = list(dim.key)
    ids = (dim_df.dropna(how="any", subset=key)
           .groupBy(*key).agg(F.max("ID").alias(dim.id_column), F.min(F.lit(0).cast("bigint")).alias("_spread")))
    if dim.id_column in fact.columns:
        fact = fact.drop(dim.id_column)
    # Rows with a null key part never match and can be a large share; a hash of
    # the row as a further join column spreads them over all partitions.
    # The other side's 0 is an aggregate, as Spark would drop a constant from the join.
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    spread = F.when(complete, F.lit(0).cast("bigint")).otherwise(F.xxhash64(*fact.columns))
    return (fact.withColumn("_spread", spread)
            .join(ids, on=[*key, "_spread"], how="left").drop("_spread"))


def project_fact(fact: DataFrame, schema: StarSchema) -> DataFrame:
    """Only the foreign keys, in dimension order."""
    return fact.select(*[F.col(c).cast("bigint").alias(c) for c in schema.fact_columns])


def build_fact(source: DataFrame, dim_tables: dict[str, DataFrame], schema: StarSchema) -> DataFrame:
    """One fact row per source row with the keys of all dimensions."""
    fact = source
    for dim in schema.dimensions:
        fact = lookup_keys(fact, dim_tables[dim.name], dim)
    return project_fact(fact, schema)
