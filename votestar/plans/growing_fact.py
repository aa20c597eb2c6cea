"""A fact that grows slice by slice and outlives rebuilds of its dimensions.

Surrogate keys are positions, so they move when a dimension gains members.  The
store's commit log names the slice of every append.  A rebuild of the dimensions
goes through that log again: each appended slice's rows take their new keys, as
often as the slice was appended.  Dimensions and fact switch with one commit, so
no reader sees new keys beside old members.

One job at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.operators.dimensions import build_fact
from votestar.operators.rollups import equals_all
from votestar.plans.mart import (MART_SOURCE_SQL, SCHEMA, SLICE, SOURCE_TABLE, fact_sql, mart_source, mart_store,
                                 other_slices, write_dimensions)
from votestar.session import checkpoint_dir, input_files_mark, job_dir
from votestar.sources import read_candidates, read_votes
from votestar.sources.store import VersionedStore


def appended_slices(store: VersionedStore) -> list[tuple[str, ...]]:
    """Year and office of every append so far, in turn."""
    return [tuple(s) for commit in store.commits() if SCHEMA.fact in (commit.appended or ()) for s in commit.slices]


def rebuild_dimensions(store: VersionedStore, votes: DataFrame, candidates: DataFrame) -> None:
    """Build the dimensions from the whole input and give all appended rows their
    new keys.  An appended slice that the input lacks keeps its stored source."""
    spark = store.spark
    checkpoint_dir(spark)
    version, appended = store.new_version(), appended_slices(store)
    log = spark.createDataFrame(appended, ", ".join(f"{c} string" for c in SLICE))
    source = mart_source(votes, candidates)
    if appended:
        earlier = store.read(SOURCE_TABLE).join(log.distinct(), SLICE, "left_semi")
        source = source.unionByName(other_slices(earlier, votes))
    source = store.write(version, SOURCE_TABLE, source)
    dims = write_dimensions(store, version, source)
    store.write(version, SCHEMA.fact, build_fact(source.join(log, SLICE), dims, SCHEMA))
    store.commit(version, [SOURCE_TABLE, *dims, SCHEMA.fact], input_files_mark(votes, candidates))


def append_slice(store: VersionedStore, year: str, office: str) -> DataFrame:
    """Append the fact rows of one slice, with keys of the current dimensions; all
    earlier rows stay.  Returns the appended rows."""
    dims = {dim.name: store.read(dim.name) for dim in SCHEMA.dimensions}
    source = store.read(SOURCE_TABLE).where(equals_all(dict(zip(SLICE, (year, office)))))
    version = store.new_version()
    rows = store.write(version, SCHEMA.fact, build_fact(source, dims, SCHEMA))
    store.commit(version, [], appended=[SCHEMA.fact], slices=[(year, office)])
    return rows


def fact_append_batch(spark: SparkSession, tables_dir: str, year: str = "2010", office: str = "6") -> DataFrame:
    """Append the fact rows of one slice to the stored fact and return them.  The
    first run, and the first after a change of the input, builds the dimensions.
    Running it twice stores the slice twice."""
    store = mart_store(spark, "growing_fact", tables_dir)
    votes, candidates = read_votes(spark, tables_dir), read_candidates(spark, tables_dir)
    if not store.built_from(input_files_mark(votes, candidates), SOURCE_TABLE):
        rebuild_dimensions(store, votes, candidates)
    return append_slice(store, year, office)


def appended_fact_rekey(spark: SparkSession, tables_dir: str, first_years_upto: str = "2010",
                        before=(("2006", "1"), ("2010", "6"), ("2010", "6")), after=(("2014", "3"),)) -> DataFrame:
    """A new fact through a change of its dimensions: slices are appended while the
    input ends with ``first_years_upto``, then the other years arrive, and more
    slices are appended.  Returns the whole fact."""
    store = VersionedStore(spark, f"{job_dir(spark, 'rekeyed_fact', tables_dir)}/{uuid.uuid4().hex}")
    votes, candidates = read_votes(spark, tables_dir), read_candidates(spark, tables_dir)
    early = F.col("ANO_ELEICAO") <= first_years_upto
    for inputs, slices in (((votes.where(early), candidates.where(early)), before), ((votes, candidates), after)):
        rebuild_dimensions(store, *inputs)
        for year, office in slices:
            append_slice(store, year, office)
    return store.read(SCHEMA.fact)


FACT_APPEND_BATCH_SQL = fact_sql(MART_SOURCE_SQL, "WHERE s.ANO_ELEICAO = '2010' AND s.CODIGO_CARGO = '6'")
# One row for each append of a row's slice, all with the keys of the whole input.
APPENDED_FACT_REKEY_SQL = fact_sql(
    MART_SOURCE_SQL, "JOIN (VALUES ('2006', '1'), ('2010', '6'), ('2010', '6'), ('2014', '3')) a(y, o) "
                     "ON s.ANO_ELEICAO = a.y AND s.CODIGO_CARGO = a.o")
