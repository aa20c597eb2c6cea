"""The candidate data mart: vote totals per candidacy as a star schema.

Source: national (level-0) vote totals per candidacy and round, joined with
the candidate's attributes.  Three dimensions are built from it -- the
candidacy (``dim_info_ano``), the person (``dim_candidato``, one member per
voter number with canonical names) and the vote total (``dim_votacao``) --
and a fact table holds one row of surrogate keys per source row.

Every slice (year, office) is read in one scan and each table is computed
and written once per run: first the source, then the dimensions, which one
reading of it gives, and last the fact, which resolves its keys against them.
The four tables become visible together through the store's commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.calendar import MART_OFFICES
from votestar.columns import BASE_VOTE_KEY, CANDIDATE_COLUMNS, VOTE_CANDIDATE_KEYS
from votestar.functions import zero_pad
from votestar.operators.dimensions import (
    build_fact,
    extract_dimension,
    extract_dimensions,
    max_per_key,
    merge_dimension,
)
from votestar.operators.inserts import insert_members
from votestar.operators.joins import left_join_prefer_left
from votestar.operators.keys import assign_dense_ids
from votestar.operators.rollups import vote_sum
from votestar.session import checkpoint_dir, input_files_mark, job_dir
from votestar.sources import read_candidates, read_stored_candidate_dim, read_votes
from votestar.sources.store import VersionedStore
from votestar.spec import Dimension, StarSchema
from votestar.sqltext import VOTE_SUM, cols, pad12

TITULO = "NUM_TITULO_ELEITORAL_CANDIDATO"

INFO_ANO = Dimension("dim_info_ano", CANDIDATE_COLUMNS, "ID_DIM_INFO_ANO",
                     key=("ANO_ELEICAO", "CPF_CANDIDATO", "NUM_TURNO", "SIGLA_UE"))
CANDIDATO = Dimension("dim_candidato", ("NOME_CANDIDATO", "NOME_URNA_CANDIDATO", TITULO),
                      "ID_DIM_CANDIDATO", key=(TITULO,), greatest=("NOME_CANDIDATO", "NOME_URNA_CANDIDATO"))
VOTACAO = Dimension("dim_votacao",
                    ("ANO_ELEICAO", "CPF_CANDIDATO", "NUM_TURNO", "TOTAL_VOTACAO", "SIGLA_UE"),
                    "ID_DIM_VOTACAO", key=("ANO_ELEICAO", "CPF_CANDIDATO", "NUM_TURNO", "SIGLA_UE"),
                    order=("ANO_ELEICAO", "CPF_CANDIDATO", "NUM_TURNO", "SIGLA_UE", "TOTAL_VOTACAO"))
SCHEMA = StarSchema("fact_candidatos", (INFO_ANO, CANDIDATO, VOTACAO))

SOURCE_TABLE = "mart_source"
SLICE = ["ANO_ELEICAO", "CODIGO_CARGO"]


# --------------------------------------------------------------------------
# Source
# --------------------------------------------------------------------------

def candidate_vote_totals_df(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """National vote totals per candidacy and round with candidate attributes.

    Votes are rolled up to level 0 *before* the join, so the join sees one row
    per contest and ballot number instead of one per section.  The vote side
    wins the shared description columns; the voter number is zero-padded; a
    final grouping over every other column sums the totals, so a candidate row
    repeated k times counts k times.
    """
    totals = votes.groupBy(*BASE_VOTE_KEY).agg(vote_sum(name="TOTAL_VOTACAO"))
    joined = left_join_prefer_left(totals, candidates.select(*CANDIDATE_COLUMNS), VOTE_CANDIDATE_KEYS)
    joined = joined.withColumn(TITULO, zero_pad(TITULO))
    keys = [c for c in joined.columns if c != "TOTAL_VOTACAO"]
    return joined.groupBy(*keys).agg(
        F.coalesce(F.sum("TOTAL_VOTACAO"), F.lit(0)).cast("bigint").alias("TOTAL_VOTACAO"))


def mart_source(votes: DataFrame, candidates: DataFrame, offices=MART_OFFICES) -> DataFrame:
    """Candidate vote totals of the mart's offices, in all years (the predicate
    is an IN list, so it reaches the Parquet scans)."""
    cond = F.col("CODIGO_CARGO").isin([str(office) for office in offices])
    return candidate_vote_totals_df(votes.where(cond), candidates.where(cond))


def candidate_vote_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National vote total per candidacy and round, joined with the candidate's
    attributes: the source of the candidate mart (all offices)."""
    return candidate_vote_totals_df(read_votes(spark, tables_dir), read_candidates(spark, tables_dir))


def candidate_vote_totals_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate vote totals without any row holding a null, as grouping with
    null-dropping keys would leave them."""
    return candidate_vote_totals(spark, tables_dir).dropna(how="any")


# --------------------------------------------------------------------------
# Dimensions and fact
# --------------------------------------------------------------------------

def canonical_candidates(members: DataFrame) -> DataFrame:
    """One member per voter number with the greatest name and greatest ballot
    name, chosen independently, numbered by voter number."""
    canon = max_per_key(members, TITULO, ["NOME_CANDIDATO", "NOME_URNA_CANDIDATO"])
    return assign_dense_ids(canon.select(*CANDIDATO.columns), [TITULO])


def build_dimensions(source: DataFrame) -> dict[str, DataFrame]:
    """The three mart dimensions of ``source`` (dim_candidato canonicalized)."""
    return extract_dimensions(source, SCHEMA.dimensions)


def write_dimensions(store: VersionedStore, version: str, source: DataFrame) -> dict[str, DataFrame]:
    """The mart dimensions of ``source``, stored in ``version``."""
    return {name: store.write(version, name, df) for name, df in build_dimensions(source).items()}


def _write_mart(store: VersionedStore, source: DataFrame, inputs: str | None = None) -> DataFrame:
    """Write source, dimensions and fact as one new version, then commit it."""
    checkpoint_dir(store.spark)
    version = store.new_version()
    source = store.write(version, SOURCE_TABLE, source)
    dims = write_dimensions(store, version, source)
    fact = store.write(version, SCHEMA.fact, build_fact(source, dims, SCHEMA))
    store.commit(version, [SOURCE_TABLE, *dims, SCHEMA.fact], inputs)
    return fact


def build_mart(store: VersionedStore, votes: DataFrame, candidates: DataFrame,
               drop_incomplete: bool = False) -> DataFrame:
    """Build the whole mart from the extracts and replace the stored one.
    ``drop_incomplete`` leaves out source rows with any null."""
    source = mart_source(votes, candidates)
    return _write_mart(store, source.dropna(how="any") if drop_incomplete else source, input_files_mark(votes, candidates))


def other_slices(rows: DataFrame, votes: DataFrame) -> DataFrame:
    """``rows`` of the slices that ``votes`` doesn't hold."""
    return rows.join(votes.select(*SLICE).distinct(), SLICE, "left_anti")


def refresh_mart(store: VersionedStore, new_votes: DataFrame, new_candidates: DataFrame) -> DataFrame:
    """Merge newly landed slices into the stored mart.

    The stored source keeps its other slices and takes the new slices' rows in
    place of any earlier copy.  Dimensions and fact are built from it for every
    slice, because IDs move.  The result equals a full rebuild, and repeating a
    refresh changes nothing.
    """
    if not store.has_current(SOURCE_TABLE):
        return build_mart(store, new_votes, new_candidates)
    kept = other_slices(store.read(SOURCE_TABLE), new_votes)
    return _write_mart(store, kept.unionByName(mart_source(new_votes, new_candidates)))


def _mart_inputs(spark: SparkSession, tables_dir: str):
    return read_votes(spark, tables_dir), read_candidates(spark, tables_dir)


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    votes, cands = _mart_inputs(spark, tables_dir)
    return mart_source(votes, cands)


def dim_info_ano_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidacy dimension: distinct candidate attribute tuples of the mart's
    offices, numbered by natural key then the other columns."""
    return extract_dimension(_source(spark, tables_dir), INFO_ANO)


def dim_candidato_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person dimension: one member per padded voter number with canonical
    name and ballot name, numbered by voter number."""
    return canonical_candidates(_source(spark, tables_dir).select(*CANDIDATO.columns))


def dim_votacao_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote-total dimension: distinct (year, CPF, round, total, unit) tuples."""
    return extract_dimension(_source(spark, tables_dir), VOTACAO)


def fact_candidatos_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows: the three surrogate keys of every source row."""
    checkpoint_dir(spark)
    source = _source(spark, tables_dir).checkpoint(eager=True)
    return build_fact(source, build_dimensions(source), SCHEMA)


def mart_store(spark: SparkSession, job: str, tables_dir: str) -> VersionedStore:
    return VersionedStore(spark, job_dir(spark, job, tables_dir))


def candidate_mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole mart job: build the three dimensions and the fact, canonicalize
    names before keys are resolved, and replace the stored mart atomically.
    Returns the stored fact."""
    votes, cands = _mart_inputs(spark, tables_dir)
    return build_mart(mart_store(spark, "candidate_mart", tables_dir), votes, cands)


def candidate_mart_complete_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart job without source rows that have a blank attribute, stored
    apart from the mart that keeps them.  Returns the stored fact."""
    votes, cands = _mart_inputs(spark, tables_dir)
    return build_mart(mart_store(spark, "candidate_mart_complete", tables_dir), votes, cands, drop_incomplete=True)


def candidate_mart_incremental_refresh(spark: SparkSession, tables_dir: str,
                                       first_years_upto: str = "2010") -> DataFrame:
    """Build the mart from the elections up to ``first_years_upto``, then
    refresh it with all later slices; returns the refreshed fact."""
    votes, cands = _mart_inputs(spark, tables_dir)
    store = mart_store(spark, "candidate_mart_refresh", tables_dir)
    build_mart(store, votes.where(F.col("ANO_ELEICAO") <= first_years_upto),
               cands.where(F.col("ANO_ELEICAO") <= first_years_upto))
    new = F.col("ANO_ELEICAO") > first_years_upto
    return refresh_mart(store, votes.where(new), cands.where(new))


# --------------------------------------------------------------------------
# The stored candidate dimension
# --------------------------------------------------------------------------

def candidate_name_canonicalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse the stored candidate dimension to one member per voter number
    (as stored) with the greatest names, renumbered; the result replaces the
    stored copy only once complete."""
    store = mart_store(spark, "candidate_dim_canonical", tables_dir)
    stored = read_stored_candidate_dim(spark, tables_dir)
    version = store.new_version()
    store.write(version, CANDIDATO.name, canonical_candidates(stored.select(*CANDIDATO.columns)))
    store.commit(version, [CANDIDATO.name])
    return store.read(CANDIDATO.name, version)


def new_candidate_members(candidates: DataFrame) -> DataFrame:
    """Candidate-dimension members of an extract, voter number zero-padded."""
    return candidates.select("NOME_CANDIDATO", "NOME_URNA_CANDIDATO",
                             zero_pad(TITULO).alias(TITULO)).distinct()


def dimension_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the extract's candidate members into the stored candidate
    dimension as a distinct union, renumbering every member by voter number,
    name and ballot name.  Merging the same extract again changes nothing."""
    store = mart_store(spark, "candidate_dim_merge", tables_dir)
    stored = (store.read(CANDIDATO.name) if store.has_current()
              else read_stored_candidate_dim(spark, tables_dir))
    dim = Dimension(CANDIDATO.name, CANDIDATO.columns, CANDIDATO.id_column, key=(TITULO,))
    # Stored by an earlier run of this job, the members are numbered without gaps.
    merge = insert_members if store.has_current() else merge_dimension
    merged = merge(new_candidate_members(read_candidates(spark, tables_dir)), stored, dim)
    version = store.new_version()
    store.write(version, CANDIDATO.name, merged)
    store.commit(version, [CANDIDATO.name])
    return store.read(CANDIDATO.name, version)


def stored_key_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key that each stored candidate member has after the next load, which
    merges the extract's members and keeps one member per voter number.  The new
    dimension and the map of keys are stored together; returns the map, with the
    number of old members that share a new key."""
    store = mart_store(spark, "candidate_dim_migration", tables_dir)
    stored = read_stored_candidate_dim(spark, tables_dir)
    members = new_candidate_members(read_candidates(spark, tables_dir)).unionByName(stored.select(*CANDIDATO.columns))
    version = store.new_version()
    merged = store.write(version, CANDIDATO.name, canonical_candidates(members))
    shared = stored.groupBy(TITULO).agg(F.count(F.lit(1)).alias("REUNIDOS"))
    keys = merged.select(TITULO, F.col("ID").alias("ID_NOVO")).join(shared, TITULO)
    moved = stored.select(F.col("ID").alias("ID_ANTIGO"), TITULO).join(keys, TITULO)
    moved = store.write(version, "key_map", moved.select("ID_ANTIGO", "ID_NOVO", "REUNIDOS"))
    store.commit(version, [CANDIDATO.name, "key_map"])
    return moved


# --------------------------------------------------------------------------
# Expected results in SQL
# --------------------------------------------------------------------------

def _totals_sql(where: str = "") -> str:
    extras = [c for c in CANDIDATE_COLUMNS if c not in BASE_VOTE_KEY]
    on = " AND ".join(f"v.{k} = c.{k}" for k in VOTE_CANDIDATE_KEYS)
    sel = cols(BASE_VOTE_KEY, "v.") + ", " + ", ".join(
        (pad12("c." + c) + f" AS {c}") if c == TITULO else f"c.{c}" for c in extras)
    allc = cols(BASE_VOTE_KEY + extras)
    return (f"WITH v AS (SELECT {cols(BASE_VOTE_KEY)}, {VOTE_SUM} AS T FROM votacao_secao {where} "
            f"GROUP BY {cols(BASE_VOTE_KEY)}), "
            f"j AS (SELECT {sel}, v.T FROM v LEFT JOIN candidatos c ON {on}) "
            f"SELECT {allc}, CAST(COALESCE(SUM(T), 0) AS BIGINT) AS TOTAL_VOTACAO FROM j GROUP BY {allc}")


def _order_sql(order) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in order)


def _dim_sql(dim: Dimension, source: str) -> str:
    notnull = " AND ".join(f"{k} IS NOT NULL" for k in dim.key)
    return (f"SELECT CAST(row_number() OVER (ORDER BY {_order_sql(dim.order)}) AS BIGINT) AS ID, "
            f"{cols(dim.columns)} FROM (SELECT DISTINCT {cols(dim.columns)} FROM ({source}) WHERE {notnull})")


def _candidato_sql(source: str) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY {TITULO} ASC NULLS FIRST) AS BIGINT) AS ID, "
            f"NOME_CANDIDATO, NOME_URNA_CANDIDATO, {TITULO} FROM (SELECT max(NOME_CANDIDATO) AS NOME_CANDIDATO, "
            f"max(NOME_URNA_CANDIDATO) AS NOME_URNA_CANDIDATO, {TITULO} FROM ({source}) "
            f"WHERE {TITULO} IS NOT NULL GROUP BY {TITULO})")


def fact_sql(source: str, where: str = "") -> str:
    def look(dim, dim_sql, alias):
        key = list(dim.key)
        on = " AND ".join(f"s.{k} = {alias}.{k}" for k in key)
        return (f"LEFT JOIN (SELECT {', '.join(key)}, max(ID) AS ID FROM ({dim_sql}) GROUP BY {', '.join(key)}) "
                f"{alias} ON {on}")
    return (f"SELECT i.ID AS ID_DIM_INFO_ANO, c.ID AS ID_DIM_CANDIDATO, v.ID AS ID_DIM_VOTACAO "
            f"FROM ({source}) s "
            + look(INFO_ANO, _dim_sql(INFO_ANO, source), "i") + " "
            + look(CANDIDATO, _candidato_sql(source), "c") + " "
            + look(VOTACAO, _dim_sql(VOTACAO, source), "v") + " " + where)


MART_SOURCE_SQL = _totals_sql("WHERE CODIGO_CARGO IN ('1','3','5','6','7','8')")

# National vote totals per candidacy and round, with candidate attributes.
CANDIDATE_VOTE_TOTALS_SQL = _totals_sql()
# The same without rows holding any null.
CANDIDATE_VOTE_TOTALS_COMPLETE_SQL = (
    f"SELECT * FROM ({CANDIDATE_VOTE_TOTALS_SQL}) t WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in BASE_VOTE_KEY
                   + [c for c in CANDIDATE_COLUMNS if c not in BASE_VOTE_KEY] + ["TOTAL_VOTACAO"]))
CANDIDATE_MART_COMPLETE_SQL = fact_sql(
    f"SELECT * FROM ({MART_SOURCE_SQL}) WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in dict.fromkeys([*BASE_VOTE_KEY, *CANDIDATE_COLUMNS])))
DIM_INFO_ANO_SQL = _dim_sql(INFO_ANO, MART_SOURCE_SQL)
DIM_CANDIDATO_SQL = _candidato_sql(MART_SOURCE_SQL)
DIM_VOTACAO_SQL = _dim_sql(VOTACAO, MART_SOURCE_SQL)
FACT_CANDIDATOS_SQL = fact_sql(MART_SOURCE_SQL)
# The stored candidate dimension collapsed per voter number, as stored.
CANDIDATE_NAME_CANONICALIZATION_SQL = _candidato_sql("SELECT * FROM dim_candidato_salva")
STORED_KEY_MIGRATION_SQL = (
    f"SELECT s.ID AS ID_ANTIGO, m.ID AS ID_NOVO, count(*) OVER (PARTITION BY s.{TITULO}) AS REUNIDOS "
    f"FROM dim_candidato_salva s JOIN (SELECT {TITULO}, row_number() OVER (ORDER BY {TITULO}) AS ID FROM "
    f"(SELECT {TITULO} FROM dim_candidato_salva UNION SELECT {pad12(TITULO)} FROM candidatos) "
    f"WHERE {TITULO} IS NOT NULL) m ON s.{TITULO} = m.{TITULO}")
# Distinct union of the extract's padded members and the stored ones.
DIMENSION_INCREMENTAL_MERGE_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY {TITULO} ASC NULLS FIRST, NOME_CANDIDATO ASC NULLS FIRST, "
    f"NOME_URNA_CANDIDATO ASC NULLS FIRST) AS BIGINT) AS ID, NOME_CANDIDATO, NOME_URNA_CANDIDATO, {TITULO} "
    f"FROM (SELECT NOME_CANDIDATO, NOME_URNA_CANDIDATO, {pad12(TITULO)} AS {TITULO} FROM candidatos "
    f"UNION SELECT NOME_CANDIDATO, NOME_URNA_CANDIDATO, {TITULO} FROM dim_candidato_salva) "
    f"WHERE {TITULO} IS NOT NULL")


# --------------------------------------------------------------------------
# Consuming the stored mart
# --------------------------------------------------------------------------

def star_view(store: VersionedStore) -> DataFrame:
    """The current fact joined back to its three dimensions: one row per
    fact row with the candidacy, person and vote-total attributes.  All four
    tables are read from one committed version."""
    v = store.current_version(SCHEMA.fact)
    fact = store.read(SCHEMA.fact, v)
    info = store.read(INFO_ANO.name, v).select(
        F.col("ID").alias(INFO_ANO.id_column), "ANO_ELEICAO", "NUM_TURNO", "SIGLA_UE", "CODIGO_CARGO",
        "NUMERO_CANDIDATO", "SIGLA_PARTIDO", "CPF_CANDIDATO")
    person = store.read(CANDIDATO.name, v).select(
        F.col("ID").alias(CANDIDATO.id_column), "NOME_CANDIDATO", "NOME_URNA_CANDIDATO", TITULO)
    total = store.read(VOTACAO.name, v).select(F.col("ID").alias(VOTACAO.id_column), "TOTAL_VOTACAO")
    return (fact.join(info, INFO_ANO.id_column, "left")
            .join(person, CANDIDATO.id_column, "left")
            .join(total, VOTACAO.id_column, "left")
            .select(*SCHEMA.fact_columns, "ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO", "SIGLA_UE",
                    "NUMERO_CANDIDATO", "SIGLA_PARTIDO", "CPF_CANDIDATO", TITULO, "NOME_CANDIDATO",
                    "NOME_URNA_CANDIDATO", "TOTAL_VOTACAO"))


def candidate_mart_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denormalized view of the candidate mart for reporting tools: the fact
    with the attributes of its dimension members (the mart is built first
    when none is stored)."""
    votes, cands = _mart_inputs(spark, tables_dir)
    store = mart_store(spark, "candidate_mart", tables_dir)
    if not store.built_from(input_files_mark(votes, cands)):
        build_mart(store, votes, cands)
    return star_view(store)


def integrity_checks(store: VersionedStore) -> DataFrame:
    """Invariants of the stored mart, one row per check with the number of
    offending rows: IDs of each dimension are exactly 1..n, every non-null
    foreign key resolves, and the fact has one row per source row."""
    spark = store.spark
    v = store.current_version(SCHEMA.fact)
    rows = []
    for dim in SCHEMA.dimensions:
        d = store.read(dim.name, v)
        stats = d.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("ID").alias("k"),
                      F.min("ID").alias("lo"), F.max("ID").alias("hi")).collect()[0]
        dense_gap = 0 if stats["n"] == 0 else (stats["n"] - stats["k"]) + abs((stats["hi"] or 0) - stats["n"]) + \
            abs((stats["lo"] or 1) - 1)
        rows.append(("dense_ids", dim.name, int(dense_gap)))
        fact = store.read(SCHEMA.fact, v).where(F.col(dim.id_column).isNotNull())
        orphans = fact.join(d.select(F.col("ID").alias(dim.id_column)), dim.id_column, "left_anti").count()
        rows.append(("foreign_keys_resolve", dim.name, int(orphans)))
    n_fact, n_source = store.read(SCHEMA.fact, v).count(), store.read(SOURCE_TABLE, v).count()
    rows.append(("fact_rows_equal_source_rows", SCHEMA.fact, abs(n_fact - n_source)))
    out = spark.createDataFrame(rows, "CHECK_NAME string, TABLE_NAME string, FAILING_ROWS bigint")
    return out.withColumn("OK", F.col("FAILING_ROWS") == 0)


def mart_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrity report of the stored candidate mart (built first when none
    is stored)."""
    votes, cands = _mart_inputs(spark, tables_dir)
    store = mart_store(spark, "candidate_mart", tables_dir)
    if not store.built_from(input_files_mark(votes, cands)):
        build_mart(store, votes, cands)
    return integrity_checks(store)
