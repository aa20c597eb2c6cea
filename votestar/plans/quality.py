"""Data quality of the extracts: parsing, padding, identifiers, repeats,
latest versions and quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.columns import CANDIDATE_COLUMNS, COALITION_COLUMNS, VOTE_COLUMNS, VOTE_KEY
from votestar.functions import cpf_check_ok, cpf_normalize, is_numeric_text, parse_vote_count, zero_pad
from votestar.operators.dedup import exact_repeats, latest_versions, split_quarantine
from votestar.session import job_dir
from votestar.sources import read_candidates, read_coalitions, read_votes
from votestar.sources.store import VersionedStore
from votestar.sources.tables import CANDIDATES, COALITIONS, VOTES
from votestar.sqltext import COUNT, cols, pad12, stamp_sql

TITULO = "NUM_TITULO_ELEITORAL_CANDIDATO"


def vote_count_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct vote-count text with its parsed whole number (or null)."""
    return (read_votes(spark, tables_dir).select("QTDE_VOTOS").distinct()
            .select("QTDE_VOTOS", parse_vote_count().alias("VOTOS")))


def voter_number_padding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct voter number with its 12-character zero-padded form."""
    return (read_candidates(spark, tables_dir).select(TITULO).distinct()
            .select(TITULO, zero_pad(TITULO).alias("TITULO_PADDED")))


def numeric_columns(df: DataFrame) -> DataFrame:
    """For every column, whether all its non-null values read as decimal
    numbers: one pass computing one boolean per column, then unpivoted."""
    flags = df.agg(*[F.coalesce(F.bool_and(F.col(c).isNull() | is_numeric_text(c)), F.lit(True)).alias(c)
                     for c in df.columns])
    return flags.unpivot([], df.columns, "COLUMN_NAME", "IS_NUMERIC")


def to_numbers_if_all_parse(df: DataFrame, columns=None) -> DataFrame:
    """Cast each of ``columns`` (default: all) to a number when every non-null
    value reads as one -- bigint when all are whole and fit, else double -- and leave
    the other columns as they are.  One aggregation decides for all columns
    (its result is one row of flags, bounded by the column count)."""
    columns = list(columns or df.columns)
    whole = r"^[+-]?[0-9]+\z"
    flags = df.agg(*[
        F.coalesce(F.bool_and(F.col(c).isNull() | is_numeric_text(c)), F.lit(True)).alias(f"n_{i}")
        for i, c in enumerate(columns)], *[
        F.coalesce(F.bool_and(F.col(c).isNull() | (F.trim(F.col(c)).rlike(whole) & F.trim(F.col(c)).try_cast("bigint").isNotNull())), F.lit(True)).alias(f"w_{i}")
        for i, c in enumerate(columns)]).collect()[0]
    out = []
    for c in df.columns:
        if c in columns and flags[f"n_{columns.index(c)}"]:
            kind = "bigint" if flags[f"w_{columns.index(c)}"] else "double"
            out.append(F.trim(F.col(c)).try_cast(kind).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def numeric_column_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which candidate-extract columns could be stored as numbers."""
    return numeric_columns(read_candidates(spark, tables_dir))


def stored_column_totals(df: DataFrame, table: str) -> DataFrame:
    """One row for each column of ``df``: whether it holds numbers, how many values,
    and their sum; one pass over the table."""
    numeric = {c: kind != "string" for c, kind in df.dtypes}
    exact = {c: F.col(c).cast("decimal(38,0)") if kind == "bigint" else F.col(c) for c, kind in df.dtypes}
    nothing = F.lit(None).cast("double")
    rows = [F.struct(F.lit(table).alias("TABELA"), F.lit(c).alias("COLUNA"), F.lit(numeric[c]).alias("NUMERICA"),
                     F.count(c).alias("PREENCHIDOS"),
                     (F.sum(exact[c]).cast("double") if numeric[c] else nothing).alias("SOMA")) for c in df.columns]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def numeric_columns_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the three extracts with every column that holds only numbers converted
    to numbers.  Returns one row for each stored column with its values' count and
    sum."""
    store = VersionedStore(spark, job_dir(spark, "typed_extracts", tables_dir))
    version = store.new_version()
    extracts = {VOTES: read_votes, CANDIDATES: read_candidates, COALITIONS: read_coalitions}
    stored = {name: store.write(version, name, to_numbers_if_all_parse(read(spark, tables_dir)))
              for name, read in extracts.items()}
    store.commit(version, list(stored))
    return reduce(DataFrame.unionByName, [stored_column_totals(df, name) for name, df in stored.items()])


def cpf_check_digit_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format and check-digit validation of each distinct taxpayer number."""
    cpf = read_candidates(spark, tables_dir).select("CPF_CANDIDATO").where(
        F.col("CPF_CANDIDATO").isNotNull()).distinct()
    norm = cpf_normalize("CPF_CANDIDATO")
    return cpf.select(
        "CPF_CANDIDATO",
        norm.alias("CPF_NORMALIZADO"),
        F.col("CPF_CANDIDATO").rlike(r"^[0-9]{11}\z").alias("FORMATO_OK"),
        cpf_check_ok(norm).alias("VALIDO"))


def latest_extract_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vote extract with only the latest-stamped version of each row."""
    return latest_versions(read_votes(spark, tables_dir))


def vote_extract_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete vote rows occurring more than once, with their copy count."""
    return exact_repeats(read_votes(spark, tables_dir))


def vote_extract_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the vote extract into a clean table and a quarantine with the
    reason; both are stored together, the quarantined rows are returned."""
    clean, bad = split_quarantine(read_votes(spark, tables_dir))
    store = VersionedStore(spark, job_dir(spark, "vote_quarantine", tables_dir))
    version = store.new_version()
    store.write(version, "clean", clean)
    store.write(version, "quarantine", bad)
    store.commit(version, ["clean", "quarantine"])
    return store.read("quarantine", version)


# Expected results in SQL ---------------------------------------------------

VOTE_COUNT_PARSING_SQL = f"SELECT QTDE_VOTOS, {COUNT} AS VOTOS FROM (SELECT DISTINCT QTDE_VOTOS FROM votacao_secao)"
VOTER_NUMBER_PADDING_SQL = (f"SELECT {TITULO}, {pad12(TITULO)} AS TITULO_PADDED "
                            f"FROM (SELECT DISTINCT {TITULO} FROM candidatos)")
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
NUMERIC_COLUMN_DETECTION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS COLUMN_NAME, coalesce(bool_and({c} IS NULL OR regexp_full_match(trim({c}, ' '), {_DEC})), "
    f"true) AS IS_NUMERIC FROM candidatos" for c in CANDIDATE_COLUMNS)
_D = [f"CAST(substr(n, {i}, 1) AS INTEGER)" for i in range(1, 12)]
_S1 = " + ".join(f"{_D[i]} * {10 - i}" for i in range(9))
_S2 = " + ".join(f"{_D[i]} * {11 - i}" for i in range(10))
NUMERIC_COLUMNS_CONVERSION_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS TABELA, '{c}' AS COLUNA, "
    f"coalesce(bool_and({c} IS NULL OR regexp_full_match(trim({c}, ' '), {_DEC})), true) AS NUMERICA, "
    f"count({c}) AS PREENCHIDOS, CAST(CASE WHEN bool_and({c} IS NULL OR regexp_full_match(trim({c}, ' '), {_DEC})) "
    f"THEN sum(TRY_CAST({c} AS DECIMAL(38, 4))) END AS DOUBLE) AS SOMA FROM {table}"
    for table, names in ((VOTES, VOTE_COLUMNS), (CANDIDATES, CANDIDATE_COLUMNS), (COALITIONS, COALITION_COLUMNS))
    for c in names)
CPF_CHECK_DIGIT_VALIDATION_SQL = (
    "SELECT CPF_CANDIDATO, n AS CPF_NORMALIZADO, regexp_full_match(CPF_CANDIDATO, '[0-9]{11}') AS FORMATO_OK, "
    "CASE WHEN regexp_full_match(n, '[0-9]{11}') AND NOT regexp_full_match(n, '(0{11}|1{11}|2{11}|3{11}|4{11}|"
    "5{11}|6{11}|7{11}|8{11}|9{11})') "
    f"THEN ((({_S1}) * 10) % 11) % 10 = {_D[9]} AND ((({_S2}) * 10) % 11) % 10 = {_D[10]} ELSE false END AS VALIDO "
    "FROM (SELECT DISTINCT CPF_CANDIDATO, regexp_replace(CPF_CANDIDATO, '[.\\-\\s]', '', 'g') AS n "
    "FROM candidatos WHERE CPF_CANDIDATO IS NOT NULL)")
_ORDER_ALL = ", ".join(f"{c} ASC NULLS FIRST" for c in VOTE_COLUMNS)


def _versions_sql(order: str) -> str:
    return (f"SELECT {cols(VOTE_COLUMNS)} FROM (SELECT *, row_number() OVER (PARTITION BY {cols(VOTE_KEY)} "
            f"ORDER BY {stamp_sql()} {order}, {COUNT} DESC NULLS LAST, {_ORDER_ALL}) AS rn "
            f"FROM votacao_secao) WHERE rn = 1")


LATEST_EXTRACT_VERSIONS_SQL = _versions_sql("DESC NULLS LAST")
FIRST_EXTRACT_VERSIONS_SQL = _versions_sql("ASC NULLS FIRST")
VOTE_EXTRACT_DUPLICATES_SQL = (f"SELECT {cols(VOTE_COLUMNS)}, count(*) AS N_COPIES FROM votacao_secao "
                               f"GROUP BY ALL HAVING count(*) >= 2")
_BADKEY = " OR ".join(f"{c} IS NULL OR {c} = ''" for c in
                      ["ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO", "SIGLA_UE", "UF", "NUM_ZONA", "NUM_SECAO",
                       "NUMERO_CANDIDATO"])
VOTE_EXTRACT_QUARANTINE_SQL = (
    f"SELECT * FROM (SELECT {cols(VOTE_COLUMNS)}, CASE WHEN {_BADKEY} THEN 'CHAVE' WHEN ({COUNT}) IS NULL "
    f"THEN 'CONTAGEM' WHEN ({stamp_sql()}) IS NULL THEN 'CARIMBO' END AS MOTIVO FROM votacao_secao) "
    f"WHERE MOTIVO IS NOT NULL")
