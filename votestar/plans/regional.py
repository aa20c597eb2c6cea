"""Regional vote totals and slice scans.

Each job reads the section-level vote extract with an all-text schema, keeps
the rows it needs with predicates that reach the Parquet scan, and rolls the
parsed counts up to the requested regional level.  Slice scans read the landed
copy of an extract, where there is a current one, and only the slice's folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar import calendar
from votestar.calendar import calendar_predicate
from votestar.columns import MACRO, MICRO, MESO, MUNICIPIO, MUNZONA, SECAO, UF, ZONA, BRASIL
from votestar.operators.rollups import deal_for_levels, equals_all, votes_all_levels, votes_by_level
from votestar.columns import LEVEL_COLUMNS, ALL_LEVEL_COLUMNS
from votestar.plans.loading import extract_rows
from votestar.sources import read_votes
from votestar.sqltext import VOTE_SUM, cols


def _level_sql(level: int, where: str = "") -> str:
    keys = cols(LEVEL_COLUMNS[level])
    return f"SELECT {keys}, {VOTE_SUM} AS QTDE_VOTOS FROM votacao_secao {where} GROUP BY {keys}"


# Expected results of the regional roll-ups in SQL, one statement per level.
VOTES_BY_LEVEL_SQL = {lvl: _level_sql(lvl) for lvl in LEVEL_COLUMNS}

# All levels: the union of the per-level statements, with outside columns null.
VOTES_ALL_LEVELS_SQL = " UNION ALL ".join(
    "SELECT CAST({lvl} AS INTEGER) AS NIVEL, ".format(lvl=lvl)
    + ", ".join(c if c in LEVEL_COLUMNS[lvl] else f"CAST(NULL AS VARCHAR) AS {c}" for c in ALL_LEVEL_COLUMNS)
    + f", QTDE_VOTOS FROM ({VOTES_BY_LEVEL_SQL[lvl]})"
    for lvl in LEVEL_COLUMNS)

# Macro-region totals of the state with the most vote rows (ties: smallest code).
SINGLE_STATE_VOTES_SQL = _level_sql(1, "WHERE UF = (SELECT UF FROM votacao_secao WHERE UF IS NOT NULL "
                                       "GROUP BY UF ORDER BY count(*) DESC, UF LIMIT 1)")

# Federal deputies of 2010 by municipality, first round.
SLICE_VOTES_SCAN_SQL = _level_sql(6, "WHERE ANO_ELEICAO = '2010' AND CODIGO_CARGO = '6' AND NUM_TURNO = '1'")

SLICE_CANDIDATES_SCAN_SQL = ("SELECT * FROM candidatos WHERE ANO_ELEICAO = '2014' AND CODIGO_CARGO = '6' "
                             "AND DES_SITUACAO_CANDIDATURA = 'DEFERIDO'")

SLICE_COALITIONS_SCAN_SQL = ("SELECT * FROM legendas WHERE ANO_ELEICAO = '2012' AND CODIGO_CARGO = '13' "
                             "AND TIPO_LEGENDA = 'COLIGACAO'")

MULTI_OFFICE_VOTES_SCAN_SQL = ("SELECT * FROM votacao_secao WHERE CODIGO_CARGO IN ('1','3','5','6','7','8') "
                               "AND ANO_ELEICAO IN ('1998','2002','2006','2010','2014')")

CALENDAR_VALID_SLICES_SQL = (
    "SELECT ANO_ELEICAO, CODIGO_CARGO, count(*) AS VOTE_ROWS FROM votacao_secao "
    "WHERE (CODIGO_CARGO IN ('1','3','5','6','7','8') AND ANO_ELEICAO IN ('1998','2002','2006','2010','2014')) "
    "OR (CODIGO_CARGO IN ('11','13') AND ANO_ELEICAO IN ('2000','2004','2008','2012','2016')) "
    "GROUP BY ANO_ELEICAO, CODIGO_CARGO")


def _level(spark: SparkSession, tables_dir: str, level: int) -> DataFrame:
    return votes_by_level(read_votes(spark, tables_dir), level)


def votes_by_ue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per contest, round and ballot number over the electoral unit (level 0)."""
    return _level(spark, tables_dir, BRASIL)


def votes_by_macro_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per contest, round, ballot number and macro-region (level 1)."""
    return _level(spark, tables_dir, MACRO)


def votes_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per contest, round, ballot number and state (level 2)."""
    return _level(spark, tables_dir, UF)


def votes_by_meso_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per contest, round, ballot number and meso-region (level 4)."""
    return _level(spark, tables_dir, MESO)


def votes_by_micro_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per contest, round, ballot number and micro-region (level 5)."""
    return _level(spark, tables_dir, MICRO)


def votes_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per contest, round, ballot number and municipality (level 6)."""
    return _level(spark, tables_dir, MUNICIPIO)


def votes_by_municipality_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per contest, round, ballot number, municipality and zone (level 7)."""
    return _level(spark, tables_dir, MUNZONA)


def votes_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per contest, round, ballot number and zone within its
    micro-region, across municipalities (level 8)."""
    return _level(spark, tables_dir, ZONA)


def votes_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per contest, round, ballot number and polling section (level 9);
    repeated and re-issued rows are summed."""
    return _level(spark, tables_dir, SECAO)


def all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine regional roll-ups in one result, tagged with ``NIVEL``."""
    return votes_all_levels(deal_for_levels(read_votes(spark, tables_dir)))


def busiest_state(votes: DataFrame) -> str | None:
    """The ``UF`` with the most vote rows (ties: smallest code): one scalar."""
    row = (votes.where(F.col("UF").isNotNull()).groupBy("UF").count()
           .orderBy(F.col("count").desc(), F.col("UF").asc()).limit(1).collect())
    return row[0]["UF"] if row else None


def single_state_votes(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Macro-region totals of one state, the state filter applied to sections
    before rolling up (so presidential totals are that state's share only).
    Without ``state`` the state with the most vote rows is used."""
    votes = read_votes(spark, tables_dir)
    if state is None:
        state = busiest_state(votes)
    return votes_by_level(votes, MACRO, state=state)


def slice_votes(votes: DataFrame, year, office, level: int, state: str | None = None,
                filters: dict | None = None, columns: list[str] | None = None) -> DataFrame:
    """Votes of one (year, office) slice at ``level``, restricted by a state and
    by exact-text column filters combined with AND, projected to ``columns``."""
    flt = {"ANO_ELEICAO": str(year), "CODIGO_CARGO": str(office), **(filters or {})}
    return votes_by_level(votes, level, state=state, filters=flt, columns=columns)


def slice_votes_scan(spark: SparkSession, tables_dir: str, year="2010", office="6",
                     level: int = MUNICIPIO, state: str | None = None,
                     filters: dict | None = None, columns: list[str] | None = None) -> DataFrame:
    """Votes of one slice at a regional level (by default: federal deputies of
    2010 by municipality, first round)."""
    if filters is None:
        filters = {"NUM_TURNO": "1"}
    return slice_votes(extract_rows(spark, tables_dir), year, office, level, state, filters, columns)


def slice_rows(df: DataFrame, year, office, filters: dict | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Rows of one slice equal to every filter (exact text, AND), unchanged."""
    cond = equals_all({"ANO_ELEICAO": str(year), "CODIGO_CARGO": str(office), **(filters or {})})
    out = df.where(cond)
    return out.select(*columns) if columns is not None else out


def slice_candidates_scan(spark: SparkSession, tables_dir: str, year="2014", office="6",
                          filters: dict | None = None, columns: list[str] | None = None) -> DataFrame:
    """Candidacies of one slice (by default: accepted federal deputies of 2014)."""
    if filters is None:
        filters = {"DES_SITUACAO_CANDIDATURA": "DEFERIDO"}
    return slice_rows(extract_rows(spark, tables_dir, "candidatos"), year, office, filters, columns)


def slice_coalitions_scan(spark: SparkSession, tables_dir: str, year="2012", office="13",
                          filters: dict | None = None, columns: list[str] | None = None) -> DataFrame:
    """Party and coalition rows of one slice, both rounds (by default:
    coalitions for councillor in 2012)."""
    if filters is None:
        filters = {"TIPO_LEGENDA": "COLIGACAO"}
    return slice_rows(extract_rows(spark, tables_dir, "legendas"), year, office, filters, columns)


def multi_office_votes_scan(spark: SparkSession, tables_dir: str,
                            offices=calendar.MART_OFFICES) -> DataFrame:
    """Every vote row of ``offices`` over all their calendar years, in one scan."""
    return extract_rows(spark, tables_dir).where(calendar_predicate(offices))


def calendar_valid_slices(spark: SparkSession, tables_dir: str,
                          offices=calendar.GENERAL_OFFICES + calendar.MUNICIPAL_OFFICES) -> DataFrame:
    """Slices the calendar allows that hold vote rows, with their row counts."""
    votes = read_votes(spark, tables_dir).where(calendar_predicate(offices))
    return votes.groupBy("ANO_ELEICAO", "CODIGO_CARGO").agg(F.count(F.lit(1)).alias("VOTE_ROWS"))
