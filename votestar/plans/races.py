"""Studies of single races: turnout, corrected counts, close mayoral elections
and how first-round voters split in a runoff.

All of them count the latest version of each vote row once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votestar.calendar import RUNOFF_OFFICES
from votestar.columns import BLANK_VOTE, CONTEST, NULL_VOTE, SECTION, VOTE_KEY
from votestar.functions import parse_vote_count, stamp
from votestar.operators.attribution import NUM, registered_numbers, with_valid_totals
from votestar.operators.dealing import deal
from votestar.operators.dedup import latest_versions
from votestar.operators.rollups import vote_sum
from votestar.plans.quality import LATEST_EXTRACT_VERSIONS_SQL
from votestar.session import checkpoint_dir
from votestar.sources import read_candidates, read_electorate, read_votes
from votestar.sqltext import COUNT, stamp_sql

RACE = ["ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE"]
MAYOR, GOVERNOR = "11", "3"


# --------------------------------------------------------------------------
# Turnout
# --------------------------------------------------------------------------

def turnout(votes: DataFrame, electorate: DataFrame) -> DataFrame:
    """Turnout per election, office, round and municipality.

    Votes are summed per section first, so each section meets its electorate
    once.  Sections without a known electorate are only counted."""
    place = ["ANO_ELEICAO", "UF", "COD_MUN_TSE", "NUM_ZONA", "NUM_SECAO"]
    sections = (latest_versions(votes, keep=["COD_MUN_TSE"])
                .groupBy("CODIGO_CARGO", "NUM_TURNO", *place).agg(vote_sum(name="_votes")))
    voters = electorate.groupBy(*place).agg(F.max(parse_vote_count("QTDE_ELEITORES")).alias("_voters"))
    known = F.col("_voters").isNotNull()
    totals = (sections.join(voters, place, "left")
              .groupBy("ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO", "COD_MUN_TSE").agg(
                  F.coalesce(F.sum("_voters"), F.lit(0)).cast("bigint").alias("ELEITORES"),
                  F.coalesce(F.sum(F.when(known, F.col("_votes"))), F.lit(0)).cast("bigint").alias("COMPARECIMENTO"),
                  F.count(F.when(~known, 1)).alias("SECOES_SEM_ELEITORADO")))
    return totals.select(
        "ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO", "COD_MUN_TSE", "ELEITORES", "COMPARECIMENTO",
        (F.col("ELEITORES") - F.col("COMPARECIMENTO")).alias("ABSTENCOES"),
        F.when(F.col("ELEITORES") != 0, F.col("COMPARECIMENTO") / F.col("ELEITORES")).alias("TAXA_COMPARECIMENTO"),
        "SECOES_SEM_ELEITORADO")


def turnout_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnout and abstention per municipality, election, office and round."""
    return turnout(read_votes(spark, tables_dir), read_electorate(spark, tables_dir))


# --------------------------------------------------------------------------
# Corrected counts
# --------------------------------------------------------------------------

def correction_impact(votes: DataFrame) -> DataFrame:
    """Votes and position of every ballot number with a corrected section,
    by the first and by the latest version of each vote row.

    Both versions come from one aggregation per vote key: the earliest and the
    latest stamp (a missing one is the earliest), and of several rows with that
    stamp the greatest count."""
    never = -(1 << 62)
    at = F.coalesce(stamp(), F.lit(never))
    count = F.coalesce(parse_vote_count(), F.lit(-1))
    versions = (deal(votes.select(*VOTE_KEY, at.alias("_at"), count.alias("_count")), VOTE_KEY)
                .groupBy(*VOTE_KEY).agg(
                    F.max(F.struct((-F.col("_at")).alias("at"), "_count"))["_count"].alias("_first"),
                    F.max(F.struct("_at", "_count"))["_count"].alias("_last")))
    first, last = (F.greatest(F.col(c), F.lit(0)) for c in ("_first", "_last"))
    totals = versions.groupBy(*CONTEST, NUM).agg(
        F.count(F.when(first != last, 1)).alias("SECOES_CORRIGIDAS"),
        F.sum(first).cast("bigint").alias("VOTOS_ANTES"), F.sum(last).cast("bigint").alias("VOTOS_DEPOIS"))
    counted = ~F.col(NUM).isin(BLANK_VOTE, NULL_VOTE)

    def position(total: str) -> Column:
        ranks = Window.partitionBy(*CONTEST, "_counted").orderBy(F.col(total).desc())
        return F.when(F.col("_counted"), F.rank().over(ranks)).cast("bigint")

    return (totals.withColumn("_counted", counted)
            .withColumn("POSICAO_ANTES", position("VOTOS_ANTES"))
            .withColumn("POSICAO_DEPOIS", position("VOTOS_DEPOIS"))
            .where(F.col("SECOES_CORRIGIDAS") > 0)
            .select(*CONTEST, NUM, "SECOES_CORRIGIDAS", "VOTOS_ANTES", "VOTOS_DEPOIS", "POSICAO_ANTES",
                    "POSICAO_DEPOIS"))


def extract_correction_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What re-issued extracts changed in each ballot number's votes and position."""
    return correction_impact(read_votes(spark, tables_dir))


# --------------------------------------------------------------------------
# Mayoral races
# --------------------------------------------------------------------------

def decided_races(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row per decided race: winner, runner-up, votes, the winner's party
    and the state.  The second round decides where it has a winner."""
    totals = (latest_versions(votes, keep=[]).groupBy(*CONTEST, NUM)
              .agg(vote_sum(), F.min("UF").alias("_uf")))
    totals = with_valid_totals(totals.withColumn("UF", F.min("_uf").over(Window.partitionBy(*RACE))).drop("_uf"))
    order = Window.partitionBy(*CONTEST).orderBy(
        F.col("QTDE_VOTOS").desc(), F.col(NUM).try_cast("bigint").asc_nulls_last(), F.col(NUM).asc())
    top = (totals.join(registered_numbers(candidates), [*CONTEST, NUM], "left_semi")
           .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= 2))

    def placed(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("_rank") == rank, F.col(column)))

    rounds = top.where(F.col("NUM_TURNO").isin("1", "2")).groupBy(*CONTEST).agg(
        placed(1, NUM).alias(NUM), placed(2, NUM).alias("SEGUNDO"), F.max("UF").alias("UF"),
        placed(1, "QTDE_VOTOS").alias("_won"), placed(2, "QTDE_VOTOS").alias("_next"),
        F.max("VOTOS_VALIDOS").alias("VOTOS_VALIDOS"))
    last = Window.partitionBy(*RACE).orderBy(F.col("NUM_TURNO").desc())
    decided = rounds.withColumn("_last", F.row_number().over(last)).where(F.col("_last") == 1)
    parties = candidates.groupBy(*CONTEST, NUM).agg(F.min("NUMERO_PARTIDO").alias("PARTIDO"))
    margin = (F.col("_won") - F.coalesce("_next", F.lit(0))) / F.col("VOTOS_VALIDOS")
    return (decided.join(parties, [*CONTEST, NUM], "left")
            .select(*RACE, "UF", NUM, "PARTIDO", "SEGUNDO", F.when(F.col("VOTOS_VALIDOS") != 0, margin).alias("MARGEM")))


def mayoral_race_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mayoral races with their margin and the parties that governed the town
    four years and the state two years before."""
    office = F.col("CODIGO_CARGO").isin(MAYOR, GOVERNOR)
    checkpoint_dir(spark)  # one small row per race, read three times
    races = decided_races(read_votes(spark, tables_dir).where(office),
                          read_candidates(spark, tables_dir).where(office)).checkpoint(eager=True)

    def governed(office: str, years: int, unit: str, name: str) -> DataFrame:
        later = (F.col("ANO_ELEICAO").try_cast("int") + years).cast("string")
        return races.where(F.col("CODIGO_CARGO") == office).select(
            later.alias("ANO_ELEICAO"), F.col("SIGLA_UE").alias(unit), F.col("PARTIDO").alias(name))

    return (races.where(F.col("CODIGO_CARGO") == MAYOR)
            .join(governed(MAYOR, 4, "SIGLA_UE", "PARTIDO_ANTERIOR"), ["ANO_ELEICAO", "SIGLA_UE"], "left")
            .join(governed(GOVERNOR, 2, "UF", "PARTIDO_GOVERNADOR"), ["ANO_ELEICAO", "UF"], "left")
            .select("ANO_ELEICAO", "SIGLA_UE", "UF", NUM, "PARTIDO", "SEGUNDO", "MARGEM", "PARTIDO_ANTERIOR",
                    "PARTIDO_GOVERNADOR"))


# --------------------------------------------------------------------------
# Vote transfer in runoffs
# --------------------------------------------------------------------------

def on_simplex(rows: np.ndarray) -> np.ndarray:
    """The nearest rates to each row that are not negative and add up to 1."""
    falling = -np.sort(-rows, axis=1)
    excess = (np.cumsum(falling, axis=1) - 1) / np.arange(1, rows.shape[1] + 1)
    kept = (falling > excess).sum(axis=1)
    return np.maximum(rows - excess[np.arange(len(rows)), kept - 1][:, None], 0)


def transfer_rates(gram: np.ndarray, cross: np.ndarray, slack: float = 5e-7) -> np.ndarray:
    """Rates B, each row on the simplex, that minimise the squared error
    tr(B' gram B) - 2 tr(B' cross), by accelerated projected gradients.

    It stops once the error is provably within ``slack`` per section of the
    least possible: no point of the simplex can lie further below than the
    gradient allows.  The shares of a section add up to 1, so the entries of
    ``gram`` add up to the number of sections."""
    sections = gram.sum()
    step = 1 / max(np.linalg.eigvalsh(gram)[-1], 1e-300)
    rates = np.full(cross.shape, 1 / cross.shape[1])
    ahead, pace = rates, 1.0
    while True:
        slope = gram @ rates - cross
        if 2 * ((slope * rates).sum() - slope.min(axis=1).sum()) <= slack * sections:
            return rates
        moved = on_simplex(ahead - step * (gram @ ahead - cross))
        if ((ahead - moved) * (moved - rates)).sum() > 0:  # overshot: start to accelerate anew
            pace = 1.0
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = moved + (pace - 1) / faster * (moved - rates)
        rates, pace = moved, faster


def _race_rates(key: tuple, sums: pd.DataFrame) -> pd.DataFrame:
    """Rates of one race from its sums of products of section shares."""
    table = sums.pivot(index="DE", columns=["NUM_TURNO", "PARA"], values="_sum").fillna(0.0)
    cross, gram = table["2"], table["1"]
    rates = transfer_rates(gram[list(gram.index)].to_numpy(), cross.to_numpy())
    found = pd.DataFrame(rates, index=cross.index, columns=cross.columns).stack().rename("TAXA").reset_index()
    found.columns = ["DE", "PARA", "TAXA"]
    return found.assign(**dict(zip(RACE, key)))[[*RACE, "DE", "PARA", "TAXA"]]


def vote_transfer(votes: DataFrame) -> DataFrame:
    """How each first-round number's voters split over the numbers of the
    runoff, by constrained least squares over the sections of each race.

    Spark reduces the sections to sums of products of shares, one per pair of
    ballot numbers; what a task solves for a race depends on the length of its
    ballot, not on its number of sections."""
    count = parse_vote_count()
    shares = F.col("_votes") / F.sum("_votes").over(Window.partitionBy(*RACE, *SECTION, "NUM_TURNO"))
    ballots = (latest_versions(votes.where(F.col("NUM_TURNO").isin("1", "2")), keep=[])
               .withColumn("_votes", count).where(F.col("_votes") > 0)
               .withColumn("_share", shares)
               .groupBy(*RACE, *SECTION).agg(F.collect_list(F.struct("NUM_TURNO", NUM, "_share")).alias("_all"))
               .withColumn("_from", F.filter("_all", lambda x: x["NUM_TURNO"] == "1"))
               .where((F.size("_from") > 0) & (F.size("_from") < F.size("_all"))))
    products = (ballots.select(*RACE, "_all", F.explode("_from").alias("a"))
                .select(*RACE, "a", F.explode("_all").alias("b"))
                .groupBy(*RACE, F.col(f"a.{NUM}").alias("DE"), F.col("b.NUM_TURNO").alias("NUM_TURNO"),
                         F.col(f"b.{NUM}").alias("PARA"))
                .agg(F.sum(F.col("a._share") * F.col("b._share")).alias("_sum")))
    schema = ", ".join(f"{c} string" for c in [*RACE, "DE", "PARA"]) + ", TAXA double"
    return products.groupBy(*RACE).applyInPandas(_race_rates, schema)


def runoff_vote_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated split of each first-round candidate's voters in every runoff."""
    office = F.col("CODIGO_CARGO").isin([str(o) for o in RUNOFF_OFFICES])
    return vote_transfer(read_votes(spark, tables_dir).where(office))


# --------------------------------------------------------------------------
# Expected results in SQL
# --------------------------------------------------------------------------

_PLACE = "ANO_ELEICAO, UF, COD_MUN_TSE, NUM_ZONA, NUM_SECAO"
TURNOUT_BY_MUNICIPALITY_SQL = f"""
WITH s AS (SELECT {_PLACE}, CODIGO_CARGO, NUM_TURNO, COALESCE(SUM({COUNT}), 0) AS v
           FROM ({LATEST_EXTRACT_VERSIONS_SQL}) GROUP BY ALL),
e AS (SELECT {_PLACE}, max({COUNT.replace('QTDE_VOTOS', 'QTDE_ELEITORES')}) AS n FROM eleitorado_secao GROUP BY ALL),
t AS (SELECT ANO_ELEICAO, CODIGO_CARGO, NUM_TURNO, COD_MUN_TSE, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS ELEITORES,
             CAST(COALESCE(SUM(v) FILTER (WHERE n IS NOT NULL), 0) AS BIGINT) AS COMPARECIMENTO,
             count(*) FILTER (WHERE n IS NULL) AS SECOES_SEM_ELEITORADO
      FROM s LEFT JOIN e USING ({_PLACE}) GROUP BY ALL)
SELECT ANO_ELEICAO, CODIGO_CARGO, NUM_TURNO, COD_MUN_TSE, ELEITORES, COMPARECIMENTO,
       ELEITORES - COMPARECIMENTO AS ABSTENCOES,
       CASE WHEN ELEITORES <> 0 THEN COMPARECIMENTO / ELEITORES END AS TAXA_COMPARECIMENTO, SECOES_SEM_ELEITORADO
FROM t"""

_KEY = ", ".join(VOTE_KEY)
_NUMBER = ", ".join([*CONTEST, NUM])


def _version_sql(order: str) -> str:
    return (f"SELECT {_KEY}, COALESCE({COUNT}, 0) AS v FROM votacao_secao QUALIFY row_number() OVER (PARTITION BY "
            f"{_KEY} ORDER BY {stamp_sql()} {order}, {COUNT} DESC NULLS LAST) = 1")


EXTRACT_CORRECTION_IMPACT_SQL = f"""
WITH t AS (SELECT {_NUMBER}, count(*) FILTER (WHERE a.v <> b.v) AS SECOES_CORRIGIDAS,
                  CAST(SUM(a.v) AS BIGINT) AS VOTOS_ANTES, CAST(SUM(b.v) AS BIGINT) AS VOTOS_DEPOIS
           FROM ({_version_sql('ASC NULLS FIRST')}) a JOIN ({_version_sql('DESC NULLS LAST')}) b USING ({_KEY})
           GROUP BY ALL)
SELECT *, CASE WHEN {NUM} NOT IN ('95', '96') THEN 1 + (SELECT count(*) FROM t o WHERE
            {' AND '.join(f'o.{c} = t.{c}' for c in CONTEST)} AND o.{NUM} NOT IN ('95', '96')
            AND o.VOTOS_ANTES > t.VOTOS_ANTES) END AS POSICAO_ANTES,
       CASE WHEN {NUM} NOT IN ('95', '96') THEN 1 + (SELECT count(*) FROM t o WHERE
            {' AND '.join(f'o.{c} = t.{c}' for c in CONTEST)} AND o.{NUM} NOT IN ('95', '96')
            AND o.VOTOS_DEPOIS > t.VOTOS_DEPOIS) END AS POSICAO_DEPOIS
FROM t WHERE SECOES_CORRIGIDAS > 0"""

MAYORAL_RACE_PANEL_SQL = f"""
WITH v AS (SELECT *, {COUNT} AS v FROM ({LATEST_EXTRACT_VERSIONS_SQL}) WHERE CODIGO_CARGO IN ('3', '11')),
t AS (SELECT {_NUMBER}, COALESCE(SUM(v), 0) AS n FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(CONTEST)} ORDER BY n DESC,
             TRY_CAST({NUM} AS BIGINT) NULLS LAST, {NUM}) AS place
      FROM t SEMI JOIN candidatos USING ({_NUMBER})),
d AS (SELECT a.*, b.{NUM} AS SEGUNDO, COALESCE(b.n, 0) AS m FROM r a
      LEFT JOIN (SELECT * FROM r WHERE place = 2) b USING ({', '.join(CONTEST)})
      WHERE a.place = 1 AND NUM_TURNO IN ('1', '2')
      QUALIFY row_number() OVER (PARTITION BY {', '.join(RACE)} ORDER BY NUM_TURNO DESC) = 1),
p AS (SELECT d.*, (SELECT min(NUMERO_PARTIDO) FROM candidatos c WHERE
                   {' AND '.join(f'c.{c} = d.{c}' for c in [*CONTEST, NUM])}) AS PARTIDO,
             (SELECT min(UF) FROM v WHERE {' AND '.join(f'v.{c} = d.{c}' for c in RACE)}) AS UF,
             (SELECT SUM(n) FROM t WHERE {' AND '.join(f't.{c} = d.{c}' for c in CONTEST)}
              AND t.{NUM} NOT IN ('95', '96')) AS valid FROM d)
SELECT p.ANO_ELEICAO, p.SIGLA_UE, p.UF, p.{NUM}, p.PARTIDO, p.SEGUNDO,
       CASE WHEN p.valid <> 0 THEN CAST(p.n - p.m AS DOUBLE) / p.valid END AS MARGEM,
       b.PARTIDO AS PARTIDO_ANTERIOR, g.PARTIDO AS PARTIDO_GOVERNADOR
FROM p LEFT JOIN p b ON b.CODIGO_CARGO = '11' AND b.SIGLA_UE = p.SIGLA_UE
                     AND CAST(b.ANO_ELEICAO AS INT) = CAST(p.ANO_ELEICAO AS INT) - 4
       LEFT JOIN p g ON g.CODIGO_CARGO = '3' AND g.SIGLA_UE = p.UF
                     AND CAST(g.ANO_ELEICAO AS INT) = CAST(p.ANO_ELEICAO AS INT) - 2
WHERE p.CODIGO_CARGO = '11'"""
