"""Candidates as people and parties as groups: careers, switches, vote
swings, profiles, elected counts, identity resolution and coalition blocs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votestar.functions import cpf_normalize, voter_number
from votestar.operators.attribution import (
    NUM,
    elected_flag,
    number_totals,
    numeric_min,
    with_person,
    with_valid_totals,
)
from votestar.operators.dedup import latest_versions
from votestar.operators.graph import connected_components
from votestar.session import checkpoint_dir
from votestar.sources import read_candidates, read_coalitions, read_votes

TITULO = "NUM_TITULO_ELEITORAL_CANDIDATO"
CANDIDACY = ["ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE", NUM]


def candidate_career_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: candidacies, first and last year, offices sought, times elected."""
    rows = with_person(read_candidates(spark, tables_dir))
    cand = (rows.groupBy("_person", "ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE")
            .agg(F.max(elected_flag().cast("int")).alias("_elected")))
    year = F.col("ANO_ELEICAO").try_cast("int")
    return cand.groupBy("_person").agg(
        F.count(F.lit(1)).alias("CANDIDATURAS"), F.min(year).alias("PRIMEIRO_ANO"),
        F.max(year).alias("ULTIMO_ANO"), F.countDistinct("CODIGO_CARGO").alias("CARGOS"),
        F.sum("_elected").alias("ELEITO_VEZES"),
    ).select(F.col("_person").alias(TITULO), F.col("CANDIDATURAS").cast("bigint"), "PRIMEIRO_ANO",
             "ULTIMO_ANO", F.col("CARGOS").cast("bigint"), F.col("ELEITO_VEZES").cast("bigint"))


def party_switchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose party differs from the one of their previous candidacy year."""
    rows = with_person(read_candidates(spark, tables_dir))
    per_year = rows.groupBy("_person", "ANO_ELEICAO").agg(numeric_min("NUMERO_PARTIDO").alias("PARTIDO"))
    w = Window.partitionBy("_person").orderBy(F.col("ANO_ELEICAO").try_cast("int"), F.col("ANO_ELEICAO"))
    seq = (per_year.withColumn("ANO_ANTERIOR", F.lag("ANO_ELEICAO").over(w))
           .withColumn("PARTIDO_ANTERIOR", F.lag("PARTIDO").over(w)))
    return seq.where(F.col("ANO_ANTERIOR").isNotNull() & ~F.col("PARTIDO").eqNullSafe(F.col("PARTIDO_ANTERIOR"))
                     ).select(F.col("_person").alias(TITULO), "ANO_ANTERIOR", "PARTIDO_ANTERIOR",
                              F.col("ANO_ELEICAO").alias("ANO"), "PARTIDO")


def candidate_vote_swing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of a person's first-round vote share between consecutive
    elections (four years apart) for the same office."""
    checkpoint_dir(spark)
    first = F.col("NUM_TURNO") == "1"
    votes = latest_versions(read_votes(spark, tables_dir).where(first), keep=[])
    key = ["ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE", NUM]
    contest = ["ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE"]
    # One pass over the votes: per-number totals carry their contest's valid
    # votes; the contest list is derived from those small totals.
    totals = with_valid_totals(number_totals(votes)).drop("NUM_TURNO").checkpoint(eager=True)
    valid = totals.select(*contest, "VOTOS_VALIDOS").distinct().where(F.col("VOTOS_VALIDOS") > 0)
    cands = (with_person(read_candidates(spark, tables_dir)).select("_person", *key).distinct())
    shares = (cands.join(valid, contest, "inner")
              .join(totals.drop("VOTOS_VALIDOS"), key, "left")
              .select("_person", "CODIGO_CARGO", "ANO_ELEICAO",
                      (F.coalesce(F.col("QTDE_VOTOS"), F.lit(0)) / F.col("VOTOS_VALIDOS")).alias("SHARE"))
              .groupBy("_person", "CODIGO_CARGO", "ANO_ELEICAO").agg(F.max("SHARE").alias("SHARE")))
    prev = shares.select("_person", "CODIGO_CARGO",
                         (F.col("ANO_ELEICAO").try_cast("int") + 4).cast("string").alias("ANO_ELEICAO"),
                         F.col("SHARE").alias("SHARE_ANTERIOR"))
    return (shares.join(prev, ["_person", "CODIGO_CARGO", "ANO_ELEICAO"], "inner")
            .select(F.col("_person").alias(TITULO), "CODIGO_CARGO", "ANO_ELEICAO", "SHARE", "SHARE_ANTERIOR",
                    (F.col("SHARE") - F.col("SHARE_ANTERIOR")).alias("SWING")))


def candidate_profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidacies by election, office, sex and education level."""
    cands = read_candidates(spark, tables_dir)
    groups = ["ANO_ELEICAO", "CODIGO_CARGO", "DESCRICAO_SEXO", "DESCRICAO_GRAU_INSTRUCAO"]
    return (cands.select(*groups, "SIGLA_UE", NUM).distinct()
            .groupBy(*groups).agg(F.count(F.lit(1)).cast("bigint").alias("CANDIDATURAS")))


def elected_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elected candidacies per election, office, state and party."""
    cands = read_candidates(spark, tables_dir)
    elected = cands.where(elected_flag()).select(*CANDIDACY).distinct()
    groups = ["ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UF", "SIGLA_PARTIDO"]
    return (cands.join(elected, CANDIDACY, "left_semi").select(*groups, "SIGLA_UE", NUM).distinct()
            .groupBy(*groups).agg(F.count(F.lit(1)).cast("bigint").alias("ELEITOS")))


def coalition_members_expanded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per coalition code and member party acronym of its composition."""
    leg = read_coalitions(spark, tables_dir).where(
        F.col("COMPOSICAO_COLIGACAO").isNotNull() & F.col("SEQUENCIAL_COLIGACAO").isNotNull())
    member = F.regexp_replace(F.col("_piece"), r"^\s+|\s+$", "")
    return (leg.select("SEQUENCIAL_COLIGACAO", F.explode(F.split("COMPOSICAO_COLIGACAO", "/")).alias("_piece"))
            .select("SEQUENCIAL_COLIGACAO", member.alias("SIGLA_MEMBRO"))
            .where(F.col("SIGLA_MEMBRO") != "").distinct())


def candidate_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons as connected components of taxpayer and voter numbers linked
    by candidacy rows; a person is named by its smallest ``TIPO:VALOR``."""
    cands = read_candidates(spark, tables_dir)
    cpf = cpf_normalize("CPF_CANDIDATO")
    cpf_node = F.when(cpf.rlike(r"^[0-9]{11}\z"), F.concat(F.lit("CPF:"), cpf))
    tit_node = F.concat(F.lit("TITULO:"), voter_number())
    ends = cands.select(cpf_node.alias("src"), tit_node.alias("dst")).distinct()
    nodes = (ends.select(F.col("src").alias("node")).unionByName(ends.select(F.col("dst").alias("node")))
             .where(F.col("node").isNotNull()).distinct().withColumn("label", F.col("node")))
    comp = connected_components(nodes, ends.where(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    tipo_valor = F.split(F.col("node"), ":", 2)
    return comp.select(tipo_valor[0].alias("TIPO"), tipo_valor[1].alias("VALOR"), F.col("label").alias("PESSOA"))


def coalition_party_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, blocs of parties connected through shared coalitions; each
    bloc is named by its numerically smallest party number."""
    leg = read_coalitions(spark, tables_dir).where(F.col("ANO_ELEICAO").isNotNull() &
                                                   F.col("NUMERO_PARTIDO").isNotNull())
    party_node = F.concat_ws("|", F.col("ANO_ELEICAO"), F.lit("P"), F.col("NUMERO_PARTIDO"))
    coal_node = F.concat_ws("|", F.col("ANO_ELEICAO"), F.lit("C"), F.col("SEQUENCIAL_COLIGACAO"))
    parties = leg.select(F.col("ANO_ELEICAO"), F.col("NUMERO_PARTIDO"), party_node.alias("node")).distinct()
    label = F.struct(F.col("NUMERO_PARTIDO").try_cast("bigint").alias("n"), F.col("NUMERO_PARTIDO").alias("t"))
    nodes = parties.select("node", label.alias("label"))
    edges = (leg.where(F.col("SEQUENCIAL_COLIGACAO").isNotNull())
             .select(party_node.alias("src"), coal_node.alias("dst")).distinct())
    comp = connected_components(nodes, edges)
    return (parties.join(comp, "node")
            .select("ANO_ELEICAO", "NUMERO_PARTIDO", F.col("label")["t"].alias("COMPONENTE")))


# --------------------------------------------------------------------------
# Expected results in SQL
# --------------------------------------------------------------------------

_PERSON = (f"CASE WHEN regexp_full_match({TITULO}, '[0-9]+') THEN "
           f"CASE WHEN length({TITULO}) >= 12 THEN {TITULO} ELSE lpad({TITULO}, 12, '0') END END")
_ELECTED = "coalesce(COD_SIT_TOT_TURNO IN ('1','3','5'), false)"

CANDIDATE_CAREER_HISTORY_SQL = (
    f"SELECT p AS {TITULO}, count(*) AS CANDIDATURAS, min(TRY_CAST(ANO_ELEICAO AS INTEGER)) AS PRIMEIRO_ANO, "
    f"max(TRY_CAST(ANO_ELEICAO AS INTEGER)) AS ULTIMO_ANO, count(DISTINCT CODIGO_CARGO) AS CARGOS, "
    f"CAST(sum(e) AS BIGINT) AS ELEITO_VEZES FROM (SELECT {_PERSON} AS p, ANO_ELEICAO, CODIGO_CARGO, SIGLA_UE, "
    f"max(CASE WHEN {_ELECTED} THEN 1 ELSE 0 END) AS e FROM candidatos WHERE {_PERSON} IS NOT NULL "
    f"GROUP BY ALL) GROUP BY p")
PARTY_SWITCHERS_SQL = (
    f"SELECT p AS {TITULO}, prev_ano AS ANO_ANTERIOR, prev_p AS PARTIDO_ANTERIOR, ANO_ELEICAO AS ANO, PARTIDO "
    f"FROM (SELECT *, lag(ANO_ELEICAO) OVER w AS prev_ano, lag(PARTIDO) OVER w AS prev_p FROM "
    f"(SELECT {_PERSON} AS p, ANO_ELEICAO, first(NUMERO_PARTIDO ORDER BY TRY_CAST(NUMERO_PARTIDO AS BIGINT) "
    f"NULLS LAST, NUMERO_PARTIDO) AS PARTIDO FROM candidatos WHERE {_PERSON} IS NOT NULL GROUP BY ALL) "
    f"WINDOW w AS (PARTITION BY p ORDER BY TRY_CAST(ANO_ELEICAO AS INTEGER), ANO_ELEICAO)) "
    f"WHERE prev_ano IS NOT NULL AND PARTIDO IS DISTINCT FROM prev_p")
CANDIDATE_PROFILE_SUMMARY_SQL = (
    "SELECT ANO_ELEICAO, CODIGO_CARGO, DESCRICAO_SEXO, DESCRICAO_GRAU_INSTRUCAO, count(*) AS CANDIDATURAS FROM "
    "(SELECT DISTINCT ANO_ELEICAO, CODIGO_CARGO, DESCRICAO_SEXO, DESCRICAO_GRAU_INSTRUCAO, SIGLA_UE, "
    "NUMERO_CANDIDATO FROM candidatos) GROUP BY ALL")
ELECTED_BY_PARTY_SQL = (
    "SELECT ANO_ELEICAO, CODIGO_CARGO, SIGLA_UF, SIGLA_PARTIDO, count(*) AS ELEITOS FROM (SELECT DISTINCT "
    "c.ANO_ELEICAO, c.CODIGO_CARGO, c.SIGLA_UF, c.SIGLA_PARTIDO, c.SIGLA_UE, c.NUMERO_CANDIDATO FROM candidatos c "
    "WHERE EXISTS (SELECT 1 FROM candidatos e WHERE e.ANO_ELEICAO = c.ANO_ELEICAO AND e.CODIGO_CARGO = "
    "c.CODIGO_CARGO AND e.SIGLA_UE = c.SIGLA_UE AND e.NUMERO_CANDIDATO = c.NUMERO_CANDIDATO AND "
    f"{_ELECTED.replace('COD_SIT', 'e.COD_SIT')})) GROUP BY ALL")
COALITION_MEMBERS_EXPANDED_SQL = (
    "SELECT DISTINCT SEQUENCIAL_COLIGACAO, m AS SIGLA_MEMBRO FROM (SELECT SEQUENCIAL_COLIGACAO, "
    "regexp_replace(unnest(string_split(COMPOSICAO_COLIGACAO, '/')), '^\\s+|\\s+$', '', 'g') AS m FROM legendas "
    "WHERE COMPOSICAO_COLIGACAO IS NOT NULL AND SEQUENCIAL_COLIGACAO IS NOT NULL) WHERE m <> ''")


def _swing_sql() -> str:
    from votestar.plans.quality import LATEST_EXTRACT_VERSIONS_SQL
    from votestar.sqltext import COUNT
    lv = f"(SELECT *, {COUNT} AS v FROM ({LATEST_EXTRACT_VERSIONS_SQL}) WHERE NUM_TURNO = '1')"
    tot = (f"(SELECT ANO_ELEICAO, CODIGO_CARGO, SIGLA_UE, {NUM}, COALESCE(SUM(v), 0) AS q FROM {lv} "
           f"GROUP BY ALL)")
    valid = (f"(SELECT ANO_ELEICAO, CODIGO_CARGO, SIGLA_UE, COALESCE(SUM(CASE WHEN {NUM} NOT IN ('95','96') "
             f"THEN v END), 0) AS vv FROM {lv} GROUP BY ALL HAVING vv > 0)")
    shares = (f"(SELECT c.p, c.CODIGO_CARGO, c.ANO_ELEICAO, max(COALESCE(t.q, 0) / vv.vv) AS s FROM "
              f"(SELECT DISTINCT {_PERSON} AS p, ANO_ELEICAO, CODIGO_CARGO, SIGLA_UE, {NUM} FROM candidatos "
              f"WHERE {_PERSON} IS NOT NULL) c JOIN {valid} vv ON c.ANO_ELEICAO = vv.ANO_ELEICAO AND "
              f"c.CODIGO_CARGO = vv.CODIGO_CARGO AND c.SIGLA_UE = vv.SIGLA_UE LEFT JOIN {tot} t ON "
              f"c.ANO_ELEICAO = t.ANO_ELEICAO AND c.CODIGO_CARGO = t.CODIGO_CARGO AND c.SIGLA_UE = t.SIGLA_UE AND "
              f"c.{NUM} = t.{NUM} GROUP BY ALL)")
    return (f"SELECT a.p AS {TITULO}, a.CODIGO_CARGO, a.ANO_ELEICAO, a.s AS SHARE, b.s AS SHARE_ANTERIOR, "
            f"a.s - b.s AS SWING FROM {shares} a JOIN {shares} b ON a.p = b.p AND a.CODIGO_CARGO = b.CODIGO_CARGO "
            f"AND CAST(TRY_CAST(a.ANO_ELEICAO AS INTEGER) - 4 AS VARCHAR) = b.ANO_ELEICAO")


CANDIDATE_VOTE_SWING_SQL = _swing_sql()
