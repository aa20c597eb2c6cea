"""Election results: totals by candidate, party and coalition, shares,
winners, runoffs, fragmentation, seat allocation and per-place reports.

Reports of *results* count each vote row once: they read the latest version
of every (section, contest, ballot number) row.  The plain totals by
candidate, party and coalition count every row of the extract, repeats
included, as the extract's own totals do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votestar import calendar
from votestar.columns import CONTEST
from votestar.operators.attribution import (
    NUM,
    attribute_to_parties,
    elected_flag,
    is_valid_number,
    number_totals,
    party_totals,
    registered_numbers,
    with_valid_totals,
)
from votestar.functions import parse_vote_count
from votestar.operators.dealing import deal
from votestar.operators.dedup import latest_versions
from votestar.session import checkpoint_dir
from votestar.sources import read_candidates, read_coalitions, read_votes
from votestar.sqltext import COUNT as _COUNT
from votestar.plans.quality import LATEST_EXTRACT_VERSIONS_SQL


def _offices(offices) -> list[str]:
    return [str(o) for o in offices]


def _inputs(spark: SparkSession, tables_dir: str, latest: bool = True, where=None, keep=()):
    """Votes (the latest version of each row, narrowed to the key, the count
    and ``keep``, unless ``latest`` is false) and candidacies.  Votes of all versions
    are dealt by ballot number, so the totals that a task holds don't grow with its
    input file."""
    votes = read_votes(spark, tables_dir)
    if where is not None:
        votes = votes.where(where)
    if latest:
        votes = latest_versions(votes, keep=list(keep))
    else:
        votes = deal(votes, [*CONTEST, NUM])
    return votes, read_candidates(spark, tables_dir)


def _by_number_desc(partition):
    return Window.partitionBy(*partition).orderBy(
        F.col("QTDE_VOTOS").desc(), F.col(NUM).try_cast("bigint").asc_nulls_last(), F.col(NUM).asc())


# --------------------------------------------------------------------------
# Totals over every vote row
# --------------------------------------------------------------------------

def candidate_level(totals: DataFrame, cands: DataFrame) -> DataFrame:
    """Per-number totals of numbers that belong to a registered candidacy."""
    return totals.join(registered_numbers(cands), [*CONTEST, NUM], "left_semi")


def coalition_level(party: DataFrame, coalitions: DataFrame) -> DataFrame:
    """Party totals summed per coalition of the contest."""
    links = coalition_of_parties(coalitions)
    return (party.join(links, [*CONTEST, "NUMERO_PARTIDO"], "inner")
            .where(F.col("SEQUENCIAL_COLIGACAO").isNotNull())
            .groupBy(*CONTEST, "SEQUENCIAL_COLIGACAO").agg(F.sum("QTDE_VOTOS").cast("bigint").alias("QTDE_VOTOS")))


def votes_by_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contest, the total of each ballot number with a candidacy row."""
    votes, cands = _inputs(spark, tables_dir, latest=False)
    return candidate_level(number_totals(votes), cands)


def votes_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contest, each party's candidates' votes plus its party-list votes."""
    votes, cands = _inputs(spark, tables_dir, latest=False)
    return party_totals(number_totals(votes), cands)


def coalition_of_parties(coalitions: DataFrame) -> DataFrame:
    """Coalition code of each party in each contest (smallest if rows disagree)."""
    return (coalitions.dropna(subset=[*CONTEST, "NUMERO_PARTIDO"])
            .groupBy(*CONTEST, "NUMERO_PARTIDO").agg(F.min("SEQUENCIAL_COLIGACAO").alias("SEQUENCIAL_COLIGACAO")))


def votes_by_coalition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contest, each coalition's votes: the sum over its member parties,
    party-list votes included; an isolated party is a coalition of one."""
    return coalition_level(votes_by_party(spark, tables_dir), read_coalitions(spark, tables_dir))


def unmatched_vote_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ballot numbers with votes that match no candidacy and no party of
    their contest (blank and null votes aside)."""
    votes, cands = _inputs(spark, tables_dir, latest=False)
    parties = (read_coalitions(spark, tables_dir).select(*CONTEST, F.col("NUMERO_PARTIDO").alias(NUM))
               .dropna().distinct())
    totals = votes.groupBy(*CONTEST, NUM).agg(F.count(F.lit(1)).alias("VOTE_ROWS"),
                                              F.coalesce(F.sum(parse_vote_count()), F.lit(0)).alias("QTDE_VOTOS"))
    return (totals.where(is_valid_number())
            .join(registered_numbers(cands), [*CONTEST, NUM], "left_anti")
            .join(parties, [*CONTEST, NUM], "left_anti")
            .select(*CONTEST, NUM, "VOTE_ROWS", F.col("QTDE_VOTOS").cast("bigint")))


def candidates_without_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidacies with no vote row at all in their contest and round."""
    votes = read_votes(spark, tables_dir).select(*CONTEST, NUM).distinct()
    cands = read_candidates(spark, tables_dir)
    return registered_numbers(cands).join(votes, [*CONTEST, NUM], "left_anti")


# --------------------------------------------------------------------------
# Results over the latest version of each vote row
# --------------------------------------------------------------------------

def candidate_shares(votes: DataFrame, cands: DataFrame) -> DataFrame:
    totals = with_valid_totals(number_totals(votes))
    return (totals.join(registered_numbers(cands), [*CONTEST, NUM], "left_semi")
            .withColumn("SHARE", F.when(F.col("VOTOS_VALIDOS") > 0,
                                        F.col("QTDE_VOTOS") / F.col("VOTOS_VALIDOS"))))


def candidate_vote_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered candidate's votes and share of the contest's valid votes."""
    votes, cands = _inputs(spark, tables_dir)
    return candidate_shares(votes, cands).select(*CONTEST, NUM, "QTDE_VOTOS", "VOTOS_VALIDOS", "SHARE")


def leaders(votes: DataFrame, cands: DataFrame, with_valid: bool = False) -> DataFrame:
    """The registered number with most votes per contest (ties: smallest
    number), optionally with the contest's valid votes alongside."""
    totals = number_totals(votes)
    if with_valid:
        totals = with_valid_totals(totals)
    reg = totals.join(registered_numbers(cands), [*CONTEST, NUM], "left_semi")
    return (reg.withColumn("_rank", F.row_number().over(_by_number_desc(CONTEST)))
            .where(F.col("_rank") == 1).drop("_rank"))


def election_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading registered candidate of every majoritarian contest and round."""
    office = F.col("CODIGO_CARGO").isin(_offices(calendar.MAJORITARIAN_OFFICES))
    votes, cands = _inputs(spark, tables_dir, where=office)
    return leaders(votes, cands.where(office)).select(*CONTEST, NUM, "QTDE_VOTOS")


def runoff_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each first-round majoritarian contest needs a second round:
    its leader has at most half of the valid votes."""
    cond = F.col("CODIGO_CARGO").isin(_offices(calendar.RUNOFF_OFFICES)) & (F.col("NUM_TURNO") == "1")
    votes, cands = _inputs(spark, tables_dir, where=cond)
    lead = leaders(votes, cands.where(cond), with_valid=True).where(F.col("VOTOS_VALIDOS") > 0)
    share = F.col("QTDE_VOTOS") / F.col("VOTOS_VALIDOS")
    return lead.select("ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE", NUM, share.alias("LEADER_SHARE"),
                       (share <= 0.5).alias("RUNOFF"))


def blank_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank and null vote rates per municipality, election, office and round."""
    votes, _ = _inputs(spark, tables_dir, keep=["COD_MUN_TSE"])
    keys = ["ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO", "COD_MUN_TSE"]
    v = parse_vote_count()
    agg = votes.groupBy(*keys).agg(
        F.coalesce(F.sum(v), F.lit(0)).alias("TOTAL"),
        F.coalesce(F.sum(F.when(F.col(NUM) == "95", v)), F.lit(0)).alias("BRANCOS"),
        F.coalesce(F.sum(F.when(F.col(NUM) == "96", v)), F.lit(0)).alias("NULOS"))
    def rate(c):
        return F.when(F.col("TOTAL") > 0, F.col(c) / F.col("TOTAL"))
    return agg.select(*keys, *[F.col(c).cast("bigint") for c in ("TOTAL", "BRANCOS", "NULOS")],
                      rate("BRANCOS").alias("TAXA_BRANCOS"), rate("NULOS").alias("TAXA_NULOS"))


def party_vote_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party's votes and share of valid votes per state (of the section),
    election, office and round."""
    votes, cands = _inputs(spark, tables_dir)
    keys = ["ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO", "UF"]
    checkpoint_dir(spark)
    totals = number_totals(votes, extra=["UF"]).checkpoint(eager=True)
    valid = totals.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(is_valid_number(), F.col("QTDE_VOTOS"))), F.lit(0)).alias("VOTOS_VALIDOS"))
    parties = (attribute_to_parties(totals, cands)
               .groupBy(*keys, "NUMERO_PARTIDO").agg(F.sum("QTDE_VOTOS").cast("bigint").alias("QTDE_VOTOS"))
               .join(valid, keys))
    return (parties
            .select(*keys, "NUMERO_PARTIDO", "QTDE_VOTOS",
                    F.when(F.col("VOTOS_VALIDOS") > 0, F.col("QTDE_VOTOS") / F.col("VOTOS_VALIDOS")).alias("SHARE")))


def effective_number_of_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective number of parties (Laakso-Taagepera) of every contest and round."""
    votes, cands = _inputs(spark, tables_dir)
    p = party_totals(number_totals(votes), cands)
    v = F.col("QTDE_VOTOS").cast("double")
    agg = p.groupBy(*CONTEST).agg(
        F.count(F.when(F.col("QTDE_VOTOS") > 0, 1)).alias("N_PARTIDOS"),
        F.sum(v).alias("_s"), F.sum(v * v).alias("_s2"))
    return agg.select(*CONTEST, F.col("N_PARTIDOS").cast("bigint"),
                      F.when(F.col("_s2") > 0, F.col("_s") * F.col("_s") / F.col("_s2")).alias("ENP"))


def top_candidates_by_state(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most voted registered candidates of each first-round state
    legislative contest (a top-k report: the limit is the feature)."""
    cond = F.col("CODIGO_CARGO").isin(_offices(calendar.STATE_LEGISLATIVE_OFFICES)) & (F.col("NUM_TURNO") == "1")
    votes, cands = _inputs(spark, tables_dir, where=cond)
    reg = number_totals(votes).join(registered_numbers(cands.where(cond)), [*CONTEST, NUM], "left_semi")
    ranked = reg.withColumn("RANK", F.row_number().over(_by_number_desc(CONTEST)))
    return ranked.where(F.col("RANK") <= k).select(
        "ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE", F.col("RANK").cast("int"), NUM, "QTDE_VOTOS")


def candidate_strongholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each first-round state legislative candidate, the municipality that
    gave the most votes (ties: smallest code) and its share of the total."""
    cond = F.col("CODIGO_CARGO").isin(_offices(calendar.STATE_LEGISLATIVE_OFFICES)) & (F.col("NUM_TURNO") == "1")
    votes, cands = _inputs(spark, tables_dir, where=cond, keep=["COD_MUN_TSE"])
    per_mun = (number_totals(votes, extra=["COD_MUN_TSE"])
               .join(registered_numbers(cands.where(cond)), [*CONTEST, NUM], "left_semi"))
    cand_key = [*CONTEST, NUM]
    w_all = Window.partitionBy(*cand_key)
    w_top = Window.partitionBy(*cand_key).orderBy(F.col("QTDE_VOTOS").desc(), F.col("COD_MUN_TSE").asc_nulls_last())
    ranked = (per_mun.withColumn("TOTAL", F.sum("QTDE_VOTOS").over(w_all))
              .withColumn("_r", F.row_number().over(w_top)))
    return ranked.where((F.col("_r") == 1) & (F.col("TOTAL") > 0)).select(
        "ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE", NUM, "COD_MUN_TSE",
        F.col("QTDE_VOTOS").alias("VOTOS_MUNICIPIO"), F.col("TOTAL").cast("bigint"),
        (F.col("QTDE_VOTOS") / F.col("TOTAL")).alias("SHARE"))


def dhondt(party_votes: DataFrame, seats: DataFrame, contest) -> DataFrame:
    """Highest-averages allocation per contest.

    Each party with v > 0 offers quotients v/1 .. v/S; the S greatest
    quotients of the contest win a seat each, ties to the greater v and then
    the numerically smaller party.  Because a party's own quotients strictly
    decrease, this equals handing out seats one at a time.  Quotients are
    exact decimals (distinct rationals with denominators up to S differ by
    far more than the decimal scale), and a contest expands to at most
    parties x seats rows.
    """
    parties = party_votes.where(F.col("QTDE_VOTOS") > 0).join(seats, contest, "left").fillna(0, ["_seats"])
    offers = parties.where(F.col("_seats") > 0).withColumn("_d", F.explode(F.sequence(F.lit(1), F.col("_seats"))))
    q = F.col("QTDE_VOTOS").cast("decimal(30,0)") / F.col("_d").cast("decimal(10,0)")
    w = Window.partitionBy(*contest).orderBy(
        q.desc(), F.col("QTDE_VOTOS").desc(), F.col("NUMERO_PARTIDO").try_cast("bigint").asc(),
        F.col("NUMERO_PARTIDO").asc())
    won = (offers.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_seats"))
           .groupBy(*contest, "NUMERO_PARTIDO").agg(F.count(F.lit(1)).alias("_won")))
    return (parties.join(won, [*contest, "NUMERO_PARTIDO"], "left")
            .select(*contest, "NUMERO_PARTIDO", F.col("QTDE_VOTOS").cast("bigint"),
                    F.coalesce(F.col("_won"), F.lit(0)).cast("int").alias("CADEIRAS")))


def first_round_proportional() -> Column:
    """Rows of the contests that share out seats among parties."""
    return F.col("CODIGO_CARGO").isin(_offices(calendar.PROPORTIONAL_OFFICES)) & (F.col("NUM_TURNO") == "1")


def allocated_seats(totals: DataFrame, cands: DataFrame) -> DataFrame:
    """D'Hondt allocation of each first-round proportional contest's seats, from
    per-number totals; as many seats as candidacies were officially elected."""
    prop = F.col("CODIGO_CARGO").isin(_offices(calendar.PROPORTIONAL_OFFICES))
    contest = ["ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE"]
    # Party totals are read twice (quotients and the final list): materialise once.
    checkpoint_dir(totals.sparkSession)
    pv = party_totals(totals.where(first_round_proportional()), cands.where(prop), contest).checkpoint(eager=True)
    seats = (cands.where(prop & elected_flag()).select(*contest, NUM).dropna().distinct()
             .groupBy(*contest).agg(F.count(F.lit(1)).alias("_seats")))
    return dhondt(pv, seats, contest)


def proportional_seat_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats of each party in every first-round proportional contest."""
    votes, cands = _inputs(spark, tables_dir, where=first_round_proportional())
    return allocated_seats(number_totals(votes), cands)


# --------------------------------------------------------------------------
# Expected results in SQL
# --------------------------------------------------------------------------

_C = "ANO_ELEICAO, CODIGO_CARGO, NUM_TURNO, SIGLA_UE"
_NN = " AND ".join(f"{x} IS NOT NULL" for x in _C.split(", ") + [NUM])


def _ON(a: str, b: str, keys: str = _C) -> str:
    return " AND ".join(f"{a}.{k} = {b}.{k}" for k in keys.split(", "))


_LV = f"(SELECT *, {_COUNT} AS v FROM ({LATEST_EXTRACT_VERSIONS_SQL}))"
_ALLV = f"(SELECT *, {_COUNT} AS v FROM votacao_secao)"
_REG = f"(SELECT DISTINCT {_C}, {NUM} FROM candidatos WHERE {_NN})"
_CPARTY = (f"(SELECT {_C}, {NUM}, first(NUMERO_PARTIDO ORDER BY TRY_CAST(NUMERO_PARTIDO AS BIGINT) NULLS LAST, "
           f"NUMERO_PARTIDO) AS P FROM candidatos WHERE {_NN} GROUP BY {_C}, {NUM})")
_KN = _C + f", {NUM}"


def _tot(src: str, extra: str = "", where: str = "") -> str:
    return (f"(SELECT {_C}, {NUM}{extra}, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS QTDE_VOTOS FROM {src} {where} "
            f"GROUP BY {_C}, {NUM}{extra})")


def _valid(tot: str, keys: str = _C) -> str:
    return (f"(SELECT {keys}, CAST(COALESCE(SUM(CASE WHEN {NUM} NOT IN ('95','96') THEN QTDE_VOTOS END), 0) "
            f"AS BIGINT) AS VOTOS_VALIDOS FROM {tot} GROUP BY {keys})")


def _reg_only(tot: str, reg: str = _REG) -> str:
    return f"(SELECT t.* FROM {tot} t WHERE EXISTS (SELECT 1 FROM {reg} r WHERE {_ON('t', 'r', _KN)}))"


def _attributed(tot: str) -> str:
    return (f"(SELECT t.*, COALESCE(cp.P, CASE WHEN regexp_full_match(t.{NUM}, '[0-9]{{2}}') AND t.{NUM} NOT IN "
            f"('95','96') THEN t.{NUM} END) AS NUMERO_PARTIDO FROM {tot} t LEFT JOIN {_CPARTY} cp ON "
            f"{_ON('t', 'cp', _KN)})")


def _party(tot: str, keys: str = _C) -> str:
    return (f"(SELECT {keys}, NUMERO_PARTIDO, CAST(SUM(QTDE_VOTOS) AS BIGINT) AS QTDE_VOTOS FROM {_attributed(tot)} "
            f"WHERE NUMERO_PARTIDO IS NOT NULL GROUP BY {keys}, NUMERO_PARTIDO)")


def _ranked(tot: str, part: str = _C) -> str:
    return (f"(SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY QTDE_VOTOS DESC, "
            f"TRY_CAST({NUM} AS BIGINT) ASC NULLS LAST, {NUM}) AS rk FROM {tot})")


VOTES_BY_CANDIDATE_SQL = f"SELECT * FROM {_reg_only(_tot(_ALLV))}"
VOTES_BY_PARTY_SQL = f"SELECT * FROM {_party(_tot(_ALLV))}"
LATEST_VOTES_BY_PARTY_SQL = f"SELECT * FROM {_party(_tot(_LV))}"
VOTES_BY_COALITION_SQL = (
    f"SELECT p.ANO_ELEICAO, p.CODIGO_CARGO, p.NUM_TURNO, p.SIGLA_UE, l.S AS SEQUENCIAL_COLIGACAO, "
    f"CAST(SUM(p.QTDE_VOTOS) AS BIGINT) AS QTDE_VOTOS FROM {_party(_tot(_ALLV))} p JOIN "
    f"(SELECT {_C}, NUMERO_PARTIDO, min(SEQUENCIAL_COLIGACAO) AS S FROM legendas GROUP BY {_C}, NUMERO_PARTIDO) l "
    f"ON {_ON('p', 'l', _C + ', NUMERO_PARTIDO')} WHERE l.S IS NOT NULL GROUP BY ALL")
UNMATCHED_VOTE_NUMBERS_SQL = (
    f"SELECT {_KN}, count(*) AS VOTE_ROWS, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS QTDE_VOTOS FROM {_ALLV} t "
    f"WHERE {NUM} NOT IN ('95','96') AND NOT EXISTS (SELECT 1 FROM {_REG} r WHERE {_ON('t', 'r', _KN)}) "
    f"AND NOT EXISTS (SELECT 1 FROM legendas l WHERE {_ON('t', 'l')} AND l.NUMERO_PARTIDO = t.{NUM}) "
    f"GROUP BY {_KN}")
CANDIDATES_WITHOUT_VOTES_SQL = (f"SELECT * FROM {_REG} r WHERE NOT EXISTS (SELECT 1 FROM votacao_secao t "
                                f"WHERE {_ON('t', 'r', _KN)})")
CANDIDATE_VOTE_SHARE_SQL = (
    f"SELECT t.*, v.VOTOS_VALIDOS, CASE WHEN v.VOTOS_VALIDOS > 0 THEN t.QTDE_VOTOS / v.VOTOS_VALIDOS END AS SHARE "
    f"FROM {_reg_only(_tot(_LV))} t LEFT JOIN {_valid(_tot(_LV))} v ON {_ON('t', 'v')}")
_MAJ = "CODIGO_CARGO IN ('1','3','5','11')"
ELECTION_WINNERS_SQL = (f"SELECT {_KN}, QTDE_VOTOS FROM {_ranked(_reg_only(_tot(_LV, where='WHERE ' + _MAJ)))} "
                        f"WHERE rk = 1")
_R1 = "WHERE CODIGO_CARGO IN ('1','3','11') AND NUM_TURNO = '1'"
RUNOFF_REQUIRED_SQL = (
    f"SELECT l.ANO_ELEICAO, l.CODIGO_CARGO, l.SIGLA_UE, l.{NUM}, l.QTDE_VOTOS / v.VOTOS_VALIDOS AS LEADER_SHARE, "
    f"l.QTDE_VOTOS / v.VOTOS_VALIDOS <= 0.5 AS RUNOFF FROM {_ranked(_reg_only(_tot(_LV, where=_R1)))} l "
    f"JOIN {_valid(_tot(_LV, where=_R1))} v ON {_ON('l', 'v')} WHERE l.rk = 1 AND v.VOTOS_VALIDOS > 0")
BLANK_NULL_RATES_SQL = (
    "SELECT *, CASE WHEN TOTAL > 0 THEN BRANCOS / TOTAL END AS TAXA_BRANCOS, "
    "CASE WHEN TOTAL > 0 THEN NULOS / TOTAL END AS TAXA_NULOS FROM (SELECT ANO_ELEICAO, CODIGO_CARGO, NUM_TURNO, "
    "COD_MUN_TSE, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS TOTAL, "
    f"CAST(COALESCE(SUM(CASE WHEN {NUM} = '95' THEN v END), 0) AS BIGINT) AS BRANCOS, "
    f"CAST(COALESCE(SUM(CASE WHEN {NUM} = '96' THEN v END), 0) AS BIGINT) AS NULOS FROM {_LV} GROUP BY ALL)")
_SK = "ANO_ELEICAO, CODIGO_CARGO, NUM_TURNO, UF"
PARTY_VOTE_SHARE_BY_STATE_SQL = (
    f"SELECT p.*, CASE WHEN v.VOTOS_VALIDOS > 0 THEN p.QTDE_VOTOS / v.VOTOS_VALIDOS END AS SHARE "
    f"FROM {_party(_tot(_LV, ', UF'), _SK)} p LEFT JOIN {_valid(_tot(_LV, ', UF'), _SK)} v ON {_ON('p', 'v', _SK)}")
EFFECTIVE_NUMBER_OF_PARTIES_SQL = (
    f"SELECT {_C}, CAST(count(*) FILTER (WHERE QTDE_VOTOS > 0) AS BIGINT) AS N_PARTIDOS, "
    f"CASE WHEN SUM(QTDE_VOTOS::DOUBLE * QTDE_VOTOS) > 0 THEN SUM(QTDE_VOTOS::DOUBLE) * SUM(QTDE_VOTOS::DOUBLE) / "
    f"SUM(QTDE_VOTOS::DOUBLE * QTDE_VOTOS) END AS ENP FROM {_party(_tot(_LV))} GROUP BY {_C}")
_SL = "WHERE CODIGO_CARGO IN ('6','7','8') AND NUM_TURNO = '1'"
TOP_CANDIDATES_BY_STATE_SQL = (
    f"SELECT ANO_ELEICAO, CODIGO_CARGO, SIGLA_UE, CAST(rk AS INTEGER) AS RANK, {NUM}, QTDE_VOTOS "
    f"FROM {_ranked(_reg_only(_tot(_LV, where=_SL)))} WHERE rk <= 10")
CANDIDATE_STRONGHOLDS_SQL = (
    f"SELECT ANO_ELEICAO, CODIGO_CARGO, SIGLA_UE, {NUM}, COD_MUN_TSE, QTDE_VOTOS AS VOTOS_MUNICIPIO, "
    f"CAST(TOTAL AS BIGINT) AS TOTAL, QTDE_VOTOS / TOTAL AS SHARE FROM (SELECT *, "
    f"sum(QTDE_VOTOS) OVER (PARTITION BY {_KN}) AS TOTAL, row_number() OVER (PARTITION BY {_KN} ORDER BY "
    f"QTDE_VOTOS DESC, COD_MUN_TSE NULLS LAST) AS r FROM {_reg_only(_tot(_LV, ', COD_MUN_TSE', _SL))}) "
    f"WHERE r = 1 AND TOTAL > 0")


# --------------------------------------------------------------------------
# Political levels and municipal leaders
# --------------------------------------------------------------------------

def votes_by_political_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals by candidate (1), party (2) and coalition (3) in one result:
    ``NIVEL_POLITICO`` tags the level and ``CHAVE`` holds the ballot number,
    party number or coalition code."""
    votes, cands = _inputs(spark, tables_dir, latest=False)
    # One scan of the votes: the small per-number totals feed all three levels.
    checkpoint_dir(spark)
    totals = number_totals(votes).checkpoint(eager=True)
    party = party_totals(totals, cands).checkpoint(eager=True)
    parts = [
        candidate_level(totals, cands).select(
            F.lit(1).alias("NIVEL_POLITICO"), *CONTEST, F.col(NUM).alias("CHAVE"), "QTDE_VOTOS"),
        party.select(
            F.lit(2).alias("NIVEL_POLITICO"), *CONTEST, F.col("NUMERO_PARTIDO").alias("CHAVE"), "QTDE_VOTOS"),
        coalition_level(party, read_coalitions(spark, tables_dir)).select(
            F.lit(3).alias("NIVEL_POLITICO"), *CONTEST, F.col("SEQUENCIAL_COLIGACAO").alias("CHAVE"), "QTDE_VOTOS"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("NIVEL_POLITICO", F.col("NIVEL_POLITICO").cast("int"))


def leaders_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contest, round and municipality, the registered ballot number with
    the most votes (ties: numerically smallest) and its share of the
    municipality's valid votes -- the map of who carried each city."""
    votes, cands = _inputs(spark, tables_dir, keep=["COD_MUN_TSE"])
    place = [*CONTEST, "COD_MUN_TSE"]
    totals = with_valid_totals(number_totals(votes, extra=["COD_MUN_TSE"]), place)
    reg = totals.join(registered_numbers(cands), [*CONTEST, NUM], "left_semi")
    top = reg.withColumn("_r", F.row_number().over(_by_number_desc(place))).where(F.col("_r") == 1)
    return top.select(*place, NUM, "QTDE_VOTOS", "VOTOS_VALIDOS",
                      F.when(F.col("VOTOS_VALIDOS") > 0, F.col("QTDE_VOTOS") / F.col("VOTOS_VALIDOS")).alias("SHARE"))


VOTES_BY_POLITICAL_LEVEL_SQL = (
    f"SELECT CAST(1 AS INTEGER) AS NIVEL_POLITICO, {_C}, {NUM} AS CHAVE, QTDE_VOTOS FROM ({VOTES_BY_CANDIDATE_SQL}) "
    f"UNION ALL SELECT CAST(2 AS INTEGER), {_C}, NUMERO_PARTIDO, QTDE_VOTOS FROM ({VOTES_BY_PARTY_SQL}) "
    f"UNION ALL SELECT CAST(3 AS INTEGER), {_C}, SEQUENCIAL_COLIGACAO, QTDE_VOTOS FROM ({VOTES_BY_COALITION_SQL})")
_MUN = _C + ", COD_MUN_TSE"
LEADERS_BY_MUNICIPALITY_SQL = (
    f"SELECT {_MUN}, {NUM}, QTDE_VOTOS, VOTOS_VALIDOS, CASE WHEN VOTOS_VALIDOS > 0 THEN QTDE_VOTOS / VOTOS_VALIDOS "
    f"END AS SHARE FROM (SELECT t.*, v.VOTOS_VALIDOS, row_number() OVER (PARTITION BY t.ANO_ELEICAO, t.CODIGO_CARGO, "
    f"t.NUM_TURNO, t.SIGLA_UE, t.COD_MUN_TSE ORDER BY t.QTDE_VOTOS DESC, TRY_CAST(t.{NUM} AS BIGINT) ASC NULLS LAST, "
    f"t.{NUM}) AS rk FROM {_reg_only(_tot(_LV, ', COD_MUN_TSE'))} t JOIN {_valid(_tot(_LV, ', COD_MUN_TSE'), _MUN)} v "
    f"ON {_ON('t', 'v', _C)} AND t.COD_MUN_TSE IS NOT DISTINCT FROM v.COD_MUN_TSE) WHERE rk = 1")
