"""Vote totals by contest and ballot number, and their political attribution.

Totals are computed once per (contest, ballot number) -- or per place when a
report needs it -- with partial aggregation before the shuffle; only these
small totals meet the candidacy and coalition extracts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votestar.columns import BLANK_VOTE, CONTEST, ELECTED_CODES, NULL_VOTE
from votestar.functions import voter_number
from votestar.operators.rollups import vote_sum

NUM = "NUMERO_CANDIDATO"


def number_totals(votes: DataFrame, extra=()) -> DataFrame:
    """Vote sum per contest, ballot number (and ``extra`` columns)."""
    return votes.groupBy(*CONTEST, NUM, *extra).agg(vote_sum())


def is_valid_number(c="NUMERO_CANDIDATO") -> Column:
    """Votes that count as valid: every number except blank and null votes."""
    col = F.col(c)
    return ~col.isin(BLANK_VOTE, NULL_VOTE)


def valid_totals(totals: DataFrame, keys=CONTEST, name: str = "VOTOS_VALIDOS") -> DataFrame:
    """Sum of valid votes per ``keys`` from per-number totals."""
    return totals.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(is_valid_number(), F.col("QTDE_VOTOS"))), F.lit(0)).cast("bigint").alias(name))


def with_valid_totals(totals: DataFrame, keys=CONTEST, name: str = "VOTOS_VALIDOS") -> DataFrame:
    """Per-number totals with their group's valid-vote sum alongside.

    A window over the (small) per-number totals instead of a second
    aggregation, so the vote rows behind ``totals`` are read and deduplicated
    once even when both figures are needed.
    """
    w = Window.partitionBy(*keys)
    valid = F.coalesce(F.sum(F.when(is_valid_number(), F.col("QTDE_VOTOS"))).over(w), F.lit(0))
    return totals.withColumn(name, valid.cast("bigint"))


def registered_numbers(candidates: DataFrame) -> DataFrame:
    """Distinct (contest, ballot number) pairs with a candidacy row."""
    return candidates.select(*CONTEST, NUM).dropna().distinct()


def numeric_min(c: str) -> Column:
    """Smallest value of a numeric-text column by number, text breaking ties."""
    n = F.col(c).try_cast("bigint")
    return F.min(F.struct(n.isNull().alias("z"), n.alias("n"), F.col(c).alias("t")))["t"]


def candidate_parties(candidates: DataFrame) -> DataFrame:
    """Party of each registered (contest, ballot number): the numerically
    smallest ``NUMERO_PARTIDO`` if its rows disagree."""
    return (candidates.dropna(subset=[*CONTEST, NUM])
            .groupBy(*CONTEST, NUM).agg(numeric_min("NUMERO_PARTIDO").alias("_party")))


def attribute_to_parties(totals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per-number totals with ``NUMERO_PARTIDO``: a registered number counts
    for its candidacy's party; otherwise a bare two-digit number other than
    blank and null counts for that party; other numbers are left out."""
    parties = candidate_parties(candidates)
    party_list = F.when(F.col(NUM).rlike(r"^[0-9]{2}\z") & is_valid_number(), F.col(NUM))
    return (totals.join(parties, [*CONTEST, NUM], "left")
            .withColumn("NUMERO_PARTIDO", F.coalesce(F.col("_party"), party_list))
            .where(F.col("NUMERO_PARTIDO").isNotNull()).drop("_party"))


def party_totals(totals: DataFrame, candidates: DataFrame, keys=CONTEST) -> DataFrame:
    """Vote sum per ``keys`` and party."""
    return (attribute_to_parties(totals, candidates)
            .groupBy(*keys, "NUMERO_PARTIDO").agg(F.sum("QTDE_VOTOS").cast("bigint").alias("QTDE_VOTOS")))


def elected_flag() -> Column:
    """True for a candidacy row whose official outcome is an election."""
    return F.coalesce(F.col("COD_SIT_TOT_TURNO").isin(*ELECTED_CODES), F.lit(False))


def with_person(candidates: DataFrame) -> DataFrame:
    """Candidacy rows of identifiable persons, keyed by padded voter number."""
    return (candidates.withColumn("_person", voter_number())
            .where(F.col("_person").isNotNull()))

