"""Regional roll-ups of section-level votes.

Votes arrive per polling section.  Every coarser regional level is a plain
``groupBy`` over that level's columns with a null-safe sum of the parsed
counts; Spark aggregates partially before the shuffle, so a municipality that
holds a large share of all rows is combined map-side and never lands whole in
one task.  All levels at once come from rows that are dealt once, so that the
groups of nearly every level are complete in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votestar.columns import ALL_LEVEL_COLUMNS, CONTEST, LEVEL_COLUMNS, UF
from votestar.functions import parse_vote_count
from votestar.operators.dealing import deal

# What all levels from the state down, and the versions of a vote row, have in common.
STATE_NUMBER = [*CONTEST, "UF", "NUMERO_CANDIDATO"]


def vote_sum(count: Column | None = None, name: str = "QTDE_VOTOS") -> Column:
    """Sum of parsed vote counts, 0 when every count of the group is null."""
    c = parse_vote_count() if count is None else count
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(name)


def level_columns(level: int) -> list[str]:
    """Grouping columns of regional ``level`` (0, 1, 2, 4, 5, 6, 7, 8 or 9)."""
    try:
        return list(LEVEL_COLUMNS[int(level)])
    except KeyError:
        raise ValueError(f"unknown regional level {level}") from None


def equals_all(filters: dict | None) -> Column | None:
    """Conjunction of exact text equalities; null never equals."""
    if not filters:
        return None
    return reduce(lambda a, b: a & b, [F.col(k) == F.lit(str(v)) for k, v in filters.items()])


def votes_by_level(votes: DataFrame, level: int, state: str | None = None,
                   filters: dict | None = None, columns: list[str] | None = None) -> DataFrame:
    """Vote totals at a regional level.

    ``state`` and ``filters`` restrict the *sections* before summing (the state
    is a ``UF`` equality, so levels without ``UF`` still see only that state's
    votes).  ``columns`` keeps only the listed output columns, ``None`` all.
    """
    keys = level_columns(level)
    cond = equals_all({**({"UF": state} if state is not None else {}), **(filters or {})})
    if cond is not None:
        votes = votes.where(cond)
    out = votes.groupBy(*keys).agg(vote_sum())
    if columns is not None:
        out = out.select(*columns)
    return out


def deal_for_levels(votes: DataFrame) -> DataFrame:
    """Votes dealt for ``votes_all_levels``: by ballot number and state, which all
    levels from the state down have in common."""
    return deal(votes, STATE_NUMBER)


def _levels(totals: DataFrame, levels: dict[int, list[str]], cols: list[str], count: Column) -> DataFrame:
    """``totals`` summed at each of ``levels``.  Columns that all of them have stay as
    they are, so rows dealt by some of those aren't dealt again; the others are null
    outside their levels.  ``NIVEL`` tells that from a null inside a level."""
    def value(c: str) -> Column:
        holders = [level for level, keys in levels.items() if c in keys]
        return F.col(c) if len(holders) == len(levels) else F.when(F.col("NIVEL").isin(holders), F.col(c)).alias(c)

    each = totals.select(*cols, count.alias("_count"), F.explode(F.array(*map(F.lit, levels))).alias("NIVEL"))
    return each.select("NIVEL", *map(value, cols), "_count").groupBy("NIVEL", *cols).agg(vote_sum(F.col("_count")))


def votes_all_levels(votes: DataFrame) -> DataFrame:
    """All nine regional levels in one result, tagged with ``NIVEL``.

    Votes that come from ``deal_for_levels`` are shuffled no more for the levels from
    the state down, which hold nearly all rows.  The levels above add up the far
    fewer state totals.  Columns outside a row's level are null.
    """
    inner = {level: keys for level, keys in LEVEL_COLUMNS.items() if "UF" in keys}
    outer = {level: keys for level, keys in LEVEL_COLUMNS.items() if "UF" not in keys}
    states = votes_by_level(votes, UF)
    return _levels(votes, inner, list(ALL_LEVEL_COLUMNS), parse_vote_count()).unionByName(
        _levels(states, outer, list(max(outer.values(), key=len)), F.col("QTDE_VOTOS")), allowMissingColumns=True)
