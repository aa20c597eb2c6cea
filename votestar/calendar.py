"""The election calendar: which offices are contested in which years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Office codes.
PRESIDENTE, GOVERNADOR, SENADOR = 1, 3, 5
DEPUTADO_FEDERAL, DEPUTADO_ESTADUAL, DEPUTADO_DISTRITAL = 6, 7, 8
PREFEITO, VEREADOR = 11, 13

GENERAL_OFFICES = (1, 3, 5, 6, 7, 8)
MUNICIPAL_OFFICES = (11, 13)
GENERAL_YEARS = (2014, 2010, 2006, 2002, 1998)
MUNICIPAL_YEARS = (2016, 2012, 2008, 2004, 2000)

# Offices of the candidate mart: every non-municipal office.
MART_OFFICES = GENERAL_OFFICES

# Majoritarian offices (one winner per contest) and proportional ones.
MAJORITARIAN_OFFICES = (1, 3, 5, 11)
RUNOFF_OFFICES = (1, 3, 11)
PROPORTIONAL_OFFICES = (6, 7, 8, 13)
STATE_LEGISLATIVE_OFFICES = (6, 7, 8)


def election_years(office: int) -> tuple[int, ...]:
    """Years in which ``office`` is contested, newest first.

    Raises ``ValueError`` for an office the calendar does not know, instead of
    returning nothing that a caller would silently iterate over.
    """
    office = int(office)
    if office in GENERAL_OFFICES:
        return GENERAL_YEARS
    if office in MUNICIPAL_OFFICES:
        return MUNICIPAL_YEARS
    raise ValueError(f"office {office} is not in the election calendar")


def calendar_slices(offices=GENERAL_OFFICES + MUNICIPAL_OFFICES) -> list[tuple[str, str]]:
    """(year, office) pairs of the calendar for ``offices``, as text."""
    return [(str(y), str(o)) for o in offices for y in election_years(o)]


def calendar_predicate(offices) -> Column:
    """Rows whose (year, office) the election calendar allows for ``offices``.
    An office outside the calendar is an error.  Built from IN lists, so the
    predicate reaches the Parquet scan."""
    by_years: dict[tuple, list[str]] = {}
    for o in offices:
        by_years.setdefault(election_years(o), []).append(str(int(o)))
    parts = [F.col("CODIGO_CARGO").isin(os_) & F.col("ANO_ELEICAO").isin([str(y) for y in ys])
             for ys, os_ in by_years.items()]
    return reduce(lambda a, b: a | b, parts)
