"""Taxpayer (CPF) and voter registration numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from votestar.functions.parsing import zero_pad


def cpf_normalize(c="CPF_CANDIDATO") -> Column:
    """The CPF with dots, dashes and white space removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"[.\-\s]", "")


def _digit(c: Column, i: int) -> Column:
    return F.substring(c, i, 1).try_cast("int")


def cpf_check_ok(normalized: Column) -> Column:
    """True when ``normalized`` is 11 ASCII digits, not all equal, whose two
    check digits agree with the modulus-11 rule."""
    d = [_digit(normalized, i) for i in range(1, 12)]
    s1 = sum(d[i] * (10 - i) for i in range(9))
    s2 = sum(d[i] * (11 - i) for i in range(10))
    r1 = ((s1 * 10) % 11) % 10
    r2 = ((s2 * 10) % 11) % 10
    shaped = normalized.rlike(r"^[0-9]{11}\z") & ~normalized.rlike(r"^(.)\1{10}\z")
    return F.coalesce(shaped & (r1 == d[9]) & (r2 == d[10]), F.lit(False))


def voter_number(c="NUM_TITULO_ELEITORAL_CANDIDATO") -> Column:
    """A person's voter number: zero-padded to 12 characters when the value is
    all digits; null for nulls and for values with any non-digit character."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^[0-9]+\z"), zero_pad(col))
