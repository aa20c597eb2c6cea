"""Parsing of the text columns the extracts deliver.

Every extract column arrives as text.  These expressions turn vote counts,
identifiers and stamps into typed values without leaving the JVM, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_vote_count(c="QTDE_VOTOS") -> Column:
    """Vote count as bigint: the text with surrounding spaces removed if only
    ASCII digits remain; anything else (empty, tokens, decimals, signs) is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DIGITS), t.try_cast("bigint"))


def is_numeric_text(c) -> Column:
    """True when the text, trimmed of spaces, reads as a decimal number."""
    return F.trim(_col(c)).rlike(_DECIMAL)


def parse_number(c, kind: str = "double") -> Column:
    """A decimal number as ``kind`` (``double`` or ``bigint``); null for other
    text, and as ``bigint`` for a number with a fraction."""
    t = F.trim(_col(c))
    number = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    if kind != "bigint":
        return number.cast(kind)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint")).when(number % 1 == 0, number.try_cast("bigint"))


def zero_pad(c, width: int = 12) -> Column:
    """Left-pad with zeros to ``width`` characters, keeping a leading sign in
    front and never cutting text that is already long enough; null stays null."""
    c = _col(c)
    signed = c.startswith("+") | c.startswith("-")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.length(c) >= width, c)
        .when(signed, F.concat(F.substring(c, 1, 1), F.lpad(F.substring(c, 2, width), width - 1, "0")))
        .otherwise(F.lpad(c, width, "0"))
    )


def stamp(date_col="DATA_GERACAO", time_col="HORA_GERACAO") -> Column:
    """Extract stamp as wall-clock seconds (days since 1970-01-01 times 86400
    plus the time of day): ``dd/mm/yyyy`` must be a real calendar date and
    ``HH:MM:SS`` a time on a 24-hour clock; otherwise null.  No time zone is
    involved, so daylight-saving gaps and overlaps cannot reorder stamps."""
    d, t = _col(date_col), _col(time_col)
    day = F.when(d.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(d, "dd/MM/yyyy"))
    clock = t.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    secs = (F.substring(t, 1, 2).try_cast("int") * 3600 + F.substring(t, 4, 2).try_cast("int") * 60
            + F.substring(t, 7, 2).try_cast("int"))
    return F.when(clock & day.isNotNull(), F.unix_date(day).cast("bigint") * 86400 + secs)
