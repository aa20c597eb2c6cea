"""Shared fragments of the SQL statements that state the jobs' expected results.

Each job that has an exact, engine-independent answer carries a DuckDB SQL
statement beside its code (constants ending in ``_SQL``) that states the same
result over the raw tables registered as views under their table names.  The
test suite runs both and compares them.
"""

# Parsed vote count: trimmed of spaces, ASCII digits only, else null.
COUNT = ("CASE WHEN regexp_full_match(trim(QTDE_VOTOS, ' '), '[0-9]+') "
         "THEN CAST(trim(QTDE_VOTOS, ' ') AS BIGINT) END")

# Null-safe vote sum as bigint.
VOTE_SUM = f"CAST(COALESCE(SUM({COUNT}), 0) AS BIGINT)"


def pad12(c: str) -> str:
    """Zero-padding of a voter number to 12 characters, sign kept in front."""
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN length({c}) >= 12 THEN {c} "
            f"WHEN substr({c}, 1, 1) IN ('+', '-') THEN substr({c}, 1, 1) || lpad(substr({c}, 2), 11, '0') "
            f"ELSE lpad({c}, 12, '0') END")


def stamp_sql() -> str:
    """Extract stamp as a timestamp, null when missing or not a real time."""
    return ("CASE WHEN regexp_full_match(DATA_GERACAO, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
            "AND regexp_full_match(HORA_GERACAO, '[0-9]{2}:[0-9]{2}:[0-9]{2}') "
            "THEN try_strptime(DATA_GERACAO || ' ' || HORA_GERACAO, '%d/%m/%Y %H:%M:%S') END")


def cols(names, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in names)
