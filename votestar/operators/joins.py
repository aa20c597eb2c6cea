"""Left joins that resolve shared columns in favour of one side.

Extracts share descriptive columns (office and election descriptions, round,
party names).  A join keeps the preferred side's value for every shared
column, even when it is null; the other side's copy is dropped *before* the
join, so no suffixed duplicates are carried through the shuffle.  Null keys
never match, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def left_join_prefer_left(left: DataFrame, right: DataFrame, keys: list[str],
                          right_keys: list[str] | None = None) -> DataFrame:
    """``left`` left-joined to ``right`` on equal ``keys``.

    Output columns: all of ``left`` in order, then the columns of ``right``
    that ``left`` lacks, in ``right``'s order.  ``right_keys`` names the right
    side's join columns when they differ (they are renamed to ``keys``).
    A left row matching k right rows gives k rows; no match keeps it once
    with null right columns.
    """
    if right_keys is not None:
        right = right.withColumnsRenamed(dict(zip(right_keys, keys)))
    extra = [c for c in right.columns if c not in left.columns]
    right = right.select(*keys, *extra)
    joined = left.join(right, on=keys, how="left")
    return joined.select(*left.columns, *extra)
