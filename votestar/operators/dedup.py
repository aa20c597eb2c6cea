"""Cleaning the vote extract: latest versions, exact repeats, quarantine.

The extract repeats rows and re-issues corrected ones with a later stamp, and
late rows can arrive after newer ones.  Keeping the latest version per vote
key is a ``row_number() = 1`` per key.  Rows are dealt by the key first, so they
are sorted in parts of a bounded number of rows and not in each input file's task:
few rows repeat, so a sort there would hold the file and spare little.  The key
includes the section, so no key is hot even when one municipality holds a large
share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votestar.columns import VOTE_KEY
from votestar.functions import parse_vote_count, stamp
from votestar.operators.dealing import deal
from votestar.session import checkpoint_dir

DIGESTS_HELD = 2_000_000  # of repeated rows, in every task


def latest_versions(votes: DataFrame, key=VOTE_KEY, keep=None, first: bool = False,
                    dealt: bool = False) -> DataFrame:
    """One row per vote key: the latest stamp (a missing stamp ranks lowest),
    then the greatest parsed count (null lowest), then the smallest row in
    binary text order over all columns, nulls first.  Input order plays no part.
    With ``first``, the earliest stamp counts in place of the latest.

    ``keep`` narrows the result to the key, ``QTDE_VOTOS`` and the listed
    columns, so far less data crosses the shuffle.  Kept values and the
    parsed count are then the same as with the whole row: the order compares
    only the columns up to the last kept one (in extract order), and rows
    equal on that prefix, stamp and parsed count carry the same kept values
    and parse to the same count (their count text may differ in spacing).

    ``dealt`` tells that ``votes`` are dealt by columns of the key already.
    """
    cols = votes.columns
    if keep is None:
        # Key columns are equal within a key, so only the others break ties.
        ties, out = [c for c in cols if c not in key], list(cols)
    else:
        last = max([cols.index(c) for c in keep] + [-1])
        ties = [c for c in cols[:last + 1] if c not in key]
        out = list(dict.fromkeys([*key, *ties, *keep, "QTDE_VOTOS"]))
    # Stamp and count are computed once per row in a projection, not inside
    # every sort comparison.
    keyed = votes.select(*out, stamp().alias("_stamp"), parse_vote_count().alias("_count"))
    if not dealt:
        keyed = deal(keyed, key)
    stamped = F.col("_stamp")
    order = [stamped.asc_nulls_first() if first else stamped.desc_nulls_last(), F.col("_count").desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in ties]
    w = Window.partitionBy(*key).orderBy(*order)
    return (keyed.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).select(*out))


def exact_repeats(df: DataFrame, count_col: str = "N_COPIES") -> DataFrame:
    """Every complete row occurring at least twice, with its number of copies.
    Nulls compare equal.

    Few rows repeat, so the whole table is shuffled as digests of its rows only, and
    then the rows whose digest repeats are compared column by column.  Where more
    digests repeat than every task should hold, all rows are."""
    cols = df.columns
    digests = df.select(F.xxhash64(*cols).alias("_digest"))
    checkpoint_dir(df.sparkSession)
    repeated = (deal(digests, ["_digest"]).groupBy("_digest").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select("_digest").checkpoint(eager=True))
    rows = df
    if repeated.count() <= DIGESTS_HELD:
        rows = df.withColumn("_digest", F.xxhash64(*cols)).join(F.broadcast(repeated), "_digest", "left_semi")
    return (rows.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) >= 2))


KEY_FIELDS = ["ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO", "SIGLA_UE", "UF", "NUM_ZONA", "NUM_SECAO",
              "NUMERO_CANDIDATO"]


def quarantine_reason(key_fields=KEY_FIELDS):
    """Why a vote row is unfit for counting, by the first failing rule:
    ``CHAVE`` a key field is null or empty, ``CONTAGEM`` the count does not
    parse, ``CARIMBO`` the stamp is missing; null when the row is fit."""
    bad_key = None
    for c in key_fields:
        cond = F.col(c).isNull() | (F.col(c) == "")
        bad_key = cond if bad_key is None else (bad_key | cond)
    return (F.when(bad_key, F.lit("CHAVE"))
            .when(parse_vote_count().isNull(), F.lit("CONTAGEM"))
            .when(stamp().isNull(), F.lit("CARIMBO")))


def split_quarantine(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, failing rows with ``MOTIVO``)."""
    tagged = votes.withColumn("MOTIVO", quarantine_reason())
    clean = tagged.where(F.col("MOTIVO").isNull()).select(*votes.columns)
    bad = tagged.where(F.col("MOTIVO").isNotNull())
    return clean, bad

