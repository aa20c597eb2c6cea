"""Vote totals at all regional levels, stored by slice and kept current.

A slice (year and office) that lands again replaces its totals: the new ones go to
a version of their own, and the commit log tells which version holds a slice now.
Other slices are neither read nor written.  Readers prune to a slice's folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votestar.columns import ALL_LEVEL_COLUMNS
from votestar.operators.dedup import latest_versions
from votestar.operators.rollups import deal_for_levels, votes_all_levels
from votestar.plans.quality import FIRST_EXTRACT_VERSIONS_SQL, LATEST_EXTRACT_VERSIONS_SQL
from votestar.plans.regional import VOTES_ALL_LEVELS_SQL
from votestar.session import job_dir
from votestar.sources import read_votes
from votestar.sources.store import VersionedStore
from votestar.sources.tables import text_schema

TOTALS = "votos_por_nivel"
SLICE = ["ANO_ELEICAO", "CODIGO_CARGO"]
_SCHEMA = T.StructType([T.StructField("NIVEL", T.IntegerType()), *text_schema(ALL_LEVEL_COLUMNS).fields,
                        T.StructField("QTDE_VOTOS", T.LongType())])


def land_slices(store: VersionedStore, votes: DataFrame, slices=None) -> None:
    """Store the totals of the slices in ``votes``, in place of any earlier ones.
    ``slices`` may name them; one without votes then loses its totals."""
    version = store.new_version()
    stored = store.write(version, TOTALS, votes_all_levels(votes), partition_by=SLICE)
    if slices is None:
        slices = [tuple(row) for row in stored.select(*SLICE).distinct().collect()]  # at most the election calendar's
    store.commit(version, [], appended=[TOTALS], slices=slices)


def _is_any(slices) -> Column:
    one = lambda values: reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(SLICE, values)])
    return reduce(lambda a, b: a | b, map(one, slices))


def current_totals(store: VersionedStore) -> DataFrame:
    """The totals of every slice as it landed last."""
    latest = {tuple(s): commit.version for commit in store.commits() for s in commit.slices or ()}
    held: dict[str, list] = {}
    for values, version in latest.items():
        held.setdefault(version, []).append(values)
    parts = [store.spark.read.schema(_SCHEMA).parquet(store.path(version, TOTALS)).where(_is_any(slices))
             for version, slices in held.items()]
    return reduce(DataFrame.unionByName, parts, store.spark.createDataFrame([], _SCHEMA)).select(_SCHEMA.names)


def regional_totals_refresh(spark: SparkSession, tables_dir: str, corrected_year: str = "2014") -> DataFrame:
    """Totals of all slices by the first version of each vote row, with the slices
    of ``corrected_year`` landed again by their latest versions."""
    store = VersionedStore(spark, job_dir(spark, "regional_totals", tables_dir))
    votes = read_votes(spark, tables_dir)
    again = votes.where(F.col("ANO_ELEICAO") == corrected_year)
    land_slices(store, latest_versions(deal_for_levels(votes), first=True, dealt=True))
    land_slices(store, latest_versions(deal_for_levels(again), dealt=True))
    return current_totals(store)


REGIONAL_TOTALS_REFRESH_SQL = (
    f"WITH landed AS (SELECT * FROM ({FIRST_EXTRACT_VERSIONS_SQL}) WHERE ANO_ELEICAO <> '2014' UNION ALL "
    f"SELECT * FROM ({LATEST_EXTRACT_VERSIONS_SQL}) WHERE ANO_ELEICAO = '2014') "
    + VOTES_ALL_LEVELS_SQL.replace("FROM votacao_secao", "FROM landed"))
