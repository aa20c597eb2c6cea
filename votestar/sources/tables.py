"""Typed reads of the landed extract tables.

Extract columns are text: codes keep their leading zeros and numbers stay
unparsed until a job parses them on purpose.  Reads therefore always supply an
explicit all-text schema instead of trusting inference or partition discovery,
which would turn ``ANO_ELEICAO`` into an integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from votestar.columns import (
    CANDIDATE_COLUMNS,
    CANDIDATE_DIM_COLUMNS,
    COALITION_COLUMNS,
    ELECTORATE_COLUMNS,
    VOTE_COLUMNS,
)

VOTES, CANDIDATES, COALITIONS, STORED_CANDIDATE_DIM, ELECTORATE = (
    "votacao_secao", "candidatos", "legendas", "dim_candidato_salva", "eleitorado_secao")


def text_schema(columns) -> T.StructType:
    """A nullable all-string schema with ``columns`` in order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


STORED_CANDIDATE_DIM_SCHEMA = T.StructType(
    [T.StructField("ID", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in CANDIDATE_DIM_COLUMNS])


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section-level votes, all 23 columns as text."""
    return _read(spark, tables_dir, VOTES, text_schema(VOTE_COLUMNS))


def read_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidacies, all 43 columns as text."""
    return _read(spark, tables_dir, CANDIDATES, text_schema(CANDIDATE_COLUMNS))


def read_coalitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party and coalition rows, all 15 columns as text."""
    return _read(spark, tables_dir, COALITIONS, text_schema(COALITION_COLUMNS))


def read_electorate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered voters per election year and polling section, as text."""
    return _read(spark, tables_dir, ELECTORATE, text_schema(ELECTORATE_COLUMNS))


def read_stored_candidate_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate dimension stored by an earlier load: bigint ID plus text."""
    return _read(spark, tables_dir, STORED_CANDIDATE_DIM, STORED_CANDIDATE_DIM_SCHEMA)
