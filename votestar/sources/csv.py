"""Comma-separated extracts and dimension files.

Extract files come with a header line, UTF-8, double quotes around fields
that need them and inner quotes doubled.  They are read with every column as
text, bound by header *name* (never by position), with no type inference.
Dimensions are stored as gzip-compressed CSV with every value quoted; gzip
files do not split, so a stored table is kept as several part files.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votestar.functions import parse_number

_QUOTING = {"quote": '"', "escape": '"', "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _files_by_header(spark: SparkSession, paths, columns) -> dict[str, list[str]]:
    """The files below ``paths`` that aren't empty, by their header line.

    One pass over all files finds them: a header is the first line of a file's first
    block that names every column.  Only names and first lines reach the driver."""
    named = reduce(lambda a, b: a & b, [F.contains("value", F.lit(c)) for c in columns])
    lines = (spark.read.text(paths).where((F.col("_metadata.file_block_start") == 0) & named)
             .select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("at")))
    headers = lines.groupBy("path").agg(F.min(F.struct("at", "value"))["value"].alias("header"))
    files = spark.read.format("binaryFile").load(paths).where("length > 0").select("path")
    found: dict[str, list[str]] = {}
    for file in files.join(headers, "path", "left").collect():
        if file.header is None or not set(columns) <= set(_names(file.header)):
            raise ValueError(f"{file.path} lacks some of the columns {list(columns)}")
        found.setdefault(file.header, []).append(file.path)
    return found


def _names(header: str) -> list[str]:
    return next(csv.reader([header]))


def read_csv_extract(spark: SparkSession, paths, columns, null_tokens=(), numbers: dict[str, str] | None = None) -> DataFrame:
    """Headered CSV files as text columns bound by name, whatever order each
    file has them in; ``columns`` must all be present and are returned in that
    order.  Header names hold no line breaks.

    Values equal to one of ``null_tokens`` become null.  ``numbers`` maps
    columns to the type (``bigint`` or ``double``) that they are then read as.

    Quoted fields may hold line breaks, so each file is parsed whole by one task:
    files should be of moderate size."""
    reader = spark.read.options(header=True, multiLine=True, **_QUOTING)
    parts = []
    for header, files in _files_by_header(spark, paths if isinstance(paths, str) else list(paths), columns).items():
        # Names that aren't asked for may repeat; a number keeps them apart.
        schema = T.StructType([T.StructField(name if name in columns else f"_{i}", T.StringType())
                               for i, name in enumerate(_names(header))])
        parts.append(reader.schema(schema).csv(files).select(*columns))
    if not parts:
        raise ValueError("extract has no file with a header")
    df = reduce(DataFrame.unionByName, parts)
    if null_tokens:
        df = df.select(*[F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c) for c in columns])
    return df.withColumns({c: parse_number(c, kind) for c, kind in (numbers or {}).items()})


def write_csv(df: DataFrame, path: str, compression: str | None = None, quote_all: bool = False,
              mode: str = "errorifexists", rows_per_file: int = 0) -> None:
    """Write headered CSV with doubled inner quotes; nulls as empty fields.  With
    ``rows_per_file``, no file holds more rows."""
    w = df.write.mode(mode).options(header=True, quoteAll=quote_all, maxRecordsPerFile=rows_per_file, **_QUOTING)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored headered CSV table with a known schema (bound by name)."""
    df = (spark.read.options(header=True, multiLine=True, enforceSchema=False, **_QUOTING)
          .schema(schema).csv(path))
    return df.select(*[F.col(f.name) for f in schema.fields])
