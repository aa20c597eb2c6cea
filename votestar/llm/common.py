"""Helpers that several text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from votestar.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so
    that later steps neither repeat its work nor depend on any executor."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` has it."""
    while name in df.columns:
        name += "_"
    return name


def widened(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` followed by the columns declared in ``added``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


def blocks(batches: Iterator[pa.RecordBatch], text: str, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes, or list
    elements, of ``text`` (one row at least), which bounds the memory of vectorised work.
    At the end the process, which later tasks use again, gives free memory back."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        sizes = length(column).fill_null(0).to_pylist()
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()
