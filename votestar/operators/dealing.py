"""Dealing rows to tasks of a bounded number of rows.

Spark sizes the tasks of a shuffle by compressed bytes.  Extract rows repeat their
place and office from row to row, so few compressed bytes hold many rows, and what
a task sorts or groups would fill its memory.

The same goes for the tasks that read the extract.  They write each row straight to
its new task's file as long as these are few (``spark.shuffle.sort.bypassMergeThreshold``);
for more, they hold the rows of a whole input split to sort them.  Large tables are
therefore dealt to that many tasks, each with more rows, before they get more tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000
MOST_ROWS_PER_TASK = 2_000_000  # where more tasks would hold whole input splits
LEAST_TASKS = 8


def task_count(df: DataFrame) -> int:
    """Tasks for the rows of ``df``.  Rows read straight from Parquet files are
    counted by the files' own row counts."""
    rows = df.count()
    tasks = rows // ROWS_PER_TASK + 1
    unsorted = int(df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if tasks > unsorted:
        tasks = max(unsorted, rows // MOST_ROWS_PER_TASK + 1)
    return max(LEAST_TASKS, tasks)


def deal(df: DataFrame, by) -> DataFrame:
    """``df`` with rows equal in the columns ``by`` in one task."""
    return df.repartition(task_count(df), *by)
