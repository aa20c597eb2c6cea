"""A versioned table store with an append-only commit log.

A job writes every table of a new version into its own folder, then appends
one commit record naming that version.  Readers always use the latest
committed version, so several tables become visible together and only after
all of them are complete; a run stopped midway leaves an uncommitted folder
that no reader ever sees, and the next run simply writes a fresh version.
The commit log is a Spark-written JSON table: each append is a job commit of
its own, so a record is either fully there or absent.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("inputs", T.StringType()),
    T.StructField("appended", T.ArrayType(T.StringType())),
    T.StructField("slices", T.ArrayType(T.ArrayType(T.StringType()))),
])


class VersionedStore:
    """Tables under ``root``, switched together by commit records."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def new_version(self) -> str:
        """A fresh version name; names sort in creation order."""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def path(self, version: str, name: str) -> str:
        return f"{self.root}/v/{version}/{name}"

    def write(self, version: str, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        """Write ``df`` as table ``name`` of ``version`` and return it read back.
        Versions are fresh folders, so a write never replaces existing files."""
        w = df.write.mode("errorifexists").format(self.fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(self.path(version, name))
        return self.spark.read.format(self.fmt).schema(df.schema).load(self.path(version, name)).select(df.columns)

    def commit(self, version: str, tables, inputs: str | None = None, appended=(), slices=None) -> None:
        """Make ``version`` current: one appended record in the commit log.
        ``inputs`` is a mark of the files that it was built from.  Readers of
        ``appended`` tables see its rows besides the earlier ones.  ``slices`` names
        the slices (such as year and office) that the version holds."""
        record = (version, list(tables), inputs, list(appended), slices and [[str(v) for v in s] for s in slices])
        rec = self.spark.createDataFrame([record], _COMMIT_SCHEMA)
        rec.coalesce(1).write.mode("append").json(self._log)

    def commits(self) -> list[Row]:
        """The commit records, one small row for each, oldest first."""
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).json(self._log).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(log, key=lambda commit: commit.version)

    def current_version(self, table: str | None = None) -> str | None:
        """Latest committed version (that wrote ``table`` anew, when given), or None
        before the first such commit."""
        found = [c.version for c in self.commits() if table is None or table in c.tables]
        return found[-1] if found else None

    def parts(self, name: str) -> list[str]:
        """The versions that hold the current rows of ``name``: the last that wrote
        it anew and all later ones that appended to it."""
        found: list[str] = []
        for commit in self.commits():
            if name in commit.tables:
                found = [commit.version]
            elif name in (commit.appended or ()):
                found.append(commit.version)
        return found

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """Table ``name`` as it is now, or only what ``version`` wrote of it."""
        versions = [version] if version else self.parts(name)
        if not versions:
            raise FileNotFoundError(f"no committed {name} under {self.root}")
        return self.spark.read.format(self.fmt).load([self.path(v, name) for v in versions])

    def built_from(self, inputs: str, table: str | None = None) -> bool:
        """Whether the latest version (that wrote ``table`` anew, when given) was
        built from the files marked ``inputs``."""
        marks = [c.inputs for c in self.commits() if table is None or table in c.tables]
        return marks[-1:] == [inputs]

    def has_current(self, table: str | None = None) -> bool:
        return bool(self.parts(table)) if table else self.current_version() is not None
