"""Streaming vote totals, counting progress and extract deduplication.

The section-vote extract is read as a stream of landed Parquet files, a few
files per micro-batch.  Every job keeps its progress and state under a folder in
the shared checkpoint location, so a restart after a stop neither loses nor
double-counts rows.  Totals and progress have their state in Spark's state store.
Totals append each micro-batch's changed rows with the batch's number, and a key's
current row is that of its last batch.  A batch that runs again after a failure has
the same input and state, so it appends equal rows, which change nothing.

Deduplication has nearly as many keys as rows, each with a whole row, which is more
than a state store holds in memory.  Its state is a stored table with one row for
each vote key.  No watermark drops late rows: a re-issued row arriving after a newer
one still competes on its stamp, not on its arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.columns import VOTE_COLUMNS, VOTE_KEY
from votestar.functions import parse_vote_count
from votestar.operators.dedup import latest_versions
from votestar.session import job_dir
from votestar.sources.store import VersionedStore
from votestar.sources.tables import VOTES, table_path, text_schema

LATEST = "votos_atuais"
TOTALS_KEY = ["ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO", "SIGLA_UE", "NUMERO_CANDIDATO"]
PROGRESS_KEY = ["ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO", "UF"]


def vote_stream(spark: SparkSession, source: str, files_per_batch: int = 64) -> DataFrame:
    """Vote rows of the Parquet files under ``source`` (a folder or a glob),
    read with the all-text schema, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(text_schema(VOTE_COLUMNS))
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def _kept_current(changes: DataFrame, state_dir: str, key: list[str]) -> DataFrame:
    """Process every file available now, then stop (a scheduler re-runs the
    job as extracts land; a long-running deployment would use a processing
    time trigger instead).  Returns the current row of every key."""
    result = f"{state_dir}/changes"
    stored = changes.withColumn("_batch", F.lit(0).cast("long")).schema

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(result)

    spark = changes.sparkSession
    spark.createDataFrame([], stored).write.mode("append").parquet(result)
    (changes.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/changes_checkpoint")
     .foreachBatch(append).trigger(availableNow=True).start().awaitTermination())
    rest = [c for c in changes.columns if c not in key]
    last = spark.read.schema(stored).parquet(result).groupBy(*key).agg(
        F.max_by(F.struct(*rest), "_batch").alias("_last"))
    return last.select(*(c if c in key else F.col("_last")[c].alias(c) for c in changes.columns))


def _state_dir(spark: SparkSession, job: str, source: str, state_dir: str | None) -> str:
    return state_dir or job_dir(spark, job, source)


def running_vote_totals(spark: SparkSession, source: str, state_dir: str | None = None,
                        files_per_batch: int = 64) -> DataFrame:
    """Keep vote totals per contest, round and ballot number current as files
    arrive; returns the current totals."""
    state_dir = _state_dir(spark, "stream_vote_totals", source, state_dir)
    totals = (vote_stream(spark, source, files_per_batch)
              .groupBy(*TOTALS_KEY).agg(F.coalesce(F.sum(parse_vote_count()), F.lit(0)).cast("bigint")
                                        .alias("QTDE_VOTOS")))
    return _kept_current(totals, state_dir, TOTALS_KEY)


def counting_progress(spark: SparkSession, source: str, state_dir: str | None = None,
                      files_per_batch: int = 64) -> DataFrame:
    """Number of sections reported per state, election, office and round.
    The stream keeps each (contest round, section) once and appends it to a
    Parquet table when first seen; the counts are a grouping of that table."""
    state_dir = _state_dir(spark, "stream_progress", source, state_dir)
    sections = f"{state_dir}/sections"
    key = PROGRESS_KEY + ["NUM_ZONA", "NUM_SECAO"]
    seen = vote_stream(spark, source, files_per_batch).select(*key).dropDuplicates(key)
    # The table has a checkpoint of its own: one that belongs to another result would skip sections.
    (seen.writeStream.outputMode("append").format("parquet").option("path", sections)
     .option("checkpointLocation", f"{state_dir}/sections_checkpoint").trigger(availableNow=True).start()
     .awaitTermination())
    return (spark.read.schema(seen.schema).parquet(sections)
            .groupBy(*PROGRESS_KEY).agg(F.count(F.lit(1)).alias("SECOES")))


def deduplicated_extract(spark: SparkSession, source: str, state_dir: str | None = None,
                         files_per_batch: int = 64) -> DataFrame:
    """Keep one row per vote key current as files arrive: the preferred
    version seen so far replaces older ones whatever the arrival order.

    Each micro-batch adds its preferred rows to the stored table.  At the end they
    are merged with the rows from before, once for all batches of the run.  Rows of
    a batch that runs again, or of a run that stopped before it merged, only meet
    their equals there."""
    state_dir = _state_dir(spark, "stream_dedup", source, state_dir)
    store = VersionedStore(spark, f"{state_dir}/latest")

    def add(batch: DataFrame, batch_id: int) -> None:
        version = store.new_version()
        store.write(version, LATEST, latest_versions(batch))
        store.commit(version, [], appended=[LATEST])

    (vote_stream(spark, source, files_per_batch).writeStream.option("checkpointLocation", f"{state_dir}/latest_checkpoint")
     .foreachBatch(add).trigger(availableNow=True).start().awaitTermination())
    parts = store.parts(LATEST)
    if not parts:
        return spark.createDataFrame([], text_schema(VOTE_COLUMNS))
    if len(parts) > 1:
        version = store.new_version()
        store.write(version, LATEST, latest_versions(store.read(LATEST)))
        store.commit(version, [LATEST])
    return store.read(LATEST)


def _landed(tables_dir: str) -> str:
    # A glob turns the extract file into a streamable source location.
    path = table_path(tables_dir, VOTES)
    return path[:-1] + "[" + path[-1] + "]"


def streaming_vote_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running vote totals over the landed vote extract."""
    return running_vote_totals(spark, _landed(tables_dir))


def streaming_count_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counting progress over the landed vote extract."""
    return counting_progress(spark, _landed(tables_dir))


def streaming_extract_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated vote table kept current over the landed vote extract."""
    return deduplicated_extract(spark, _landed(tables_dir))



def _expected_sql():
    from votestar.plans.quality import LATEST_EXTRACT_VERSIONS_SQL
    from votestar.sqltext import VOTE_SUM, cols
    totals = f"SELECT {cols(TOTALS_KEY)}, {VOTE_SUM} AS QTDE_VOTOS FROM votacao_secao GROUP BY {cols(TOTALS_KEY)}"
    progress = (f"SELECT {cols(PROGRESS_KEY)}, count(DISTINCT (NUM_ZONA, NUM_SECAO)) AS SECOES FROM votacao_secao "
                f"GROUP BY {cols(PROGRESS_KEY)}")
    return totals, progress, LATEST_EXTRACT_VERSIONS_SQL


# Final results once every row has arrived.
STREAMING_VOTE_TOTALS_SQL, STREAMING_COUNT_PROGRESS_SQL, STREAMING_EXTRACT_DEDUP_SQL = _expected_sql()
