"""Streaming jobs: several arriving files, a stop and a restart, and the
final result compared with the batch answer."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from votestar.columns import VOTE_KEY
from votestar.sources.store import VersionedStore
from votestar.streaming import votes as sv
from tests.oracle import assert_same


def _land(tables_dir: str, landing: str, parts: int, first: int | None = None):
    """Write the vote table in stored order as ``parts`` files; only the
    first ``first`` of them land now."""
    table = pq.read_table(os.path.join(tables_dir, "votacao_secao.parquet"))
    n = table.num_rows
    step = -(-n // parts)
    os.makedirs(landing, exist_ok=True)
    for i in range(parts if first is None else first):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"part-{i:04d}.parquet"))


@pytest.mark.parametrize("job,sql", [
    (sv.running_vote_totals, sv.STREAMING_VOTE_TOTALS_SQL),
    (sv.counting_progress, sv.STREAMING_COUNT_PROGRESS_SQL),
    (sv.deduplicated_extract, sv.STREAMING_EXTRACT_DEDUP_SQL),
], ids=["totals", "progress", "dedup"])
def test_stream_survives_restart(spark, odd, scratch_dir, job, sql):
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    _land(odd, landing, parts=6, first=2)
    job(spark, landing, state_dir=state, files_per_batch=1)
    _land(odd, landing, parts=6)
    # Files 0 and 1 are rewritten with equal content under the same names;
    # the source remembers them and does not count them again.
    first_pass = job(spark, landing, state_dir=state, files_per_batch=2)
    assert_same(first_pass, odd, sql)
    again = job(spark, landing, state_dir=state, files_per_batch=2)
    assert_same(again, odd, sql)


def test_reported_sections_are_a_plain_table(spark, odd, scratch_dir):
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    os.makedirs(landing)
    assert sv.counting_progress(spark, landing, state_dir=state).count() == 0
    for first in (2, 4):
        _land(odd, landing, parts=4, first=first)
        counts = sv.counting_progress(spark, landing, state_dir=state)
    sections = spark.read.parquet(f"{state}/sections")
    assert sections.count() == sections.distinct().count() == counts.agg({"SECOES": "sum"}).first()[0] > 0


def test_registered_streams(spark, sf0001):
    assert_same(sv.streaming_vote_totals(spark, sf0001), sf0001, sv.STREAMING_VOTE_TOTALS_SQL)
    assert_same(sv.streaming_count_progress(spark, sf0001), sf0001, sv.STREAMING_COUNT_PROGRESS_SQL)
    assert_same(sv.streaming_extract_dedup(spark, sf0001), sf0001, sv.STREAMING_EXTRACT_DEDUP_SQL)


def test_deduplicated_rows_are_a_plain_table(spark, odd, scratch_dir):
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    os.makedirs(landing)
    assert sv.deduplicated_extract(spark, landing, state_dir=state).count() == 0
    for first in (2, 4):
        _land(odd, landing, parts=4, first=first)
        sv.deduplicated_extract(spark, landing, state_dir=state, files_per_batch=1)
        stored = VersionedStore(spark, f"{state}/latest")
        assert len(stored.parts(sv.LATEST)) == 1
        rows = stored.read(sv.LATEST)
        assert rows.count() == rows.select(*VOTE_KEY).distinct().count() > 0
    assert_same(rows, odd, sv.STREAMING_EXTRACT_DEDUP_SQL)


def test_batch_that_runs_again_changes_nothing(spark, odd, scratch_dir):
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    _land(odd, landing, parts=4)
    sv.running_vote_totals(spark, landing, state_dir=state, files_per_batch=1)
    changes = spark.read.parquet(f"{state}/changes")
    last = changes.agg({"_batch": "max"}).first()[0]
    assert last == 3
    # The last commit is missing, as after a failure between the write and the commit.
    commits = f"{state}/changes_checkpoint/commits"
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert_same(sv.running_vote_totals(spark, landing, state_dir=state), odd, sv.STREAMING_VOTE_TOTALS_SQL)
    again = spark.read.parquet(f"{state}/changes").where(f"_batch = {last}")
    assert again.count() == 2 * again.distinct().count()
