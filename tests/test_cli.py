"""The command-line entry point."""

from __future__ import annotations

import pytest

from votestar.__main__ import available_jobs, main


def test_jobs_are_listed(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "candidate_mart_build:" in out and "votes_by_section:" in out
    assert len(available_jobs()) >= 90


def test_run_writes_new_folder(spark, sf0001, scratch_dir):
    assert main(["votes_by_ue", sf0001, f"{scratch_dir}/out"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/out").count() > 0


def test_parameters_reach_the_job(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/slice"
    assert main(["votes_x_candidates", sf0001, out, "--set", "year=2010", "--set", "office=6", "--set", "level=2"]) == 0
    rows = spark.read.parquet(out)
    assert {tuple(r) for r in rows.select("ANO_ELEICAO", "CODIGO_CARGO").distinct().collect()} == {("2010", "6")}
    assert "UF" in rows.columns and "COD_MUN_TSE" not in rows.columns
