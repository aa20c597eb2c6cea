"""Parsing, quality reports, landing, CSV export and database loads."""

from __future__ import annotations

import pytest


from pyspark.sql import functions as F

from votestar.functions import parse_vote_count, stamp, zero_pad
from votestar.plans import quality
from tests.oracle import assert_same


def test_parsing_edge_cases(spark):
    # Made-up count texts for the test.
    df = spark.createDataFrame([("007",), (" 12 ",), ("",), ("#NULO#",), ("NA",), ("x",), ("1.5",),
                                ("12.0",), ("12,0",), ("1e3",), ("-3",), (None,)], "QTDE_VOTOS string")
    got = [r[0] for r in df.select(parse_vote_count()).collect()]
    assert got == [7, 12] + [None] * 10


def test_padding_edge_cases(spark):
    # Made-up voter numbers for the test.
    df = spark.createDataFrame([("123",), ("-5",), ("1234567890123",), ("",), (None,), ("#NULO#",)], "t string")
    got = [r[0] for r in df.select(zero_pad("t")).collect()]
    assert got == ["000000000123", "-00000000005", "1234567890123", "000000000000", None, "000000#NULO#"]


def test_stamp_rejects_impossible_times(spark):
    # Made-up stamps for the test.
    df = spark.createDataFrame([("31/02/2010", "10:00:00"), ("01/02/2010", "24:00:00"),
                                ("01/02/2010", "23:59:59"), (None, "10:00:00")], "DATA_GERACAO string, HORA_GERACAO string")
    got = [r[0] is not None for r in df.select(stamp()).collect()]
    assert got == [False, False, True, False]


def test_quality_jobs(spark, odd):
    assert_same(quality.vote_count_parsing(spark, odd), odd, quality.VOTE_COUNT_PARSING_SQL)
    assert_same(quality.voter_number_padding(spark, odd), odd, quality.VOTER_NUMBER_PADDING_SQL)
    assert_same(quality.numeric_column_detection(spark, odd), odd, quality.NUMERIC_COLUMN_DETECTION_SQL)
    assert_same(quality.cpf_check_digit_validation(spark, odd), odd, quality.CPF_CHECK_DIGIT_VALIDATION_SQL)
    assert_same(quality.latest_extract_versions(spark, odd), odd, quality.LATEST_EXTRACT_VERSIONS_SQL)
    assert_same(quality.vote_extract_duplicates(spark, odd), odd, quality.VOTE_EXTRACT_DUPLICATES_SQL)
    assert_same(quality.vote_extract_quarantine(spark, odd), odd, quality.VOTE_EXTRACT_QUARANTINE_SQL)


def test_csv_tricky_values(spark, scratch_dir):
    from votestar.sources.csv import read_csv_table, write_csv
    # Made-up values for the test, including a made-up name.
    df = spark.createDataFrame([("007", 'a"b', "x,y", "line\nbreak", "", "ÁLVARO")],
                               "a string, b string, c string, d string, e string, f string")
    write_csv(df, f"{scratch_dir}/t", compression="gzip", quote_all=True)
    back = read_csv_table(spark, f"{scratch_dir}/t", df.schema).collect()[0]
    assert tuple(back) == ("007", 'a"b', "x,y", "line\nbreak", None, "ÁLVARO")


def test_narrow_dedup_agrees_with_full_row(spark, odd):
    from votestar.columns import VOTE_COLUMNS, VOTE_KEY
    from votestar.operators.dedup import latest_versions
    from votestar.sources import read_votes
    votes = read_votes(spark, odd)
    # Made-up re-issues for the test: same key, stamp and count, differing in
    # micro-region and municipality, so only the tie-break decides.
    extra = (votes.limit(50)
             .withColumn("CODIGO_MICRO", F.concat(F.col("CODIGO_MICRO"), F.lit("0")))
             .withColumn("COD_MUN_TSE", F.lit("00000")))
    votes = votes.unionByName(extra).select(*VOTE_COLUMNS)
    full = latest_versions(votes).select(*VOTE_KEY, "COD_MUN_TSE", parse_vote_count().alias("v"))
    narrow = latest_versions(votes, keep=["COD_MUN_TSE"]).select(
        *VOTE_KEY, "COD_MUN_TSE", parse_vote_count().alias("v"))
    assert full.exceptAll(narrow).count() == 0 and narrow.exceptAll(full).count() == 0


def test_stamp_ignores_session_time_zone(spark):
    # Made-up stamps for the test; 00:30 on that date falls in a
    # daylight-saving gap in some zones.
    df = spark.createDataFrame([("16/10/2016", "00:30:00"), ("16/10/2016", "01:10:00")],
                               "DATA_GERACAO string, HORA_GERACAO string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = [r[0] for r in df.select(stamp()).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    utc = [r[0] for r in df.select(stamp()).collect()]
    assert local == utc and utc[1] - utc[0] == 40 * 60


def test_csv_extract_keeps_line_breaks_and_needs_few_jobs(spark, scratch_dir):
    from votestar.sources.csv import read_csv_extract, write_csv
    # Made-up rows: fields hold line breaks, quotes, and what looks like a header.
    rows = [(f"0{i}", f'a "b",\r\n{i}\n', "name,code,note" if i % 3 else None) for i in range(120)]
    df = spark.createDataFrame(rows, "code string, name string, note string")
    jobs = {}
    for files in (4, 40):
        folders = [f"{scratch_dir}/{files}a", f"{scratch_dir}/{files}b"]
        write_csv(df.where("code < '050'").repartition(files // 2), folders[0])
        write_csv(df.where("code >= '050'").select("note", "name", "code").repartition(files // 2), folders[1])
        spark.sparkContext.setJobGroup(f"read {files}", "reading")
        found = read_csv_extract(spark, folders, ["code", "name", "note"]).collect()
        jobs[files] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"read {files}"))
        spark.sparkContext.setJobGroup("other", "other")
        assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)
    assert jobs[40] <= jobs[4] + 2, jobs  # Spark lists many folders in a job of its own


def test_csv_extract_without_a_column(spark, scratch_dir):
    from votestar.sources.csv import read_csv_extract, write_csv
    write_csv(spark.createDataFrame([("1", "2")], "a string, bc string"), f"{scratch_dir}/x")
    with pytest.raises(ValueError):
        read_csv_extract(spark, f"{scratch_dir}/x", ["a", "b"])
