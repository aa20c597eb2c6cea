"""Code lists, typed extracts, moved keys and stored totals against their SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from votestar.operators.dimensions import extract_dimension, extract_dimensions
from votestar.operators.rollups import votes_all_levels
from votestar.plans import codebook, mart, quality, stored_totals
from votestar.sources import read_votes
from votestar.sources.store import VersionedStore
from votestar.spec import Dimension

JOBS = [(codebook.candidate_codebook_build, codebook.CANDIDATE_CODEBOOK_BUILD_SQL),
        (quality.numeric_columns_conversion, quality.NUMERIC_COLUMNS_CONVERSION_SQL),
        (mart.stored_key_migration, mart.STORED_KEY_MIGRATION_SQL),
        (stored_totals.regional_totals_refresh, stored_totals.REGIONAL_TOTALS_REFRESH_SQL)]


@pytest.mark.parametrize("job,sql", JOBS)
def test_equal_sql(spark, sf0001, odd, job, sql):
    for folder in (sf0001, odd):
        assert_same(job(spark, folder), folder, sql)


def test_a_slice_that_lands_again_rewrites_only_itself(spark, sf0001, scratch_dir):
    store = VersionedStore(spark, f"{scratch_dir}/totals")
    votes = read_votes(spark, sf0001)
    stored_totals.land_slices(store, votes)
    again = votes.where("ANO_ELEICAO = '2014' AND CODIGO_CARGO = '6' AND NUM_TURNO = '1'")
    stored_totals.land_slices(store, again)
    last = store.path(store.commits()[-1].version, stored_totals.TOTALS)
    assert [name for name in os.listdir(last) if "=" in name] == ["ANO_ELEICAO=2014"]
    assert [name for name in os.listdir(f"{last}/ANO_ELEICAO=2014") if "=" in name] == ["CODIGO_CARGO=6"]
    stored_totals.land_slices(store, votes.limit(0), [("2016", "11")])  # the slice has lost its votes
    same = "ANO_ELEICAO = '2014' AND CODIGO_CARGO = '6' OR ANO_ELEICAO = '2016' AND CODIGO_CARGO = '11'"
    expected = votes_all_levels(votes.where(f"NOT ({same})").unionByName(again))
    found = stored_totals.current_totals(store)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_dimensions_together_equal_each_alone(spark):
    rows = [(f"k{i % 7}" if i % 5 else None, f"v{i % 3}", i % 4) for i in range(60)]
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    source = spark.createDataFrame(rows, "k string, v string, n bigint")
    dims = [Dimension("a", ("k", "v"), "A"), Dimension("b", ("n",), "B"), Dimension("c", ("v", "n"), "C", key=("n",)),
            Dimension("d", ("k", "v", "n"), "D", key=("k",), greatest=("v", "n"))]
    found = extract_dimensions(source.mapInArrow(counted, source.schema), dims, {"rows": F.count(F.lit(1))})
    for dim in dims[:3]:
        assert sorted(map(tuple, found[dim.name].drop("rows").collect())) == \
            sorted(map(tuple, extract_dimension(source, dim).collect()))
    greatest = source.dropna(subset=["k"]).groupBy("k").agg(F.max("v"), F.max("n"), F.count(F.lit(1))).orderBy("k").collect()
    assert sorted(map(tuple, found["d"].collect())) == [(i, *row) for i, row in enumerate(greatest, 1)]
    assert reads.value == len(rows)  # four dimensions from one reading
