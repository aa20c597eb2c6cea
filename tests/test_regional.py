"""Regional roll-ups and slice scans against SQL statements of their expected results."""

from __future__ import annotations

import re

import pytest

from votestar.plans import regional
from tests.oracle import assert_same

LEVEL_JOBS = {
    0: regional.votes_by_ue, 1: regional.votes_by_macro_region, 2: regional.votes_by_state,
    4: regional.votes_by_meso_region, 5: regional.votes_by_micro_region,
    6: regional.votes_by_municipality, 7: regional.votes_by_municipality_zone,
    8: regional.votes_by_zone, 9: regional.votes_by_section,
}


@pytest.mark.parametrize("level", sorted(LEVEL_JOBS))
def test_levels(spark, sf001, level):
    assert_same(LEVEL_JOBS[level](spark, sf001), sf001, regional.VOTES_BY_LEVEL_SQL[level])


def test_all_levels_and_law(spark, odd):
    df = regional.all_levels(spark, odd)
    assert_same(df, odd, regional.VOTES_ALL_LEVELS_SQL)
    totals = {r["NIVEL"]: r["t"] for r in df.groupBy("NIVEL").agg({"QTDE_VOTOS": "sum"})
              .withColumnRenamed("sum(QTDE_VOTOS)", "t").collect()}
    assert len(set(totals.values())) == 1 and len(totals) == 9


def test_scans(spark, sf001):
    assert_same(regional.single_state_votes(spark, sf001), sf001, regional.SINGLE_STATE_VOTES_SQL)
    assert_same(regional.slice_votes_scan(spark, sf001), sf001, regional.SLICE_VOTES_SCAN_SQL)
    assert_same(regional.slice_candidates_scan(spark, sf001), sf001, regional.SLICE_CANDIDATES_SCAN_SQL)
    assert_same(regional.slice_coalitions_scan(spark, sf001), sf001, regional.SLICE_COALITIONS_SCAN_SQL)
    assert_same(regional.multi_office_votes_scan(spark, sf001), sf001, regional.MULTI_OFFICE_VOTES_SCAN_SQL)
    assert_same(regional.calendar_valid_slices(spark, sf001), sf001, regional.CALENDAR_VALID_SLICES_SQL)


def test_calendar_rejects_unknown_office(spark, sf001):
    with pytest.raises(ValueError):
        regional.calendar_valid_slices(spark, sf001, offices=(2,))
