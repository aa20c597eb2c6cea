"""Property tests: column expressions agree with plain-Python versions on
random text (batches of generated strings, a few Spark jobs per property)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from votestar.functions import cpf_check_ok, cpf_normalize, parse_vote_count, zero_pad

TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789 +-.,eE#NAxÁ")), max_size=16))
BATCH = st.lists(TEXT, min_size=1, max_size=200)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _pad(s):
    if s is None:
        return None
    return s if len(s) >= 12 else s.zfill(12)


def _count(s):
    if s is None:
        return None
    t = s.strip(" ")
    return int(t) if re.fullmatch(r"[0-9]+", t) else None


def _cpf_valid(s):
    n = re.sub(r"[.\-\s]", "", s)
    if not re.fullmatch(r"[0-9]{11}", n) or len(set(n)) == 1:
        return False
    d = [int(c) for c in n]
    r1 = (sum(d[i] * (10 - i) for i in range(9)) * 10) % 11 % 10
    r2 = (sum(d[i] * (11 - i) for i in range(10)) * 10) % 11 % 10
    return r1 == d[9] and r2 == d[10]


@SETTINGS
@given(values=BATCH)
def test_padding_matches_zfill(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    assert [r[0] for r in df.select(zero_pad("t")).collect()] == [_pad(v) for v in values]


@SETTINGS
@given(values=BATCH)
def test_count_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "QTDE_VOTOS string")
    got = [r[0] for r in df.select(parse_vote_count()).collect()]
    assert got == [c if c is None or c < 2 ** 63 else None for c in map(_count, values)]


CPF = st.one_of(st.text(alphabet=st.sampled_from(list("0123456789.- ")), min_size=9, max_size=16),
                st.integers(0, 10 ** 11 - 1).map(lambda n: f"{n:011d}"))


@SETTINGS
@given(values=st.lists(CPF, min_size=1, max_size=200))
def test_cpf_check_digits(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(cpf_check_ok(cpf_normalize("c"))).collect()]
    assert got == [_cpf_valid(v) for v in values]
