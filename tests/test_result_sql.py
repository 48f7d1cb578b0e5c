"""Every job that has result SQL matches it, on the smallest tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from attrition.plans import jobs
from attrition.plans.result_sql import RESULT_SQL
from tests.conftest import duck
from tests.helpers import canon, diff

NAMES = sorted(RESULT_SQL)


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    res = duck(folder).execute(RESULT_SQL[name])
    want = res.fetchall()
    assert df.columns == [d[0] for d in res.description], name
    assert canon(got) == canon(want), (name, diff(got, want))


@pytest.mark.parametrize("name", NAMES)
def test_smallest_tables(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd, name):
    _check(spark, odd, name)
