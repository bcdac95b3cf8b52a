"""Every job with reference SQL returns exactly the SQL's rows on the small and odd tables."""

import pytest

from catfold.plans import corpus, insights, members, models, posts, reference_sql, scores, weekly
from catfold.streaming import jobs as streaming
from tests.compare import diff, duck

JOBS = {}
for module in (weekly, posts, scores, members, corpus, insights, models, streaming):
    for name in reference_sql.ALL:
        if hasattr(module, name) and getattr(module, name).__module__ == module.__name__:
            JOBS[name] = getattr(module, name)

NAMES = sorted(reference_sql.ALL)


def test_every_statement_has_a_job():
    assert set(NAMES) == set(JOBS)


@pytest.fixture(scope="module")
def duck_small(small):
    return duck(small)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small, duck_small, name):
    df = JOBS[name](spark, small)
    cur = duck_small.execute(reference_sql.ALL[name])
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in cur.description]
    assert diff(df.collect(), cur.fetchall()) == ""


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd, duck_odd, name):
    df = JOBS[name](spark, odd)
    assert diff(df.collect(), duck_odd.execute(reference_sql.ALL[name]).fetchall()) == ""
