"""Every job that has expected-result SQL returns the rows DuckDB computes from it."""

import os

import pytest

from marketflow.plans import jobs, sinks
from marketflow.plans.expected_sql import SQL_DIR, expected_sql
from marketflow.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows

SQL = expected_sql()


def job(name):
    for module in (sinks, stream_jobs, jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, sf001, name):
    assert_same_rows(job(name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(name)(spark, odd), odd, SQL[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_news_matches_expected_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = sinks.fact_news_build(spark, root).drop("news_key", "stock_key")  # only hashing can give these
    assert_same_rows(found, root, (SQL_DIR / "without_keys" / "fact_news_build.sql").read_text())
