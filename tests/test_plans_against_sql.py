"""Verify that each plan with a reference SQL query matches its result exactly."""

import pytest

from rillwork.plans.catalog import get_all_plans
from tests.hostile import write_adversarial_tables
from tests.support import assert_matches_sql, expected_sql, write_tables

PLANS = get_all_plans()
PLANS_WITH_SQL = [name for name in PLANS if expected_sql(name)]

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def hostile(spark, tmp_path_factory):
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_on_recorded_tables(spark, recorded, name):
    assert_matches_sql(PLANS[name](spark, recorded), recorded, expected_sql(name))


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_on_adversarial_tables_in_non_utc_time_zone(spark, hostile, tiny_blocks, name):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_matches_sql(PLANS[name](spark, hostile), hostile, expected_sql(name))


@pytest.mark.parametrize("name", PLANS)
def test_on_empty_tables(spark, empty, name):
    result_df = PLANS[name](spark, empty)
    if name in PLANS_WITH_SQL:
        assert_matches_sql(result_df, empty, expected_sql(name))
    else:
        assert result_df.collect() == []
