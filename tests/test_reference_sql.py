"""Every pipeline table and report equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from clinmart import jobs, sql
from tests._compare import assert_same_rows, duck_rows, to_pandas

# Columns holding engine-specific hash values rather than comparable data.
ENGINE_SPECIFIC = {"silver_hospital": ("hospital_id",), "dim_hospital": ("hospital_id",)}
ORDERED = {"metric_daily_health_trends", "daily_trends_by_day"}


@pytest.mark.parametrize("name", [n for n in sql.names() if hasattr(jobs, n)])
def test_matches_reference_sql(spark, duck, sf001, name):
    actual = to_pandas(getattr(jobs, name)(spark, sf001))
    expected = duck_rows(duck, sql.standalone(name))
    assert_same_rows(actual, expected, ignore=ENGINE_SPECIFIC.get(name, ()), ordered=name in ORDERED)
