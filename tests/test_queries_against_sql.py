"""Compare each query with its reference SQL on realistic, edge-case and empty datasets."""

from importlib import import_module
from inspect import getmembers, isfunction

import pytest

from tallyhouse.errors import GateFailure
from tests.comparing import assert_matches_sql

# These queries have no exact expected result; other tests check their bounds.
QUERIES_WITHOUT_SQL = {
    "approx_active_customers",
    "approx_amount_percentiles",
    "approx_rolling_customers",
    "audit_sample",
    "frequent_staging_keys",
    "merchant_name_resolution",
}


def _queries_with_sql():
    """Yield each function in a package's `queries` with the matching constant in its `sql`."""
    for package in ("operators", "plans", "quality", "insights", "risk", "matching"):
        queries = import_module(f"tallyhouse.{package}.queries")
        sql = import_module(f"tallyhouse.{package}.sql")
        for name, query in getmembers(queries, isfunction):
            if query.__module__ == queries.__name__ and name not in QUERIES_WITHOUT_SQL:
                yield pytest.param(query, getattr(sql, name.upper()), id=name)


pytestmark = pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))


def test_matches_sql_on_realistic_tables(spark, data_root, query, sql):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.usefixtures("no_broadcasts")
def test_matches_sql_on_edge_cases_without_broadcast(
    spark, configure, awkward_extract, query, sql
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    assert_matches_sql(query(spark, awkward_extract), sql, awkward_extract)


def test_matches_sql_or_fails_quality_gate_on_empty_tables(
    spark, empty_extract, query, sql
):
    if query.__name__ in ("transform_job", "analytics_job"):
        with pytest.raises(GateFailure):
            query(spark, empty_extract)
    else:
        assert_matches_sql(query(spark, empty_extract), sql, empty_extract)
