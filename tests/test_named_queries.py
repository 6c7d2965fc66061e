"""Validate every query that has a SQL equivalent against DuckDB."""

import re
from pathlib import Path

import pytest

from ridemart.plans import discover_queries, sql
from tests.support import assert_matches_sql

QUERIES = discover_queries()
STATEMENTS = sql.build_statements()

# The queries that the dashboard depends on are also checked on the larger sample dataset.
CORE_QUERY_NAMES = [
    "clean_trips",
    "cleaning_funnel",
    "conform_mixed_exports",
    "dashboard_bundle",
    "payment_summary",
    "revenue_summary",
    "top_pickup_zones",
    "trips_per_hour",
    "warehouse_full_refresh",
]


def test_every_sql_statement_has_matching_query():
    assert set(STATEMENTS) <= set(QUERIES)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        QUERIES
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_on_edge_cases(spark, town, name):
    assert_matches_sql(QUERIES[name](spark, town.folder), STATEMENTS[name], town.folder)
