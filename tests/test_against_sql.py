"""Test every query that has a SQL equivalent against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rateio.queries import sql
from rateio.queries.catalog import all_queries
from tests import awkward
from tests.helpers import assert_matches_sql, write_tables

QUERIES = all_queries()

# Names of the queries to compare on each dataset.
CASES = {
    "awkward": list(filter(sql.has_statement, QUERIES)),
    "sample": [
        "assign_contracts",
        "split_reports",
        "monthly_ledger",
        "near_duplicate_reports",
    ],
    "no_reports": [
        "split_reports",
        "split_by_contract",
        "unused_mapping_keys",
        "stream_monthly_totals",
    ],
}


@pytest.fixture(scope="module")
def comparisons(spark, awkward_tables, sample_tables, tmp_path_factory, request):
    """Run the selected comparisons concurrently, since one query on tables this small leaves most cores idle."""
    no_reports = awkward.tables() | {"report_rows": [], "report_uploads": []}
    data_dirs = {
        "awkward": awkward_tables,
        "sample": sample_tables,
        "no_reports": write_tables(tmp_path_factory.mktemp("no_reports"), **no_reports),
    }

    def compare(tables: str, name: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]), data_dirs[tables], name
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "name"),
    [(tables, name) for tables, names in CASES.items() for name in names],
)
def test_query_matches_reference_sql(comparisons, tables, name):
    n_rows = comparisons[tables, name].result()
    assert n_rows > 0 or tables == "no_reports"
