"""Test that every query with reference SQL matches it exactly, on both typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tunehouse import definitions
from tunehouse.catalog import discover_queries

QUERIES = discover_queries()

# Maps queries with columns SQL cannot reproduce, such as generated IDs, to reference SQL for their other columns.
PARTIAL_REFERENCE_SQL = {
    "load_errors": "line_faults",
    "songplay_export": "songplay_rows",
    "songplay_fact": "songplay_rows",
    "songplay_incremental": "appended_plays",
    "staging_layout": "staging_keys",
    "table_compaction": "compacted_rows",
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures for the selected test cases, run concurrently because small inputs leave most cores idle."""

    def run_query(name, data):
        result_df = QUERIES[name](spark, data_dirs[data])
        # Collect via Arrow because ``collect`` can silently return partial results while other threads are running.
        return result_df.dtypes, result_df.toArrow().to_pylist()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["medium", "odd"])
@pytest.mark.parametrize(
    "name", [*filter(definitions.is_defined, QUERIES), *PARTIAL_REFERENCE_SQL]
)
def test_query_matches_reference_sql(results, data_dirs, name, data):
    actual_dtypes, actual_rows = results[name, data].result()
    expected_dtypes, expected_rows = run_sql(
        definitions.build_sql_statement(PARTIAL_REFERENCE_SQL.get(name, name)),
        data_dirs[data],
    )

    if name in PARTIAL_REFERENCE_SQL:
        actual_dtypes = [field for field in actual_dtypes if field in expected_dtypes]
    assert actual_dtypes == expected_dtypes
    assert_same_rows(
        [[row[column] for column, _ in actual_dtypes] for row in actual_rows],
        expected_rows,
    )
    assert expected_rows, "the input gives the comparison nothing to compare"
