"""Check that every catalog query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.messy import write_messy_tables
from turnmeter import plain_sql
from turnmeter.catalog import QUERIES

QUERIES_WITH_SQL = sorted(filter(plain_sql.has_statement, QUERIES))


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    messy_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(messy_dir, seed=1)
    return {"sample": str(data_root / "sf0.01"), "messy": str(messy_dir)}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield futures for the selected cases, run concurrently because one small query leaves most cores idle."""

    def run_query(tables: str, name: str):
        result_df = QUERIES[name](spark, folders[tables])
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_query_matches_reference_sql(tables, name, folders, results):
    columns, rows = results[tables, name].result()
    expected_columns, expected_rows = run_sql(
        folders[tables], plain_sql.load_statement(name)
    )
    assert expected_rows, "the tables give this query nothing to be compared on"
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
