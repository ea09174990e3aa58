"""Every query with a SQL statement matches DuckDB's result for that statement and uses a scalable plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from snaplens.cli import discover_queries
from snaplens.queries.sql import get_sql_statements
from tests.comparing import assert_matches_sql
from tests.plan_guard import inspected_actions, plan_faults

STATEMENTS = get_sql_statements()
# One edition in the rough dataset has no year column, which would fail this job in strict mode.
OPTIONS = {"build_year_tables": {"strict": False}}


def check(spark, data_dir, name):
    with plan_faults() as violations:
        result_df = discover_queries()[name](spark, data_dir, **OPTIONS.get(name, {}))
        assert_matches_sql(result_df, data_dir, STATEMENTS[name])
    assert not violations, "\n".join(
        f"{violation}: {plan}" for violation, plan in violations.items()
    )


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, rough_dir):
    """Yield futures for the selected checks, run concurrently because one small query leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "rough": rough_dir}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    with inspected_actions():
        yield {
            (case["tables"], case["name"]): pool.submit(
                check, spark, data_dirs[case["tables"]], case["name"]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "rough"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_statement(checks, tables, name):
    checks[tables, name].result()
