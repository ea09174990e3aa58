"""Tests that queries return empty results or zeros given one empty edition, no rules and no readable files."""

import pytest

from snaplens.cli import discover_queries
from snaplens.queries.phases import run_all_from_raw_files
from snaplens.queries.sql import get_sql_statements
from snaplens.sources.tables import CELL_COLUMNS, SCHEMAS
from tests.builders import append_part_file, edition, raw_file
from tests.comparing import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    rows_by_table = {
        "editions": [edition("only.csv", CELL_COLUMNS, list_name="eco")],
        "raw_files": [raw_file(1, "a.xls", b"")],
    }
    for table_name in SCHEMAS:
        append_part_file(folder, table_name, rows_by_table.get(table_name, []))
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "accelerator_share_growth",
        "build_year_window",
        "custom_classifier_counts",
        "custom_cohort_counts",
        "export_editions_csv",
        "link_system_identities",
        "rule_coverage_audit",
        "stream_edition_churn",
        "upsert_system_registry",
    ],
)
def test_query_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        discover_queries()[name](spark, empty_dir),
        empty_dir,
        get_sql_statements()[name],
    )


def test_run_all_returns_no_rows_when_every_file_is_rejected(
    spark, empty_dir, workspace
):
    assert_rows(run_all_from_raw_files(spark, empty_dir, workspace.folder), [])
    assert_rows(
        workspace["feed_editions"].current().read("set_aside"),
        [(1, 1, "a.xls", "unsupported")],
    )
