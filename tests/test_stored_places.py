"""Headers are matched to roles only once, during file conversion. All files are synthetic."""

import pytest

from snaplens.functions.headers import ROLES, HeaderMatcher
from snaplens.operators import layouts
from snaplens.plans import conversion
from snaplens.queries.phases import run_all_from_raw_files
from tests.builders import append_part_file, raw_file, table
from tests.comparing import assert_rows

CONTENT = b"System ID,Year,Processor Generation\n%d,2024,AMD"
FILES = [raw_file(number, f"{number}.csv", CONTENT % number) for number in (1, 2)]


def test_downstream_phases_reuse_header_bindings_from_conversion(
    spark, workspace, tmp_path, monkeypatch
):
    files = [*FILES, raw_file(3, "3.csv", b"System ID\n3")]
    append_part_file(tmp_path, "raw_files", files)
    append_part_file(tmp_path, "label_rules", [])
    conversion.convert_files(table(spark, "raw_files", files), workspace)
    monkeypatch.setattr(
        layouts, "header_forms", lambda _: pytest.fail("The headers are searched again")
    )
    result_df = run_all_from_raw_files(spark, str(tmp_path), workspace.folder)
    assert_rows(result_df, [(1, "1.csv", "2.csv", 2024, 1, 1, 1, 1, 0)])
    assert_rows(
        workspace["feed_editions"].current().read("set_aside"),
        [(3, 1, "3.csv", "no_year_column")],
    )


def test_stored_column_indices_are_invalidated_when_header_matchers_change(
    spark, workspace
):
    files_df = table(spark, "raw_files", FILES)
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(ROLES, "year_built", [HeaderMatcher("built")])
        patch.setattr(conversion, "PLACES_VERSION", "earlier")
        conversion.convert_files(files_df, workspace)
    assert_rows(
        conversion.load_feed_panel(workspace).rows.select("server_key", "build_year"),
        [("1", 2024), ("2", 2024)],
    )
    assert_rows(
        conversion.convert_files(files_df, workspace).read("files").select("stored_in"),
        [(2,), (2,)],
    )
