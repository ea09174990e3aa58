"""Data loss in a store is detected, fails downstream phases, and is repaired with minimal recomputation."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snaplens import YearWindow
from snaplens.cli import main
from snaplens.errors import DamagedStoreError
from snaplens.plans import cohort_phase, working_store
from snaplens.plans.cohort_phase import build_cohort, recover_cohort, read_cohort
from snaplens.plans.conversion import (
    convert_files,
    read_converted_blocks,
    require_complete_conversion,
)
from snaplens.plans.year_phase import build_year_tables
from tests.builders import amd, day, intel, make_panel, raw_file, table
from tests.comparing import assert_rows
from tests.plan_guard import no_file_by_file_steps

WINDOW = YearWindow(2026)


def delete_folder(folder: Path) -> None:
    for path in sorted(folder.rglob("*"), reverse=True):
        path.rmdir() if path.is_dir() else path.unlink()
    folder.rmdir()


def file_without_checksum(folder: Path) -> Path:
    """Return the folder's Parquet file after deleting its CRC file, so that edits do not cause a checksum error."""
    next(folder.glob(".*.crc")).unlink()
    return next(folder.glob("*.parquet"))


def test_only_damaged_editions_are_rebuilt(spark, workspace, monkeypatch):
    names = ("cut", "gone", "short", "whole")
    panel = make_panel(
        spark,
        {name: [amd(1), amd(1), amd(2, 2010), amd(3)] for name in names}
        | {"empty": [intel(1)]},
    )
    first_release = build_cohort(panel, workspace)
    expected = read_cohort(first_release).rows.collect()
    folder = Path(first_release.path("rows"))
    build_year_tables(workspace, WINDOW)

    # Simulate three failures: a missing partition, a truncated file and missing rows.
    delete_folder(folder / "source_csv=gone")
    file_without_checksum(folder / "source_csv=cut").write_bytes(b"PAR1")
    incomplete_file = file_without_checksum(folder / "source_csv=short")
    pq.write_table(pq.ParquetFile(incomplete_file).read()[:2], incomplete_file)
    with pytest.raises(DamagedStoreError, match="editions: cut, gone, short$"):
        build_year_tables(workspace, WINDOW)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(cohort_phase, "manifest", None)
        recover_cohort(panel, workspace, WINDOW)
    with pytest.raises(SystemExit, match="cut, gone, short"):
        main(["audit", workspace.folder])

    audit_findings = {
        "cut": (0, "lost"),
        "gone": (0, "lost"),
        "short": (2, "incomplete"),
        "whole": (3, "sound"),
    }
    expected_report = [
        (name, 3, *finding, 3, 2) for name, finding in audit_findings.items()
    ] + [("empty", 0, 0, "sound", 0, 0)]
    assert_rows(
        recover_cohort(panel, workspace, WINDOW).read("report"), expected_report
    )
    recovered_release = workspace["cohort"].current()
    assert_rows(read_cohort(recovered_release).rows, expected)
    assert_rows(recovered_release.read("manifest"), first_release.read("manifest"))
    assert_rows(
        recovered_release.read("editions").where("stored_in = 1").select("source_csv"),
        [("whole",), ("empty",)],
    )
    assert build_year_tables(workspace, WINDOW).read("latest_systems").count() == 2

    unreadable_panel = panel.where(F.isnull(F.raise_error("The listings were read")))
    assert_rows(
        recover_cohort(unreadable_panel, workspace, WINDOW)
        .read("report")
        .select("state")
        .distinct(),
        [("sound",)],
    )
    assert workspace["cohort"].current().token == recovered_release.token


@pytest.mark.parametrize("name", ["rows", "editions", "manifest"])
def test_missing_or_emptied_table_is_rejected_and_rebuilt(spark, workspace, name):
    panel = make_panel(spark, {"a": [amd(1)], "b": []})
    folder = Path(build_cohort(panel, workspace).path(name))
    delete_folder(folder)
    if name != "rows":
        folder.mkdir()
    with pytest.raises(DamagedStoreError):
        build_year_tables(workspace, WINDOW)
    rebuilt_release = build_cohort(panel, workspace)
    assert_rows(
        read_cohort(rebuilt_release).rows.select("source_csv", "server_key"),
        [("a", "1")],
    )
    assert_rows(
        rebuilt_release.read("manifest").select("amd_server_count"), [(1,), (0,)]
    )


def test_only_files_with_missing_blocks_are_reconverted(spark, workspace):
    files_df = table(
        spark,
        "raw_files",
        [raw_file(1, "a.csv", b"x\n1"), raw_file(2, "b.csv", b"x,y\n2,3")],
    )
    delete_folder(Path(convert_files(files_df, workspace).path("blocks"), "width=2"))
    with pytest.raises(DamagedStoreError, match="again: 1/b.csv$"):
        require_complete_conversion(workspace)
    release = convert_files(files_df, workspace)
    require_complete_conversion(workspace)
    assert_rows(release.read("files").select("file_id", "stored_in"), [(1, 1), (2, 2)])
    assert_rows(
        read_converted_blocks(release).select("rows"), [([["1"]],), ([["2", "3"]],)]
    )


def test_repair_decodes_only_files_that_need_rewriting(spark, workspace, monkeypatch):
    def decode_spy(raw_files_df, selected_df):
        decoded_file_ids.append(sorted(row.file_id for row in selected_df.collect()))
        return original_decode(raw_files_df, selected_df)

    decoded_file_ids = []
    original_decode = working_store.decode
    monkeypatch.setattr(working_store, "decode", decode_spy)
    content = b"Name,Processor Generation\nA,AMD"
    # The third file is intentionally corrupt.
    files = [
        raw_file(1, "a.csv", content),
        raw_file(2, "b.csv", content),
        raw_file(3, "c.csv", b"\xff"),
    ]
    files = table(spark, "raw_files", files)
    working_files = [
        {"feed_id": 1, "output_path": path, "modified_at": day(1)}
        for path in ("csv/a.csv", "cohort/a_amd.csv")
    ]
    working_store.bootstrap_store(
        files, table(spark, "working_files", working_files), workspace
    )
    working_store.repair_outputs(files, workspace)
    rerun_release = working_store.repair_outputs(files, workspace)
    assert decoded_file_ids == [[1], [2, 3]]
    assert_rows(rerun_release.read("outputs").select("action"), [("kept",)] * 4)
    assert_rows(
        rerun_release.read("manifest"),
        [(1, "a.csv", "a_amd.csv", 1), (1, "b.csv", "b_amd.csv", 1)],
    )


def test_conversion_writes_and_detects_missing_files_on_executors(spark, workspace):
    files_df = table(
        spark,
        "raw_files",
        [raw_file(1, "a.csv", b"x\n1"), raw_file(2, "b.csv", b"x,y\n2,")],
    )
    with no_file_by_file_steps():
        delete_folder(Path(convert_files(files_df, workspace).path("csv"), "width=2"))
        log_rows = convert_files(files_df, workspace).read("files").collect()
    written_files = [
        (row.stored_in, path.read_text())
        for row in log_rows
        for path in Path(row.csv_path).iterdir()
    ]
    assert_rows(written_files, [(1, '"x"\n"1"\n'), (2, '"x","y"\n"2",""\n')])
