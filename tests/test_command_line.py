"""End-to-end CLI tests, from input folders to published results."""

from pathlib import Path

import pytest

from snaplens.cli import main
from snaplens.errors import MissingInputError
from snaplens.sources.folders import read_csv_editions, read_raw_folders
from tests.builders import delimited_bytes, read_csv_file, workbook
from tests.comparing import assert_rows

EARLIER_ROWS = [
    ["Name", "Year", "Processor Generation"],
    ["Alba", "2024", "AMD Korvin"],
    ['The "big",\none', "2024", "AMD"],
]
LATER_ROWS = [
    ["PROCESSOR_GENERATION", "Power (kW)", "Year", "Name"],
    ["AMD Korvin", "N/A", "2024.0", "Alba"],
    ["AMD", "7", "2025", "Cora"],
]
TRANSITIONS = [(2024, 2, 1, 0, 1, -1), (2025, 0, 1, 1, 0, 1)]


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "lists"
    path.mkdir()
    (path / "list 1999+ [a] 100%.csv").write_bytes(
        b"\xef\xbb\xbf" + delimited_bytes(EARLIER_ROWS)
    )
    (path / "notes.txt").write_text("not a list")
    return path


def transitions(workspace):
    published = workspace["year_tables"].current().read("edition_transitions")
    return published.where("previous_source_csv = 'list 1999+ [a] 100%.csv'").select(
        published.columns[-6:]
    )


def test_run_all(folder, workspace, capsys):
    (folder / "list_202511.xlsx").write_bytes(workbook(LATER_ROWS))
    main(
        [
            "run-all",
            str(folder),
            "--output-dir",
            workspace.folder,
            "--anchor-year",
            "2026",
        ]
    )
    assert "list_202511.csv" in capsys.readouterr().out
    assert_rows(transitions(workspace), TRANSITIONS)

    main(["export", workspace.folder])
    (manifest,) = Path(workspace.folder).rglob("feed_id=1/file_label=manifest/*.csv")
    assert [row[2] for row in read_csv_file(manifest)] == ["amd_server_count", "2", "2"]


def test_analyse(folder, workspace, monkeypatch):
    (folder / "list_202511.TSV").write_bytes(delimited_bytes(LATER_ROWS, "\t"))
    main(
        [
            "analyse",
            str(folder),
            "--output-dir",
            workspace.folder,
            "--anchor-year",
            "2026",
        ]
    )
    assert_rows(transitions(workspace), TRANSITIONS)
    cohort_rows = (
        workspace["cohort"].current().read("rows").select("system_name", "power_kw")
    )
    assert_rows(
        cohort_rows,
        [("Alba", None), ('The "big",\none', None), ("Alba", None), ("Cora", "7")],
    )

    monkeypatch.setattr(
        "snaplens.cli.read_csv_editions",
        lambda *_, **__: pytest.fail("rows were parsed again"),
    )
    main(
        [
            "analyse",
            str(folder),
            "--output-dir",
            workspace.folder,
            "--anchor-year",
            "2026",
        ]
    )
    (folder / "undated.csv").write_text("Name")
    with pytest.raises(SystemExit, match="year_built column: undated.csv"):
        main(["analyse", str(folder), "--output-dir", workspace.folder, "--strict"])

    main(["export", workspace.folder])
    export = workspace["results_csv"].current()
    assert_rows(export.read("cohort").select("system_name", "power_kw"), cohort_rows)
    assert_rows(
        export.read("cohort_growth"),
        workspace["report"].current().read("cohort_growth"),
    )
    assert workspace["result_files"].current().read("files").count() == 6


def test_split_file_preserves_row_order(spark, tmp_path):
    (tmp_path / "long.csv").write_bytes(
        delimited_bytes([["Rank"], *[[number] for number in range(3_000)]])
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    try:
        rows = read_csv_editions(spark, str(tmp_path)).rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(
        rows.select("row_id", "server_key", "list_rank"),
        [(number, str(number), str(number)) for number in range(3_000)],
    )


def test_reads_long_header_and_underscore_prefixed_file_name(spark, tmp_path):
    content = delimited_bytes(
        [["é" * 150_000, "Year", "Accelerator"], ["x", "2024", "MI250X"]]
    )
    (tmp_path / "_x.csv").write_bytes(content)
    rows = read_csv_editions(spark, str(tmp_path)).rows.select(
        "source_csv", "build_year", "cells", "mentions_gpu"
    )
    assert_rows(rows, [("_x.csv", 2024, ["x", "2024", "MI250X"], True)])
    assert_rows(
        read_raw_folders(spark, {1: str(tmp_path)}).select("file_name", "file_bytes"),
        [("_x.csv", content)],
    )


@pytest.mark.parametrize(
    ("name", "complaint"),
    [("b.xlsx", "converted first: b.xlsx"), ("b.csv", "header: b.csv")],
)
def test_invalid_edition_file_raises(spark, folder, name, complaint):
    # Synthetic bytes that are neither a workbook nor valid UTF-8.
    (folder / name).write_bytes(b"Na\xffme\n1")
    with pytest.raises(ValueError, match=complaint):
        read_csv_editions(spark, str(folder))


def test_missing_folder_and_conflicting_file_names(spark, folder, workspace):
    assert read_raw_folders(spark, {1: str(folder / "missing")}).isEmpty()
    with pytest.raises(SystemExit, match="no csv, tsv, xlsx or xls file"):
        main(["run-all", str(folder / "missing"), "--output-dir", workspace.folder])
    with pytest.raises(MissingInputError):
        read_csv_editions(spark, str(folder / "missing"))
    (folder / "list 1999+ [a] 100%.tsv").write_text("Name")
    with pytest.raises(ValueError, match="differ only in their suffix"):
        read_csv_editions(spark, str(folder))


def test_query_and_list(sample_dir, workspace, tmp_path, capsys):
    main(
        [
            "query",
            "top_countries",
            sample_dir,
            "--anchor-year",
            "2024",
            "--output-dir",
            workspace.folder,
            "--format",
            "csv",
        ]
    )
    (result_path,) = tmp_path.rglob("part-*.csv")
    header, *rows = read_csv_file(result_path)
    assert (header, len(rows)) == (
        ["place", "country", "server_count", "source_csv"],
        10,
    )
    with pytest.raises(SystemExit, match="does not take force"):
        main(["query", "top_countries", sample_dir, "--force"])

    main(["list"])
    assert "\ntop_countries: The ten countries" in capsys.readouterr().out
