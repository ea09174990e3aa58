"""Tests for block-level cohort filtering and export, using synthetic files."""

from pathlib import Path

import pytest

from snaplens.operators import lookup
from snaplens.plans.exports import build_cohort_blocks, export_cohort_files
from snaplens.sources.decoding import BLOCK_ROWS
from snaplens.sources.file_system import FileSystem
from snaplens.sources.raw_files import decode_valid_blocks
from tests.builders import delimited_bytes, raw_file, read_csv_file, table
from tests.comparing import assert_rows

HEADER = ["Name", "Processor Generation", "Note"]
# The first block has no cohort rows, and the third contains only duplicates.
NAME_CPU_ROWS = [
    *[(f"n{number}", "Xeon") for number in range(BLOCK_ROWS)],
    *[(f"n{number % 7}", "AMD") for number in range(2 * BLOCK_ROWS)],
    *[(name, "AMD") for name in ("n3", "last", "last")],
]
MULTI_BLOCK_CSV = delimited_bytes(
    [HEADER, *[[*cells, number] for number, cells in enumerate(NAME_CPU_ROWS)]]
)


def test_cohort_rows_stay_in_their_original_blocks(spark):
    blocks = build_cohort_blocks(
        decode_valid_blocks(
            table(spark, "raw_files", [raw_file(1, "a.csv", MULTI_BLOCK_CSV)])
        )
    )
    expected_sizes = [
        (block_index * BLOCK_ROWS, size)
        for block_index, size in enumerate([0, 7, 0, 1])
    ]
    assert_rows(blocks.selectExpr("first_row_no", "size(rows)"), expected_sizes)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_export_deduplicates_systems_across_blocks(
    spark, workspace, monkeypatch, is_mounted
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 20)
    if not is_mounted:
        monkeypatch.setattr(FileSystem, "mounted_path", lambda *_: None)
    release = export_cohort_files(
        table(spark, "raw_files", [raw_file(1, "a.csv", MULTI_BLOCK_CSV)]), workspace
    )
    (path,) = Path(release.read("manifest").first().csv_path).iterdir()
    first_occurrences = [*range(BLOCK_ROWS, BLOCK_ROWS + 7), 3 * BLOCK_ROWS + 1]
    header = [*HEADER[:2], "source_file", "source_list", "Note"]
    assert read_csv_file(path) == [
        header,
        *[
            [*NAME_CPU_ROWS[row_no], "a.csv", "a", str(row_no)]
            for row_no in first_occurrences
        ],
    ]


def test_manifest_counts_distinct_systems_for_each_key_type(spark, workspace):
    contents = [
        b"System ID,Processor Generation\n7,AMD\n7.0,amd\n,AMD\nN/A,AMD",
        b"Name,Site ID,Processor Generation\nash,1,AMD\nash,1.0,AMD\nash,2,AMD\n,2,AMD",
        b"Name,Processor Generation\nash,AMD\nash,AMD\nelm,AMD64",
        b"Processor Generation" + b"\nAMD" * (BLOCK_ROWS + 1),
        b"Name\nAMD",
    ]
    files = [
        raw_file(file_id, f"{file_id}.csv", content)
        for file_id, content in enumerate(contents)
    ]
    manifest = export_cohort_files(
        table(spark, "raw_files", [*files, files[0]]), workspace
    ).read("manifest")
    assert_rows(
        manifest.select("file_id", "amd_server_count"),
        enumerate([2, 3, 1, BLOCK_ROWS + 1, 0]),
    )
