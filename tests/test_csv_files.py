"""Tests that CSV output starts with the header and preserves row order, even when pre-write sorts spill."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snaplens import YearWindow
from snaplens.errors import StaleInputError
from snaplens.plans.cohort_phase import build_cohort
from snaplens.plans.conversion import convert_files
from snaplens.plans.exports import export_cohort_files, export_editions
from snaplens.plans.result_files import publish_result_files, read_result_files
from snaplens.plans.year_phase import build_year_tables
from snaplens.session import run_concurrently
from snaplens.sources.csv_files import apply_layouts
from snaplens.sources.scratch import as_table, local_copy
from snaplens.sources.tables import CELL_COLUMNS
from tests.builders import (
    amd,
    delimited_bytes,
    edition,
    intel,
    make_panel,
    raw_file,
    read_csv_file,
    table,
)
from tests.comparing import assert_rows
from tests.plan_guard import no_file_by_file_steps

NAMES = [f"n{number * 7919 % 1500}" for number in range(1500)]


@pytest.fixture
def spilling(spark):
    """Force every sort to spill after 100 rows. The threshold must be set on the running executor, not the session."""
    executor_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    executor_conf.set(key, "100")
    yield
    executor_conf.remove(key)


def read_single_csv(csv_path):
    (path,) = Path(csv_path).iterdir()
    assert path.suffix == ".csv"
    return read_csv_file(path)


def result_files(panel, workspace, anchor_year=2026):
    build_cohort(panel, workspace)
    build_year_tables(workspace, YearWindow(anchor_year))
    release = publish_result_files(workspace)
    files = {
        label: read_single_csv(path) for label, path in release.read("files").collect()
    }
    records = [
        (label, record_no, record)
        for label, content in files.items()
        for record_no, record in enumerate(content)
    ]
    assert_rows(read_result_files(release), records)
    return files


def test_converted_and_cohort_files_preserve_row_order(spark, workspace, spilling):
    rows = [["Name", "Processor Generation"], *[[name, "AMD"] for name in NAMES]]
    files = table(
        spark,
        "raw_files",
        [
            raw_file(file_id, f"{file_id}.csv", delimited_bytes(rows))
            for file_id in range(2)
        ],
    )
    assert [
        read_single_csv(row.csv_path)
        for row in convert_files(files, workspace).read("files").collect()
    ] == [rows, rows]
    for row in export_cohort_files(files, workspace).read("manifest").collect():
        assert [record[:2] for record in read_single_csv(row.csv_path)] == rows


def test_exported_editions_preserve_row_order(spark, workspace, spilling):
    panel = make_panel(
        spark, {file: [{"list_rank": name} for name in NAMES] for file in ("a", "b")}
    )
    for row in export_editions(panel, workspace).read("editions").collect():
        parts = [read_csv_file(path) for path in sorted(Path(row.csv_path).iterdir())]
        assert all(part[0] == list(CELL_COLUMNS) for part in parts)
        assert [record[0] for part in parts for record in part[1:]] == NAMES


def test_apply_layouts_selects_correct_cells_in_concurrent_jobs(spark):
    columns = list(CELL_COLUMNS)
    rows = spark.range(4_000).selectExpr(
        "id", "id AS row_id", *[f"'{name}' AS {name}" for name in columns]
    )
    layouts = local_copy(spark.range(4_000).withColumn("header", F.lit(columns[::-1])))
    table_rows = apply_layouts(as_table(rows), columns, layouts, ["id"])
    assert (
        run_concurrently(
            spark, [table_rows.where("cells <> header").count for _ in range(16)]
        )
        == [0] * 16
    )


def test_result_files_preserve_row_order(spark, workspace, spilling):
    files = result_files(
        make_panel(spark, {"a": [amd(name, list_rank=name) for name in NAMES]}),
        workspace,
    )
    for label in ("cohort/a", "latest_systems"):
        assert [record[0] for record in files[label]] == ["list_rank", *NAMES]


def test_result_files_use_per_edition_columns_and_are_fully_replaced(spark, workspace):
    def make_edition(name, *extra_columns):
        return edition(
            name,
            set(CELL_COLUMNS)
            - {"year_built", "processor_generation", "system_id", *extra_columns},
        )

    special_chars = ' "N/A",\r\n\\é '
    old = "z 2023%.csv"
    new = "b_2024.csv"
    empty = "a.csv"
    rows = {
        old: [amd(1, computer=special_chars, site="hidden")],
        new: [amd(2, 2019), intel(3), amd(1, system_name="NA")],
    }
    panel = make_panel(
        spark,
        rows,
        make_edition(old, "computer"),
        make_edition(new, "system_name", "computer"),
        make_edition(empty),
    )
    shared_header = "year_built|processor_generation|source_file|source_list|system_id"
    header = f"system_name|{shared_header}|computer"
    recent_row = f"NA|2024|AMD Korvin|{new}|2024|1|"
    files = result_files(panel, workspace)
    assert {
        label: list(map("|".join, content)) for label, content in files.items()
    } == {
        f"cohort/{empty}": [shared_header],
        f"cohort/{old}": [
            f"computer|{shared_header}",
            f"{special_chars}|2024|AMD Korvin|{old}|2023|1",
        ],
        f"cohort/{new}": [header, f"|2019|AMD Korvin|{new}|2024|2|", recent_row],
        "latest_systems": [header, recent_row],
        "manifest": [
            "source_csv|amd_csv|amd_server_count",
            *(
                "a.csv|a_amd.csv|0",
                f"{new}|b_2024_amd.csv|2",
                f"{old}|z 2023%_amd.csv|1",
            ),
        ],
        "edition_build_year_counts": [
            "source_csv|list_edition|build_year|server_count",
            *(f"{old}|202300|2024|1", f"{new}|202400|2024|1"),
        ],
        "edition_transitions": [
            "previous_source_csv|current_source_csv|build_year|previous_count|current_count|added|dropped|net_change",
            *(f"{empty}|{old}|2024|0|1|1|0|1", f"{old}|{new}|2024|1|1|0|0|0"),
        ],
    }

    updated_panel = make_panel(spark, {old: rows[old]})
    build_cohort(updated_panel, workspace)
    with pytest.raises(StaleInputError):
        publish_result_files(workspace)
    files = result_files(updated_panel, workspace, anchor_year=2040)
    header_only_sizes = {
        "latest_systems": 1,
        "edition_build_year_counts": 1,
        "edition_transitions": 1,
    }
    assert {label: len(content) for label, content in files.items()} == {
        f"cohort/{old}": 2,
        "manifest": 2,
        **header_only_sizes,
    }


def test_tasks_write_complete_cohort_files_from_multiple_arrow_batches(
    spark, workspace
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    header = ["Name", "Processor Generation"]
    rows = [[name, "AMD"] for name in NAMES[:50]]
    files = [
        raw_file(1, "a.csv", delimited_bytes([header, *rows])),
        raw_file(2, "b.csv", delimited_bytes([header, ["n", "Xeon"]])),
    ]
    with no_file_by_file_steps():
        manifest = (
            export_cohort_files(table(session, "raw_files", files), workspace)
            .read("manifest")
            .collect()
        )
    header += ["source_file", "source_list"]
    expected = {
        "a_amd.csv": [header, *[[*row, "a.csv", "a"] for row in rows]],
        "b_amd.csv": [header],
    }
    assert {row.amd_csv: read_single_csv(row.csv_path) for row in manifest} == expected
