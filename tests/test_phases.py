"""Test the pipeline phases: published outputs, skip conditions and recovery from interruptions."""

from itertools import groupby, pairwise
from pathlib import Path

import pytest

from snaplens import Rule, RulePack, YearWindow
from snaplens.errors import MissingColumnError, MissingInputError, StaleInputError
from snaplens.operators.cohort import SUMMARY_COLUMNS
from snaplens.plans import report_phase
from snaplens.plans.cohort_phase import build_cohort, apply_rule_change, read_cohort
from snaplens.plans.report_phase import REPORT_PAGES, build_report
from snaplens.plans.runs import run_analysis
from snaplens.plans.year_phase import build_year_tables
from snaplens.queries import phases as queries
from snaplens.queries.sql import get_sql_statements
from snaplens.sources.releases import Release
from snaplens.sources.tables import CELL_COLUMNS
from tests.builders import (
    append_part_file,
    amd,
    edition,
    intel,
    make_panel,
    raw_file,
    read_csv_file,
    read_table_rows,
)
from tests.comparing import assert_matches_sql, assert_rows, expected_year_transitions
from tests.plain_files import has, source_files, load_valid_files
from tests.plan_guard import no_file_by_file_steps

WINDOW = YearWindow(2026)
STATEMENTS = get_sql_statements()


def stop(*_, **__):
    raise InterruptedError


def written_editions(release: Release) -> list[str]:
    return sorted(
        path.name.removeprefix("source_csv=")
        for path in Path(release.path("rows")).glob("source_csv=*")
    )


def test_cohort_is_stored_by_edition_with_csv_manifest(spark, workspace):
    release = build_cohort(
        make_panel(spark, {"a.csv": [amd(1), amd(1), amd(2)], "b.csv": [intel(1)]}),
        workspace,
    )
    columns = release.read("rows").columns
    assert tuple(columns[: len(SUMMARY_COLUMNS)]) == SUMMARY_COLUMNS
    assert set(CELL_COLUMNS) < set(columns)
    (manifest_path,) = Path(release.path("manifest")).glob("*.csv")
    header, *rows = read_csv_file(manifest_path)
    assert header == ["source_csv", "amd_csv", "amd_server_count", "total_count"]
    assert sorted(rows) == [
        ["a.csv", "a_amd.csv", "2", "2"],
        ["b.csv", "b_amd.csv", "0", "2"],
    ]


def test_only_changed_editions_are_rewritten(spark, workspace):
    panel = make_panel(
        spark, {"a": [amd(1)], "b": [amd(2)], "c": [amd(3)], "gone": [amd(4)]}
    )
    first_release = build_cohort(panel, workspace)
    assert build_cohort(panel, workspace).token == first_release.token

    rows = {"a": [amd(1)], "b": [amd(5)], "c": [intel(3)], "007": [amd(6)]}
    updated_panel = make_panel(
        spark, rows, edition("b", modified=1), edition("c", modified=1)
    )
    second_release = build_cohort(updated_panel, workspace)
    assert written_editions(second_release) == ["007", "b"]
    stored_df = read_cohort(second_release).rows.select(
        "edition_seq", "source_csv", "server_key"
    )
    assert_rows(stored_df, [(1, "007", "6"), (2, "a", "1"), (3, "b", "5")])
    assert written_editions(build_cohort(updated_panel, workspace, force=True)) == [
        "007",
        "a",
        "b",
    ]


def test_rule_change_retains_only_new_cohort_release(spark, workspace):
    panel = make_panel(spark, {"a": [intel(1), amd(1), intel(2)]})
    build_cohort(panel, workspace)
    assert_rows(
        apply_rule_change(panel, workspace, "amd|xeon").read("effect"),
        [("a", 0, 1, 2, 1, 1)],
    )
    assert [path.name for path in Path(workspace["cohort"].folder).iterdir()] == [
        "release-000002"
    ]


def test_phases_reject_missing_or_stale_inputs(spark, rules, workspace):
    panel = make_panel(spark, {"a": [amd(1)]})
    with pytest.raises(MissingInputError, match="no edition"):
        build_cohort(make_panel(spark, {}), workspace)
    with pytest.raises(MissingInputError, match="No cohort"):
        build_year_tables(workspace, WINDOW)
    build_cohort(panel, workspace)
    with pytest.raises(MissingInputError, match="year tables"):
        build_report(panel, rules, workspace)

    build_year_tables(workspace, WINDOW)
    updated_panel = make_panel(spark, {"a": [amd(1)], "b": []})
    with pytest.raises(StaleInputError, match="editions have changed"):
        build_report(updated_panel, rules, workspace)
    build_cohort(updated_panel, workspace)
    with pytest.raises(StaleInputError, match="cohort has changed"):
        build_report(updated_panel, rules, workspace)


def test_year_tables_use_anchor_year_and_report_editions_without_year_column(
    spark, workspace, caplog
):
    build_cohort(
        make_panel(
            spark,
            {"a": [], "b": [amd(1, 2024), amd(2, 2022)]},
            edition("a", ["year_built"]),
        ),
        workspace,
    )
    with pytest.raises(ValueError, match="without a year_built column: a"):
        build_year_tables(workspace, WINDOW, strict=True)

    first_release = build_year_tables(workspace, WINDOW)
    assert "no year_built column" in caplog.text
    assert_rows(first_release.read("editions_without_year"), [("a",)])
    assert_rows(
        first_release.read("latest_systems_2024_2022"),
        first_release.read("latest_systems"),
    )
    assert build_year_tables(workspace, WINDOW).token == first_release.token

    empty_release = build_year_tables(workspace, YearWindow(2040, span=2))
    for name in (
        "latest_systems",
        "latest_systems_2040_2039",
        "edition_build_year_counts",
        "edition_transitions",
    ):
        assert_rows(empty_release.read(name), [])


def test_interrupted_run_resumes_from_first_incomplete_phase(
    spark, rules, workspace, monkeypatch
):
    def get_release_numbers():
        return [
            workspace[phase].current().number
            for phase in ("cohort", "year_tables", "report")
        ]

    panel = make_panel(spark, {"a": [amd(1)], "b": []})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(report_phase, "_write_index", stop)
        run_analysis(panel, rules, workspace, WINDOW)
    assert workspace["report"].current() is None

    report = run_analysis(panel, rules, workspace, WINDOW)
    assert get_release_numbers() == [1, 1, 2]
    assert_rows(
        report.read("index").where("report_page = 3"),
        [("top_countries", 3, 0), ("country_trend", 3, 0)],
    )
    assert run_analysis(panel, rules, workspace, WINDOW).token == report.token
    run_analysis(
        panel,
        RulePack([Rule(1, "cpu_vendor", "site", "lab", "ARM")]),
        workspace,
        WINDOW,
    )
    assert get_release_numbers() == [1, 1, 3]


def test_published_tables_match_query_results(spark, data_dir, workspace):
    queries.run_analysis_phases(spark, data_dir, workspace.folder, anchor_year=2026)
    year_tables = workspace["year_tables"].current()
    report = workspace["report"].current()
    for name in ("edition_build_year_counts", "edition_transitions"):
        assert_matches_sql(year_tables.read(name), data_dir, STATEMENTS[name])
    for name in REPORT_PAGES:
        assert_matches_sql(report.read(name), data_dir, STATEMENTS[name])
    expected_index = [
        (name, page, report.read(name).count()) for name, page in REPORT_PAGES.items()
    ]
    assert_rows(
        queries.build_report_datasets(spark, data_dir, workspace.folder), expected_index
    )


def test_stored_feed_tables_preserve_all_source_cells(spark, rough_dir):
    editions = [
        file for file in load_valid_files(rough_dir) if "year_built" in file.roles
    ]
    latest_by_feed = {file.feed_id: file for file in editions}
    expected = []
    for file in editions:
        for row_no, row in enumerate(file.rows):
            if any(row is member for member in file.cohort.values()):
                is_latest = file is latest_by_feed[file.feed_id] and file.build_year(
                    row
                ) in range(2021, 2027)
                for name in ["cohort", "latest_systems"][: 1 + is_latest]:
                    cells = enumerate(zip(file.header, row, strict=True))
                    expected += [
                        (file.feed_id, name, file.source_csv, row_no, col_no, *pair)
                        for col_no, pair in cells
                    ]
    assert_rows(queries.build_feed_system_tables(spark, rough_dir), expected)


def test_cores_power_and_plain_accelerator_columns_propagate_to_outputs(
    spark, workspace, tmp_path
):
    content = b"Name,Year,Processor Generation,Accelerator,Total Cores,Power (kW),Segment\nA,2024,AMD,MI300A,64,12,Lab"
    append_part_file(
        tmp_path,
        "raw_files",
        [raw_file(1, "a.csv", content), raw_file(2, "b.tsv", b"Name")],
    )
    append_part_file(tmp_path, "label_rules", [])
    counts_df = queries.build_feed_reports(
        spark, str(tmp_path), workspace.folder
    ).where("server_count > 0")
    assert_rows(
        counts_df.select("dataset", "category"),
        [
            *[(name, "all") for name in ("cohort_growth", "gpu_system_growth")],
            *[
                ("build_year_trends", category)
                for category in ("cohort:2024", "gpu:2024")
            ],
            *[("cpu_vendor_trend", "Other"), ("manufacturer_trend", "Unknown")],
        ],
    )
    stored_df = workspace["cohort"].current().read("rows")
    assert_rows(
        stored_df.select("total_cores", "power_kw", "market_segment"),
        [("64", "12", "Lab")],
    )
    with pytest.raises(MissingColumnError, match="column: 1/b.tsv"):
        queries.build_feed_system_tables(
            spark, str(tmp_path), workspace.folder, strict=True
        )


def test_reruns_pick_up_changes_and_are_idempotent(spark, workspace, tmp_path):
    def write_batch(name, editions, rows):
        append_part_file(tmp_path / name, "editions", editions)
        append_part_file(
            tmp_path / name,
            "listings",
            [{"row_id": row_id, **row} for row_id, row in enumerate(rows)],
        )
        for table_name in ("edition_reissues", "reissued_listings"):
            append_part_file(tmp_path / name, table_name, [])
        return spark, str(tmp_path / name), workspace.folder

    rows = [
        amd(1, source_csv="a"),
        amd(2, source_csv="a", processor_generation="EPYC"),
        amd(3, source_csv="b"),
    ]
    queries.refresh_changed_editions(*write_batch("first", [edition("a")], rows[:1]))
    rerun_args = write_batch("later", [edition("a", modified=1), edition("b")], rows)
    assert_rows(
        queries.refresh_changed_editions(*rerun_args),
        [("a", 0, "kept", 2, 1), ("b", 0, "kept", 1, 1)],
    )
    for _ in range(2):
        assert_rows(
            queries.rebuild_after_rule_change(*rerun_args),
            [("a", 0, 1, 2, 1, 0), ("b", 0, 1, 1, 0, 0)],
        )


def expected_feed_transitions(editions):
    for earlier, later in pairwise(editions):
        build_years = [
            {key: file.build_year(row) for key, row in file.cohort.items()}
            for file in (earlier, later)
        ]
        for counts in expected_year_transitions(*build_years):
            yield later.feed_id, earlier.source_csv, later.source_csv, *counts


def gpu_by_headers(file, row) -> dict:
    """Return description fields that mention a GPU if and only if a source column with a matching header does."""
    header_patterns = [
        "accelerator",
        "(?=.*co)(?=.*processor)",
        "processor",
        "computer",
        "name",
        "system",
    ]
    col_indices = {file.find(pattern) for pattern in header_patterns} - {None}
    mentions_gpu = any(
        has(r"\b(instinct|mi\d{2,4}\w*)\b", row[index]) for index in col_indices
    )
    return {
        "accelerator": "Instinct" * mentions_gpu,
        "processor": None,
        "computer": None,
        "system_name": None,
    }


def write_feed_tables(
    editions, data_dir: str, output_dir: Path, get_overrides=lambda *_: {}
) -> str:
    """Write one feed's files as the editions and listings tables and return the output directory."""
    append_part_file(
        output_dir,
        "editions",
        [
            {**edition(file.source_csv), "present_columns": [*file.roles, "system_id"]}
            for file in editions
        ],
    )
    listings = [
        {role: file.cell(row, role) for role in file.roles}
        | {
            "source_csv": file.source_csv,
            "system_id": f"_{file.key(row, row_no).encode().hex()}",
        }
        | get_overrides(file, row)
        for file in editions
        for row_no, row in enumerate(file.rows)
    ]
    append_part_file(
        output_dir,
        "listings",
        [{"row_id": row_id, **row} for row_id, row in enumerate(listings)],
    )
    append_part_file(
        output_dir, "label_rules", read_table_rows(data_dir, "label_rules")
    )
    append_part_file(output_dir, "edition_reissues", [])
    append_part_file(output_dir, "reissued_listings", [])
    return str(output_dir)


def test_each_feed_is_analysed_as_independent_series(
    spark, data_dir, workspace, tmp_path
):
    editions = [
        file for file in load_valid_files(data_dir) if "year_built" in file.roles
    ]
    feeds = [
        list(files) for _, files in groupby(editions, key=lambda file: file.feed_id)
    ]
    result_df = queries.run_all_from_raw_files(spark, data_dir, workspace.folder)
    assert_rows(
        result_df, [row for files in feeds for row in expected_feed_transitions(files)]
    )

    excluded_df = (
        workspace["feed_editions"].current().read("set_aside").select("file_id")
    )
    assert_rows(
        excluded_df,
        [(file.file_id,) for file in source_files(data_dir) if file not in editions],
    )
    assert_rows(
        workspace["cohort"].current().read("manifest").drop("amd_csv"),
        [
            (
                file.feed_id,
                file.source_csv,
                len(file.cohort),
                sum(len(other.cohort) for other in files),
            )
            for files in feeds
            for file in files
        ],
    )

    report = workspace["report"].current()
    largest_feed = max(feeds, key=lambda files: len(files) * len(files[-1].cohort))
    feed_dir = write_feed_tables(largest_feed, data_dir, tmp_path / "one_feed")
    gpu_feed_dir = write_feed_tables(
        largest_feed, data_dir, tmp_path / "its_gpus", gpu_by_headers
    )
    for name in REPORT_PAGES:
        counts_gpus = name in (
            "gpu_system_growth",
            "build_year_trends",
            "latest_build_year_counts",
        )
        feed_df = (
            report.read(name)
            .where(f"feed_id = {largest_feed[0].feed_id}")
            .drop("feed_id")
        )
        assert_matches_sql(
            feed_df, gpu_feed_dir if counts_gpus else feed_dir, STATEMENTS[name]
        )

    queries.run_all_from_raw_files(
        spark, data_dir, workspace.folder, skip_conversion=True
    )
    assert workspace["report"].current().token == report.token


def test_full_run_and_rerun_avoid_per_file_work_on_driver(spark, workspace, tmp_path):
    content = b"System ID,Year,Processor Generation\n%d,2024,AMD"
    append_part_file(
        tmp_path, "raw_files", [raw_file(i, f"{i}.csv", content % i) for i in (1, 2)]
    )
    append_part_file(tmp_path, "label_rules", [])
    with no_file_by_file_steps():
        for _ in range(2):
            result_df = queries.run_all_from_raw_files(
                spark, str(tmp_path), workspace.folder
            )
            assert_rows(result_df, [(1, "1.csv", "2.csv", 2024, 1, 1, 1, 1, 0)])
    assert workspace["converted"].current().number == 1
