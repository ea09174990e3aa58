"""Raw file jobs match a plain Python reference implementation run on the same bytes."""

from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from snaplens.errors import MissingInputError
from snaplens.operators.layouts import header_bindings
from snaplens.plans.conversion import convert_files, read_converted_blocks
from snaplens.plans.exports import export_cohort_files
from snaplens.queries import files as queries
from snaplens.sources import raw_files
from snaplens.sources.decoding import BLOCK_ROWS, decode_file
from snaplens.sources.raw_files import file_rows, decode_valid_blocks
from tests.builders import (
    append_part_file,
    day,
    delimited_bytes,
    raw_file,
    read_csv_file,
    table,
    workbook,
    workbook_from_xml,
)
from tests.comparing import assert_rows, physical_plan
from tests.plain_files import (
    REFERENCE_NULL_MARKERS,
    ROLE_PATTERNS,
    has,
    source_files,
    load_valid_files,
)


def decoded(content: bytes, kind: str) -> list | None:
    header, blocks = decode_file(content, kind)
    assert decode_file(content, kind, header_only=True) == (header, [])
    return header and [header, *[row for block in blocks for row in block[0].as_py()]]


def read_written_files(log_df: DataFrame) -> list[tuple[int, list]]:
    """Return the file_id and content of each CSV file referenced by the log."""
    rows = log_df.where("csv_path IS NOT NULL").collect()
    return [
        (row.file_id, read_csv_file(path))
        for row in rows
        for path in Path(row.csv_path).glob("part-*.csv")
    ]


def nulls_to_empty_strings(rows: list[list]) -> list[list[str]]:
    return [[cell or "" for cell in row] for row in rows]


@given(
    st.lists(
        st.lists(
            st.none()
            | st.sampled_from(REFERENCE_NULL_MARKERS)
            | st.text(' a,\t"\\\r\n<&é🚀'),
            min_size=2,
            max_size=2,
        )
    )
)
@settings(deadline=None)
def test_decoding_is_consistent_across_formats(rows):
    content = [["a", "b"], *rows]
    expected = [
        ["a", "b"],
        *[
            [None if cell in REFERENCE_NULL_MARKERS else cell for cell in row]
            for row in rows
        ],
    ]
    assert decoded(delimited_bytes(content), "csv") == expected
    assert decoded(delimited_bytes(content, "\t"), "tsv") == expected
    assert decoded(workbook(content), "xlsx") == expected


def test_decodes_all_workbook_cell_types():
    shared_strings = "<si><t>Name</t></si><si><r><t>Fast </t></r><r><t>&amp; large</t></r><rPh><t>hint</t></rPh></si>"
    rows = (
        '<row><c t="s"><v>0</v></c><c t="inlineStr"><is><t>Rank</t></is></c>'
        '<c r="D1" t="str"><f>X</f><v>Sum</v></c></row>'
        '<row><c r="A2" t="s"><v>1</v></c><c r="B2" s="3"/><c r="D2"><v>1.50</v></c><c r="AB2"><v>9</v></c></row>'
    )
    assert decoded(workbook_from_xml(rows, shared_strings), "xlsx") == [
        ["Name", "Rank", "", "Sum"],
        ["Fast & large", None, None, "1.50"],
    ]


# All of these inputs are intentionally corrupt.
@pytest.mark.parametrize(
    ("content", "kind"),
    [
        (b"", "csv"),
        (b"\xef\xbb\xbf\r\n\n", "tsv"),
        (b"Name\n" + b"sound\n" * 5000 + b"caf\xe9", "csv"),
        (b"Name\nnot an archive", "xlsx"),
        (workbook([["Name"]])[:-30], "xlsx"),
        (workbook_from_xml(""), "xlsx"),
        (workbook_from_xml("<row><c><v>1</v></c></row>" * 5000 + "<row>"), "xlsx"),
    ],
    ids=[
        "no bytes",
        "no header",
        "late bad byte",
        "no archive",
        "cut archive",
        "no rows",
        "late bad xml",
    ],
)
def test_corrupt_files_decode_to_none(content, kind):
    assert decoded(content, kind) is None


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (queries.scan_delimited_files, ("csv", "tsv")),
        (queries.scan_workbooks, ("xlsx",)),
    ],
)
def test_scans_match_reference(spark, data_dir, query, kinds):
    expected = [
        (file.file_id, row_no, column_no, file.header[column_no], cell)
        for file in source_files(data_dir)
        if file.kind in kinds
        for row_no, row in enumerate(file.rows)
        for column_no, cell in enumerate(row)
    ]
    assert_rows(query(spark, data_dir), expected)


def test_table_with_many_splits_is_decoded_without_shuffle(
    spark, rough_dir, monkeypatch
):
    repartitioned_df = queries.scan_workbooks(spark, rough_dir)
    monkeypatch.setattr(raw_files, "_SPLITS_PER_CORE", 0)
    unshuffled_df = queries.scan_workbooks(spark, rough_dir)
    assert "hashpartitioning" not in physical_plan(unshuffled_df)
    assert_rows(unshuffled_df, repartitioned_df)


def test_header_bindings_match_reference(spark, data_dir):
    expected = [
        (file.file_id, role, file.cell(file.header, role), file.roles.get(role))
        for file in load_valid_files(data_dir)
        for role in ROLE_PATTERNS
    ]
    assert_rows(queries.bind_headers(spark, data_dir), expected)


def test_override_takes_precedence_when_header_exists(spark):
    files = [
        raw_file(1, "a.csv", b"Previous Rank,Rank"),
        raw_file(2, "b.csv", b"Name,List rank"),
    ]
    blocks_df = decode_valid_blocks(table(spark, "raw_files", files))
    bindings_df = header_bindings(blocks_df, {"list_rank": "Rank"}).where(
        "role_name = 'list_rank'"
    )
    assert_rows(
        bindings_df.select("file_id", "header"), [(1, "Rank"), (2, "List rank")]
    )
    with pytest.raises(ValueError, match="Unknown role"):
        header_bindings(blocks_df, {"place": "Rank"})


def test_header_drift_matches_reference(spark, data_dir):
    expected = [
        (
            current.feed_id,
            previous.source_csv,
            current.source_csv,
            form,
            "added" if form in current.forms else "removed",
        )
        for previous, current in pairwise(load_valid_files(data_dir))
        if previous.feed_id == current.feed_id
        for form in set(previous.forms) ^ set(current.forms)
    ]
    assert_rows(queries.header_drift(spark, data_dir), expected)


def test_any_column_filter_matches_reference(spark, data_dir):
    gpu_headers = [
        "accelerator",
        "(?=.*co)(?=.*processor)",
        "processor",
        "(?=.*processor)(?=.*generation)",
        "computer",
        "name",
        "system",
    ]
    broad_headers = [
        *gpu_headers,
        "(?=.*processor)(?=.*family)",
        "manufacturer",
        "vendor",
    ]
    expected = []
    for file in load_valid_files(data_dir):
        gpu_indices, broad_indices = (
            {file.find(header) for header in headers} - {None}
            for headers in (gpu_headers, broad_headers)
        )
        for row_no, row in enumerate(file.rows):
            text_match = any(
                has(r"\b(amd|epyc|opteron|athlon|zen-\d|mi\d{3})\b", row[index])
                for index in broad_indices
            )
            gpu_match = any(
                has(r"\b(instinct|mi\d{2,4}\w*)\b", row[index]) for index in gpu_indices
            )
            if text_match or gpu_match:
                expected.append((file.file_id, row_no, text_match, gpu_match))
    assert_rows(queries.filter_amd_any_column(spark, data_dir), expected)


def test_harmonized_table_matches_reference(spark, data_dir, workspace):
    result_df = queries.harmonize_editions(spark, data_dir, workspace.folder)
    files = load_valid_files(data_dir)
    assert_rows(
        result_df,
        [
            (
                file.feed_id,
                file.source_csv,
                row_no,
                file.list_edition,
                file.source_list,
                file.key(row, row_no),
                file.build_year(row),
            )
            + tuple(file.cell(row, role) for role in result_df.columns[7:])
            for file in files
            for row_no, row in enumerate(file.rows)
        ],
    )

    release = workspace["harmonized"].current()
    assert_rows(
        release.read("files").select("file_id", "roles"),
        [(file.file_id, list(file.roles)) for file in files],
    )
    assert_rows(
        release.read("systems").selectExpr(
            "feed_id", "source_csv", "row_no", "inline(other_cells)"
        ),
        [
            (
                file.feed_id,
                file.source_csv,
                row_no,
                index,
                file.header[index],
                row[index],
            )
            for file in files
            for index in set(range(len(file.header)))
            - {i for role, i in file.roles.items() if role != "key_name"}
            for row_no, row in enumerate(file.rows)
        ],
    )


def test_conversion_matches_reference(spark, data_dir, workspace):
    def get_expected_counts(file):
        if file.outcome != "converted":
            return None, None, None
        return (
            len(file.rows),
            len(file.header),
            sum(cell is not None for row in file.rows for cell in row),
        )

    expected = [
        (
            file.file_id,
            file.feed_id,
            file.name,
            file.source_csv,
            file.outcome,
            *get_expected_counts(file),
        )
        for file in source_files(data_dir)
    ]
    assert_rows(queries.convert_raw_files(spark, data_dir, workspace.folder), expected)

    release = workspace["converted"].current()
    expected_csvs = [
        (file.file_id, [file.header, *nulls_to_empty_strings(file.rows)])
        for file in load_valid_files(data_dir)
    ]
    assert_rows(read_written_files(release.read("files")), expected_csvs)
    assert_rows(
        release.read("set_aside"),
        [(*row[:3], row[4]) for row in expected if row[4] != "converted"],
    )


def test_conversion_processes_only_changed_files(spark, workspace):
    def run_conversion(*files, force=False):
        return convert_files(table(spark, "raw_files", files), workspace, force)

    def list_partitions(release):
        return sorted(path.name for path in Path(release.path("csv")).glob("*/*/*"))

    a = raw_file(1, "a.csv", b"x\na")
    b = raw_file(2, "b.tsv", b"x\nb")
    c = raw_file(3, "c.csv", b"x\nc")
    first_release = run_conversion(a, b, c)
    assert run_conversion(a, b, c).token == first_release.token

    updated_files = [
        a,
        b,
        c,
        raw_file(4, "b.tsv", b"x\nnew"),
        raw_file(5, "c.xlsx", workbook([["x"]])),
    ]
    second_release = run_conversion(*updated_files)
    assert list_partitions(second_release) == ["source_csv=b.csv"]
    assert_rows(
        file_rows(read_converted_blocks(second_release)).select("cells"),
        [(["a"],), (["new"],)],
    )
    assert_rows(
        second_release.read("set_aside").select("file_id", "outcome"),
        [(3, "duplicate_stem"), (5, "duplicate_stem")],
    )
    assert_rows(run_conversion(a).read("files").select("file_id"), [(1,)])
    assert list_partitions(run_conversion(a, force=True)) == ["source_csv=a.csv"]


def test_conversion_raises_without_source_files(spark, workspace):
    with pytest.raises(MissingInputError):
        convert_files(
            table(
                spark,
                "raw_files",
                [raw_file(1, "notes.txt", b"x"), raw_file(2, ".a.csv", b"x")],
            ),
            workspace,
        )


def test_conversion_preserves_row_order_and_handles_special_file_names(
    spark, workspace
):
    rows = [["n"], [None], *[[str(number)] for number in range(12 * BLOCK_ROWS)]]
    names = ["a 100%.csv", "é=[1]*?:.csv", "x" * 300 + ".csv"]
    files = [
        raw_file(9, "long.xlsx", workbook(rows)),
        *[raw_file(n, name, b"n\n1") for n, name in enumerate(names)],
    ]
    release = convert_files(table(spark, "raw_files", files), workspace)
    assert_rows(
        read_written_files(release.read("files")),
        [(9, nulls_to_empty_strings(rows)), *[(n, [["n"], ["1"]]) for n in range(3)]],
    )
    assert {
        row.source_csv for row in spark.read.csv(release.path("csv")).collect()
    } > set(names[:2])


def test_missing_csv_is_regenerated(spark, workspace):
    files_df = table(
        spark,
        "raw_files",
        [raw_file(1, "a 1%.csv", b"x\na"), raw_file(2, "b 2%.csv", b"x\nb")],
    )
    for part_file in Path(
        convert_files(files_df, workspace)
        .read("files")
        .where("file_id = 2")
        .first()
        .csv_path
    ).iterdir():
        part_file.unlink()
    log_df = convert_files(files_df, workspace).read("files")
    assert_rows(log_df.select("file_id", "stored_in"), [(1, 1), (2, 2)])
    assert_rows(read_written_files(log_df), [(1, [["x"], ["a"]]), (2, [["x"], ["b"]])])


def test_cohort_export_adds_suffixes_to_duplicate_headers(spark, workspace):
    content = b"Note,Processor Generation,Note,Note.1,source_file\na,AMD,b,c,old"
    release = export_cohort_files(
        table(spark, "raw_files", [raw_file(1, "x.csv", content)]), workspace
    )
    header = [
        "Processor Generation",
        "source_file",
        "source_list",
        "Note",
        "Note.2",
        "Note.1",
    ]
    assert_rows(
        read_written_files(release.read("manifest")),
        [(1, [header, ["AMD", "x.csv", "x", "a", "b", "c"]])],
    )


def test_working_files_are_restored_refreshed_or_kept(spark, workspace, tmp_path):
    content = b"Name,Processor Generation\nA,AMD\nA,AMD\nB,N/A"
    append_part_file(
        tmp_path,
        "raw_files",
        [
            raw_file(n, f"{name}.csv", content, modified=5)
            for n, name in enumerate("abcd")
        ],
    )
    modified_days = {
        "csv/a.csv": 5,
        "cohort/a_amd.csv": 5,
        "csv/b.csv": 4,
        "cohort/b_amd.csv": 9,
        "csv/gone.csv": 9,
    }
    modified_days |= {"csv/c.csv": 7, "cohort/c_amd.csv": 6, "csv/d.csv": 6}
    working_files = [
        {"feed_id": 1, "output_path": path, "modified_at": day(day_no)}
        for path, day_no in modified_days.items()
    ]
    append_part_file(tmp_path, "working_files", working_files)

    def run_repair():
        rows = queries.repair_working_files(
            spark, str(tmp_path), workspace.folder
        ).collect()
        assert sorted(row[3:] for row in rows) == [(1, 2)] * 4 + [(3, 5)] * 4
        return {row.output_path: row.action for row in rows if row.action != "kept"}

    expected_refreshes = dict.fromkeys(
        ["csv/b.csv", "cohort/b_amd.csv", "cohort/c_amd.csv"], "refreshed"
    )
    assert run_repair() == expected_refreshes | {"cohort/d_amd.csv": "restored"}
    next(Path(workspace.folder).rglob("output_path=csv%2Fa.csv/part-*")).unlink()
    assert run_repair() == {"csv/a.csv": "restored", "cohort/a_amd.csv": "refreshed"}
    assert run_repair() == {}


def test_cohort_export_matches_reference(spark, data_dir, workspace):
    expected_manifest, expected_csvs = [], []
    for file in load_valid_files(data_dir):
        summary_indices = [
            file.roles.get(role)
            for role in ("list_rank", "system_name", "site", "country", "year_built")
        ]
        summary_indices += [
            file.find("processor"),
            file.roles.get("processor_generation"),
            file.roles.get("rmax"),
        ]
        column_order = [
            index
            for index in dict.fromkeys(
                [*summary_indices, -2, -1, *range(len(file.header))]
            )
            if index is not None
        ]
        rows_with_source = [
            [*file.header, "source_file", "source_list"],
            *[
                [*row, file.source_csv, file.source_list]
                for row in file.cohort.values()
            ],
        ]
        lines = nulls_to_empty_strings(
            [[row[index] for index in column_order] for row in rows_with_source]
        )
        lines[0] = [
            f"{name}.{n}" if (n := lines[0][:i].count(name)) else name
            for i, name in enumerate(lines[0])
        ]
        expected_manifest.append(
            (
                file.file_id,
                file.feed_id,
                f"{file.stem}_amd.csv",
                len(file.cohort),
                "|".join(lines[0]),
            )
        )
        expected_csvs.append((file.file_id, lines))
    assert_rows(
        queries.export_cohort_files(spark, data_dir, workspace.folder),
        expected_manifest,
    )
    assert_rows(
        read_written_files(workspace["cohort_files"].current().read("manifest")),
        expected_csvs,
    )
