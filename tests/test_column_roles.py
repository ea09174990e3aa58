"""Tests for inferring the column roles of raw files from their cell values."""

from snaplens.functions.text import WHITE_SPACE
from snaplens.models.column_roles import suggest_roles
from snaplens.queries.estimates import suggest_column_roles
from snaplens.sources.raw_files import decode_valid_blocks
from tests.builders import amd, delimited_bytes, make_panel, raw_file, table
from tests.comparing import assert_rows
from tests.plain_files import load_valid_files

ROWS = [["Peru", "2024", "N/A"], [" chad", "2031", " "], ["Peru", "2019", ""]]
FILES = [
    raw_file(1, "a.csv", delimited_bytes([["Year", "Baujahr", "Computer"], *ROWS])),
    raw_file(
        2,
        "b.tsv",
        delimited_bytes(
            [["Site", "Year", "Country"], *[row[::-1] for row in ROWS[::-1]]], "\t"
        ),
    ),
    raw_file(3, "c.csv", b"System"),
]


def test_roles_are_inferred_from_values_regardless_of_header_and_order(spark):
    panel = make_panel(
        spark, {"a": [amd(1, 2024, country="Peru"), amd(2, 2023, country="Chad")]}
    )
    predictions = suggest_roles(
        panel, decode_valid_blocks(table(spark, "raw_files", FILES))
    ).predictions
    expected = [
        (1, 0, "Year", "year_built", 3, "country"),
        (1, 1, "Baujahr", None, 3, "year_built"),
        (1, 2, "Computer", None, 0, None),
        (2, 0, "Site", "site", 0, None),
        (2, 1, "Year", "year_built", 3, "year_built"),
        (2, 2, "Country", "country", 3, "country"),
        (3, 0, "System", None, 0, None),
    ]
    assert_rows(predictions.drop("confidence"), expected)
    confidences = predictions.select("suggested_column", "confidence").distinct()
    assert_rows(
        confidences.selectExpr("confidence BETWEEN 0.8 AND 1"),
        [(True,), (True,), (None,)],
    )


def test_blank_listings_produce_no_suggestions(spark):
    result = suggest_roles(
        make_panel(spark, {"a": [{"site": " "}]}),
        decode_valid_blocks(table(spark, "raw_files", FILES)),
    )
    assert_rows(
        result.predictions.select("suggested_column", "confidence"), [(None, None)] * 7
    )


def test_suggestions_match_sample_file_headers(spark, sample_dir, workspace):
    expected = []
    for file in load_valid_files(sample_dir):
        for column_index, header in enumerate(file.header):
            roles = [
                role
                for role, index in file.roles.items()
                if index == column_index and role != "key_name"
            ]
            non_blank_count = sum(
                bool((row[column_index] or "").strip(WHITE_SPACE)) for row in file.rows
            )
            expected.append(
                (
                    file.file_id,
                    column_index,
                    header,
                    roles[0] if len(roles) == 1 else None,
                    non_blank_count,
                )
            )
    predictions = suggest_column_roles(spark, sample_dir, workspace.folder)
    assert_rows(predictions.drop("suggested_column", "confidence"), expected)
    report = workspace["column_model"].current().read("report").first()
    print(report)
    assert report.scored_columns >= 500 and report.accuracy >= 0.95
