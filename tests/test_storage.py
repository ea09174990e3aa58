"""Tests for publishing releases, exporting editions as CSV, and quarantining invalid listings."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snaplens.plans.exports import export_editions, compute_export_stats
from snaplens.plans.intake import quarantine_listings
from snaplens.session import run_concurrently
from snaplens.sources.releases import Releases
from snaplens.sources.scratch import INPUT_BYTES_PER_FILE, Scratch, as_table
from snaplens.sources.tables import CELL_COLUMNS
from tests.builders import amd, edition, make_panel, read_csv_file
from tests.comparing import assert_rows

EDGE_CASE_CELLS = [
    "".join(parts)
    for parts in product(
        ["", '"', "\\", ",", "\n", "\r", " ", "#", "\x00", "é"], repeat=3
    )
    if any(parts)
]


def publish(releases: Releases, rows: int, keep=()):
    with releases.publish(rows=rows) as release:
        release.write("numbers", releases.spark.range(rows), keep=keep)
    return release


def test_release_is_published_atomically(spark, tmp_path):
    releases = Releases(spark, str(tmp_path / "odd [name]"))
    publish(releases, 1)
    with pytest.raises(InterruptedError), releases.publish() as uncommitted_release:
        uncommitted_release.write("numbers", spark.range(2))
        raise InterruptedError
    # Simulate a partially written commit marker.
    Path(uncommitted_release.path("_receipt.json")).write_text('{"token": ')
    assert releases.current().read("numbers").count() == 1
    assert publish(releases, 3).number == 3
    assert releases.current().read("numbers").count() == 3


def test_release_is_up_to_date_only_if_metadata_matches_and_all_tables_exist(
    spark, tmp_path
):
    releases = Releases(spark, str(tmp_path))
    publish(releases, 1)
    assert releases.built_from(rows=1)
    assert not releases.built_from(rows=2)
    publish(releases, 1, keep=[99])
    assert not releases.built_from(rows=1)


def test_cleanup_deletes_only_unused_releases_from_current_run(spark, tmp_path):
    publish(Releases(spark, str(tmp_path)), 1)
    releases = Releases(spark, str(tmp_path))
    publish(releases, 2)
    publish(releases, 3)
    publish(releases, 4, keep=[3])
    assert releases.unused() == [1, 2]
    releases.discard_own_unused()
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == ["1", "3", "4"]
    assert releases.current().read("numbers").count() == 7


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in as_table(spark.range(1)).inputFiles()
    )


def test_scratch_context_deletes_intermediate_tables_and_keeps_result(spark):
    with Scratch() as scratch:
        (intermediate_df,) = run_concurrently(spark, [lambda: as_table(spark.range(3))])
        folder = scratch.folders[intermediate_df]
        result_df = scratch.keep(intermediate_df.where("id > 0"))
    assert not Path(folder).exists() and result_df.count() == 2


def test_file_count_scales_with_input_size_without_aqe_coalescing(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    counts_df = session.range(200 * cores).groupBy(F.expr("id div 2 AS key")).count()
    for input_bytes, file_count in [
        (1000, cores),
        (2 * cores * INPUT_BYTES_PER_FILE, 2 * cores),
        (1 << 50, 3 * cores),
    ]:
        with Scratch(input_bytes), Scratch():
            materialized_df = as_table(counts_df)
            assert len(materialized_df.inputFiles()) == file_count
            assert_rows(materialized_df, [(key, 2) for key in range(100 * cores)])


def test_csv_round_trip_preserves_all_values(spark, workspace):
    rows = [(cell, cell) for cell in [*EDGE_CASE_CELLS, None, "N/A"]]
    with workspace["cells"].publish() as release:
        release.write(
            "cells",
            spark.createDataFrame(rows, "a string, b string"),
            file_format="csv",
        )
    assert_rows(release.read("cells"), rows)


def test_edition_export_preserves_columns_row_order_and_values(spark, workspace):
    def get_columns_except(*columns):
        return [column for column in CELL_COLUMNS if column not in columns]

    export_editions(make_panel(spark, {"old.csv": [{}]}), workspace)
    rows = {
        "a.csv": [
            {"site": cell, "computer": cell[::-1], "rmax": "hidden"}
            for cell in EDGE_CASE_CELLS
        ],
        "b.csv": [{}],
        "c.csv": [],
    }
    panel = make_panel(
        spark,
        rows,
        edition("a.csv", get_columns_except("site", "computer")),
        edition("b.csv", get_columns_except("rmax")),
        edition("c.csv", get_columns_except("site")),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        release = export_editions(panel, workspace)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def read_part_files(name):
        folder = dict(
            release.read("editions").select("source_csv", "csv_path").collect()
        )[name]
        return [read_csv_file(path) for path in sorted(Path(folder).glob("part-*.csv"))]

    assert len(read_part_files("a.csv")) > 1
    assert all(part[0] == ["site", "computer"] for part in read_part_files("a.csv"))
    assert [row for part in read_part_files("a.csv") for row in part[1:]] == [
        [cell, cell[::-1]] for cell in EDGE_CASE_CELLS
    ]
    assert read_part_files("c.csv") == [[["site"]]]
    row_count = len(EDGE_CASE_CELLS)
    char_count = sum(map(len, EDGE_CASE_CELLS))
    expected = [
        ("a.csv", row_count, 2 * row_count, 2 * char_count),
        ("b.csv", 1, 0, 0),
        ("c.csv", 0, 0, 0),
    ]
    assert_rows(compute_export_stats(workspace["editions_csv"].current()), expected)


def test_every_listing_is_either_valid_or_quarantined(spark, workspace):
    rows = [
        amd(1),
        amd(1, "tbd"),
        amd(" ", 2030, list_rank="2.5", rmax="0"),
        amd(2, " ", list_rank="3.0"),
    ]
    release = quarantine_listings(make_panel(spark, {"202411.csv": rows}), workspace)
    expected = [
        (0, "sound", []),
        (1, "quarantine", ["bad_year", "repeated_key"]),
        (2, "quarantine", ["no_id", "future_year", "bad_rank", "bad_rmax"]),
        (3, "sound", []),
    ]
    assert_rows(
        release.read("listings").select("row_id", "verdict", "problems"), expected
    )
    assert spark.read.parquet(release.path("listings/verdict=sound")).count() == 2
