"""Final streaming results match batch results, regardless of micro-batch boundaries or where a run is interrupted."""

from contextlib import contextmanager, nullcontext

import pytest
from pyspark.errors import StreamingQueryException

from snaplens import Panel, YearWindow
from snaplens.errors import StaleInputError
from snaplens.queries import streams
from snaplens.sources.releases import Releases
from snaplens.sources.tables import stream_table
from snaplens.streaming import sink
from snaplens.streaming.listings import (
    start_cohort_counts_stream,
    start_country_leaderboards_stream,
)
from snaplens.streaming.raw_files import read_loaded_rows
from tests.builders import append_part_file, amd, edition, read_table_rows, table
from tests.comparing import assert_matches_sql, assert_rows
from tests.plain_files import source_files

ORIGINAL_PUBLISH = Releases.publish


@contextmanager
def stop_before_publishing(releases, **facts):
    with ORIGINAL_PUBLISH(releases, **facts) as release:
        yield release
        raise InterruptedError


@contextmanager
def stop_after_publishing(releases, **facts):
    with ORIGINAL_PUBLISH(releases, **facts) as release:
        yield release
    raise InterruptedError


@pytest.fixture
def feed_in_parts(spark, rough_dir, workspace, tmp_path, monkeypatch):
    """Stream a table in five batches, one per run. One run fails before publishing its batch and one just after."""

    def run_in_batches(query, name):
        monkeypatch.setattr(sink, "MAX_PARTS", 2)
        landing_dir = tmp_path / "arriving"
        rows = read_table_rows(rough_dir, name)
        append_part_file(
            landing_dir, "editions", read_table_rows(rough_dir, "editions")
        )
        for batch_index, failing_publish in enumerate(
            [None, stop_before_publishing, None, stop_after_publishing]
        ):
            append_part_file(landing_dir, name, rows[batch_index::5])
            expectation = (
                pytest.raises(StreamingQueryException, match="InterruptedError")
                if failing_publish
                else nullcontext()
            )
            with monkeypatch.context() as patch, expectation:
                patch.setattr(Releases, "publish", failing_publish or ORIGINAL_PUBLISH)
                query(spark, str(landing_dir), workspace.folder)
        append_part_file(landing_dir, name, rows[4::5])
        return query(spark, str(landing_dir), workspace.folder)

    return run_in_batches


def test_running_stream_updates_counts_and_deletes_old_releases(
    spark, workspace, tmp_path
):
    append_part_file(tmp_path, "listings", [])
    panel = Panel.of(
        table(spark, "editions", [edition("a")]),
        stream_table(spark, str(tmp_path), "listings"),
    )
    count_releases = workspace["counts"]
    leaderboard_releases = workspace["boards"]
    active_streams = [
        start_cohort_counts_stream(
            panel, count_releases, YearWindow(2026), interval="100 milliseconds"
        ),
        start_country_leaderboards_stream(
            panel, leaderboard_releases, interval="100 milliseconds"
        ),
    ]
    try:
        for row_id, year, expected_years in [
            (5, 2024, [2024]),
            (9, 2021, [2024]),
            (3, 2025, [2025]),
            (1, "tbd", []),
        ]:
            append_part_file(
                tmp_path,
                "listings",
                [{"row_id": row_id, "source_csv": "a", **amd(1, year)}],
            )
            for stream in active_streams:
                stream.processAllAvailable()
            assert_rows(
                count_releases.current().read("counts"),
                [("a", 0, build_year, 1) for build_year in expected_years],
            )
    finally:
        for stream in active_streams:
            stream.stop()
    assert len(leaderboard_releases.unused()) == 1


def test_stream_restart_raises_when_anchor_year_or_catalog_changes(
    spark, workspace, tmp_path
):
    append_part_file(tmp_path, "editions", [edition("2022"), edition("2024")])
    append_part_file(
        tmp_path, "listings", [{"row_id": 1, "source_csv": "2022", **amd(1)}]
    )
    for query in (streams.stream_cohort_counts, streams.stream_edition_churn):
        query(spark, str(tmp_path), workspace.folder)
    with pytest.raises(StaleInputError, match="another window"):
        streams.stream_cohort_counts(
            spark, str(tmp_path), workspace.folder, anchor_year=2024
        )
    append_part_file(tmp_path, "editions", [edition("2023")])
    with pytest.raises(StaleInputError, match="another catalog"):
        streams.stream_edition_churn(spark, str(tmp_path), workspace.folder)


def expected_load_states(data_dir):
    for file in source_files(data_dir):
        failure_reason = "unsupported" if file.kind == "xls" else "damaged"
        state = (
            ("loaded", len(file.rows), len(file.cohort))
            if file.lines
            else (failure_reason, None, None)
        )
        yield file.feed_id, file.name, file.file_id, file.versions, *state


def test_latest_file_version_is_loaded_regardless_of_arrival_order(
    rough_dir, workspace, feed_in_parts
):
    assert_rows(
        feed_in_parts(streams.stream_raw_file_loads, "raw_files"),
        expected_load_states(rough_dir),
    )
    loaded_df = read_loaded_rows(workspace["loaded_files"].current()).select(
        "file_id", "row_no", "cells"
    )
    assert_rows(
        loaded_df,
        [
            (file.file_id, *indexed_row)
            for file in source_files(rough_dir)
            for indexed_row in enumerate(file.rows)
        ],
    )


def test_loads_files_in_single_batch(spark, sample_dir):
    assert_rows(
        streams.stream_raw_file_loads(spark, sample_dir),
        expected_load_states(sample_dir),
    )


def test_stream_rejects_output_from_another_stream(spark, rough_dir, workspace):
    with workspace["country_leaderboards"].publish(batch_id=5):
        pass
    with pytest.raises(StreamingQueryException, match="ends at batch 5"):
        streams.stream_country_leaderboards(spark, rough_dir, workspace.folder)
