"""Tests for merging late-arriving data into stored tables."""

import pytest

from snaplens import YearWindow
from snaplens.operators.churn import year_transitions
from snaplens.plans import refresh
from snaplens.plans.cohort_phase import read_cohort
from snaplens.plans.edition_store import read_stored_panel
from snaplens.plans.registry import upsert_registry, read_registry
from tests.builders import amd, edition, intel, make_panel, table
from tests.comparing import assert_rows

WINDOW = YearWindow(2026)


@pytest.fixture
def loaded(spark, workspace):
    rows = {
        "2021": [amd(1)],
        "2022": [amd(1), amd(2)],
        "2024": [amd(2)],
        "2025": [amd(2), intel(3)],
    }
    return refresh.load_editions(make_panel(spark, rows), workspace)


@pytest.fixture
def reissues(spark):
    """Return three reissues: a backfill, an empty replacement, and a copy no newer than the loaded edition."""
    files = [edition("2023", modified=1), edition("2025", modified=1), edition("2021")]
    listing_rows = [
        {"reissue_id": 0, "row_id": 1, **amd(2)},
        {"reissue_id": 2, "row_id": 2, **amd(9)},
    ]
    reissue_rows = [
        {"reissue_id": reissue_id, **file} for reissue_id, file in enumerate(files)
    ]
    return table(spark, "edition_reissues", reissue_rows), table(
        spark, "reissued_listings", listing_rows
    )


def test_merge_recovers_from_interruption_and_is_idempotent(
    workspace, loaded, reissues, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "build_cohort", raise_interrupted)
        refresh.merge_reissues(*reissues, workspace)

    merged_release = refresh.merge_reissues(*reissues, workspace)
    assert refresh.merge_reissues(*reissues, workspace).token == merged_release.token
    log_df = merged_release.read("editions").select("source_csv", "stored_in")
    assert_rows(
        log_df,
        [("2021", loaded.number), ("2022", 1), ("2023", 2), ("2024", 1), ("2025", 2)],
    )

    expected = [
        ("2021", "1"),
        ("2022", "1"),
        ("2022", "2"),
        ("2023", "2"),
        ("2024", "2"),
    ]
    for release in (
        merged_release,
        workspace["cohort"].current(),
        forced_release := refresh.merge_reissues(*reissues, workspace, force=True),
    ):
        assert_rows(
            read_stored_panel(release).rows.select("source_csv", "server_key"), expected
        )
    assert forced_release.parts("rows") == [3]


def test_refreshed_transitions_match_full_rebuild(workspace, loaded, reissues):
    refresh.refresh_transitions(workspace, WINDOW)
    refresh.merge_reissues(*reissues, workspace)
    release = refresh.refresh_transitions(workspace, WINDOW)
    assert refresh.refresh_transitions(workspace, WINDOW).token == release.token

    transitions_df = release.read("transitions")
    assert_rows(
        transitions_df.drop("row_state"),
        year_transitions(read_cohort(workspace["cohort"].current()), WINDOW),
    )
    expected_states = [
        ("2022", "same"),
        ("2023", "new"),
        ("2024", "new"),
        ("2025", "changed"),
    ]
    assert_rows(
        transitions_df.select("current_source_csv", "row_state"), expected_states
    )


@pytest.mark.parametrize(
    "batches", [[["2021", "2022", "2023"]], [[], ["2023"], ["2021"], ["2023", "2022"]]]
)
def test_registry_upsert_is_independent_of_arrival_order(spark, workspace, batches):
    rows = {
        "2021": [amd(1, site="Old site", rmax="5"), amd(2)],
        "2022": [amd(1, site="New site"), amd(1, site="Repeat", country="Repeat")],
        "2023": [intel(1)],
    }
    for batch in batches:
        release = upsert_registry(
            make_panel(spark, {name: rows[name] for name in batch}), workspace
        )
    assert upsert_registry(make_panel(spark, rows), workspace).token == release.token
    expected = [
        ("1", "2021", "2023", 3, None, "New site", None, "Xeon Orrel", "5"),
        ("2", "2021", "2021", 1, None, None, None, "AMD Korvin", None),
    ]
    assert_rows(read_registry(release), expected)
