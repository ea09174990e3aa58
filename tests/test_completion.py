"""Tests for missing-column imputation and the data it shuffles, using synthetic listings."""

import re

import pytest

from snaplens.operators import completion, lookup
from snaplens.operators.completion import impute_missing_columns
from tests.builders import edition, make_panel
from tests.comparing import assert_rows, physical_plan

A, B, EMPTY, C, NO_IDS = (f"a_{year}06.csv" for year in range(2020, 2025))
LISTINGS = {
    A: [
        {"system_id": "1", "country": "Chad"},
        {"system_id": "1", "country": "Peru"},
        {"system_id": "2"},
    ],
    B: [
        {"system_id": system_id, "site": "Lab"}
        for system_id in ("1.0", "1", "1", "2", "3", "4", " ", None)
    ],
    EMPTY: [],
    C: [
        {"system_id": system_id, "country": "Fiji"}
        for system_id in ("2", "3", " ", None)
    ],
    NO_IDS: [{"system_id": "1", "site": "Stray", "country": "Laos"}],
}
LAYOUTS = [edition(B, lacks=["country"]), edition(NO_IDS, lacks=["system_id", "site"])]


def shuffled_columns(df) -> list[set[str]]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", physical_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize("crowded", [False, True])
def test_imputation_handles_duplicate_blank_and_null_ids(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(lookup, "ROWS_PER_PART", 1)
    imputed = impute_missing_columns(make_panel(spark, LISTINGS, *LAYOUTS))
    assert_rows(
        imputed.select("row_id", "site", "country", "donors"),
        [
            *[
                (row_id, None, country, {})
                for row_id, country in enumerate(["Chad", "Peru", None])
            ],
            *[(row_id, "Lab", "Chad", {"country": A}) for row_id in (3, 4, 5)],
            (6, "Lab", None, {"country": A}),
            (7, "Lab", "Fiji", {"country": C}),
            *[(row_id, "Lab", None, {"country": None}) for row_id in (8, 9, 10)],
            *[(row_id, None, "Fiji", {}) for row_id in range(11, 15)],
            (15, None, "Laos", {"site": None}),
        ],
    )


def test_no_shuffle_when_no_listing_can_be_imputed(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    imputed = impute_missing_columns(make_panel(spark, LISTINGS, LAYOUTS[1]))
    assert not shuffled_columns(imputed)
    assert imputed.count() == 16


def test_donor_lookup_prunes_unneeded_columns(spark, monkeypatch):
    plans, build_lookup = [], lookup.LookupTable.of
    monkeypatch.setattr(
        completion.LookupTable,
        "of",
        lambda df: plans.append(physical_plan(df, "formatted")) or build_lookup(df),
    )
    impute_missing_columns(make_panel(spark, LISTINGS, *LAYOUTS))
    assert "country#" in plans[0]
    assert "power_kw#" not in plans[0]


def test_history_shuffle_excludes_edition_names_and_layouts(spark, monkeypatch):
    shuffles, build_lookup = [], lookup.LookupTable.of
    monkeypatch.setattr(
        completion.LookupTable,
        "of",
        lambda df: shuffles.extend(shuffled_columns(df)) or build_lookup(df),
    )
    impute_missing_columns(make_panel(spark, LISTINGS, *LAYOUTS))
    assert len(shuffles) == 2
    assert {"edition_seq", "id", "listing_count", "country"} in shuffles
