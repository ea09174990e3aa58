"""Test that validation avoids a full shuffle or sort of the listings. All systems are synthetic."""

from pathlib import Path

from snaplens.operators import lookup
from snaplens.operators.lookup import LookupTable
from snaplens.plans.intake import quarantine_listings
from snaplens.sources.tables import CELL_COLUMNS
from tests.builders import amd, make_panel
from tests.comparing import assert_rows


def test_only_duplicate_systems_are_shuffled_above_broadcast_threshold(
    spark, workspace, monkeypatch
):
    def spy_attach(table, rows, *args, **kwargs):
        shuffled_counts.append(rows.count())
        return original_attach(table, rows, *args, **kwargs)

    shuffled_counts = []
    original_attach = LookupTable.attach
    monkeypatch.setattr(LookupTable, "attach", spy_attach)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    panel = make_panel(
        spark,
        {
            "a": [*map(amd, range(500)), amd(7), amd(7, "soon"), amd(500, rmax="-1")],
            "b": [amd(7)],
        },
    )
    release = quarantine_listings(panel, workspace)

    listings_df = release.read("listings")
    errors = {
        500: ["repeated_key"],
        501: ["bad_year", "repeated_key"],
        502: ["bad_rmax"],
    }
    expected = [
        (row_id, errors.get(row_id, []), "quarantine" if row_id in errors else "sound")
        for row_id in range(504)
    ]
    assert_rows(listings_df.select("row_id", "problems", "verdict"), expected)
    assert_rows(
        listings_df.drop("problems", "verdict"),
        panel.rows.select("row_id", "source_csv", *CELL_COLUMNS),
    )
    assert {path.name for path in Path(release.path("listings")).iterdir()} == {
        "verdict=sound",
        "verdict=quarantine",
    }
    assert shuffled_counts == [3]
