"""Example-based tests that define the semantics of the analysis operators."""

import pytest
from pyspark.sql import functions as F

from snaplens import YearWindow
from snaplens.functions.labels import OLDER_NVIDIA, Label
from snaplens.operators import accelerators, churn, leaderboards, succession, trends
from snaplens.operators.cohort import (
    cohort,
    filter_cohort_listings,
    filter_gpu_listings,
)
from snaplens.operators.counting import count_systems, fill_categories
from snaplens.operators.years import years_with_data
from tests.builders import amd, edition, intel, make_panel
from tests.comparing import assert_rows

WINDOW = YearWindow(2026)


@pytest.fixture
def two_editions(spark):
    def add_names(rows):
        return [{**row, "system_name": f"System {row['system_id']}"} for row in rows]

    earlier = [
        amd(1, 2024, accelerator="Instinct MI300A"),
        amd(2, 2022, accelerator="Instinct MI250X"),
        intel(3, 2020),
        intel(4, 2023),
    ]
    later = [amd(5, 2026), amd(6, 2025), amd(7, 2024), amd(8, 2021), intel(9, 2025)]
    editions = (
        edition("2024.csv", ["system_id", "site_id"]),
        edition("2026.csv", ["system_id", "site_id", "accelerator"]),
    )
    return make_panel(
        spark, {"2024.csv": add_names(earlier), "2026.csv": add_names(later)}, *editions
    )


def test_transitions_between_two_editions(two_editions):
    transitions_df = churn.year_transitions(
        filter_cohort_listings(two_editions), WINDOW
    ).drop("previous_source_csv", "current_source_csv")
    expected = [
        (2021, 0, 1, 1, 0, 1),
        (2022, 1, 0, 0, 1, -1),
        (2024, 1, 1, 1, 1, 0),
        (2025, 0, 1, 1, 0, 1),
        (2026, 0, 1, 1, 0, 1),
    ]
    assert_rows(transitions_df, expected)


def test_edition_growth_for_cohort_and_gpu_systems(two_editions):
    baseline = ("2024.csv", 202400, 2, None, None)
    assert_rows(
        trends.edition_growth(filter_cohort_listings(two_editions)),
        [baseline, ("2026.csv", 202600, 4, 2, "+100%")],
    )
    assert_rows(
        trends.edition_growth(filter_gpu_listings(two_editions)),
        [baseline, ("2026.csv", 202600, 0, 2, "-100%")],
    )


def test_year_window_keeps_years_with_data_or_falls_back(two_editions):
    windows_df = years_with_data(cohort(two_editions), WINDOW, YearWindow(2040, span=2))
    assert_rows(
        windows_df,
        [(2026, [2026, 2025, 2024, 2022, 2021], False), (2040, [2040, 2039], True)],
    )
    with pytest.raises(ValueError, match="at least one year"):
        YearWindow(2026, span=0)


def test_vendor_counts_distinguish_missing_accelerator_column_from_null(
    two_editions, rules
):
    counts_df = accelerators.vendor_counts(two_editions, rules)
    assert counts_df.count() == 10
    assert_rows(
        counts_df.where("server_count > 0"),
        [("2024.csv", 202400, "AMD", 2), ("2024.csv", 202400, "none", 2)],
    )


def test_server_key_is_chosen_per_edition(spark):
    rows = [
        {
            "system_id": "7.0",
            "system_name": " Alba",
            "computer": "Rack",
            "site_id": "3.0",
        },
        {},
    ]
    missing_cols = {
        "a": [],
        "b": ["system_id"],
        "c": ["system_id", "system_name", "site_id"],
        "d": ["system_id", "system_name", "computer"],
    }
    panel = make_panel(
        spark,
        dict.fromkeys(missing_cols, rows),
        *[edition(name, cols) for name, cols in missing_cols.items()],
    )
    keys = [row.server_key for row in panel.rows.orderBy("row_id").collect()]
    assert keys == ["7", "nan", " Alba::3", "nan::nan", "Rack", "nan", "6", "7"]


def test_filtering_and_deduplication_order(spark):
    panel = make_panel(spark, {"a": [intel(1), amd(1), amd(2, "tbd"), amd(2, 2025)]})
    assert_rows(cohort(panel).rows.select("row_id"), [(1,), (2,)])
    assert_rows(
        trends.year_counts(filter_cohort_listings(panel), WINDOW), [(1, 2024, 1)]
    )
    assert_rows(trends.country_counts(panel, WINDOW), [("a", 0, "Unknown", 2)])
    assert_rows(
        trends.interconnect_counts(panel, WINDOW), [("a", 0, "Unknown", 2, 1, 0)]
    )


def test_empty_editions_remain_in_series(spark):
    members = filter_cohort_listings(
        make_panel(
            spark,
            {"2021": [amd(1)], "2022": [], "2023": [amd("1.0")], "2024": [intel(1)]},
        )
    )
    changes_df = churn.membership_changes(members, WINDOW).select(
        "current_source_csv", "direction"
    )
    assert_rows(
        changes_df, [("2022", "dropped"), ("2023", "added"), ("2024", "dropped")]
    )
    assert_rows(trends.top_countries(members, WINDOW), [])
    assert_rows(trends.interconnect_trend(members), [])
    counts_panel = members.with_rows(trends.year_counts(members, WINDOW))
    assert_rows(trends.newest_year_counts(counts_panel), [("2023", 202300, 2024, 1)])


def test_countries_can_be_filtered_and_ties_break_by_name(spark):
    panel = make_panel(spark, {"a": [amd(1, country="b"), amd(2, country="Z"), amd(3)]})
    assert_rows(
        trends.country_counts(panel, WINDOW, ["b", "Unknown"]).select("country"),
        [("b",), ("Unknown",)],
    )
    assert_rows(trends.country_counts(panel, WINDOW, []), [])
    assert_rows(
        trends.top_countries(panel, WINDOW, limit=2),
        [(1, "Unknown", 1, "a"), (2, "Z", 1, "a")],
    )


@pytest.mark.parametrize(
    ("lacks", "ranks"), [([], ["10"]), (["processor_technology"], ["9", "-"])]
)
def test_processor_leaderboard_uses_technology_column_when_present(
    spark, rules, lacks, ranks
):
    rows = [
        amd(1, list_rank="-"),
        intel(2, list_rank="10", processor_technology="Zen-4"),
        amd(3, list_rank="9"),
    ]
    leaderboard_df = leaderboards.amd_leaderboards(
        make_panel(spark, {"a": rows}, edition("a", lacks)), rules
    )
    assert [row.list_rank for row in leaderboard_df.orderBy("place").collect()] == ranks


def test_model_breakdown_hides_remainders_unless_requested(spark, rules):
    models = [
        "NVIDIA H100",
        "NVIDIA A100",
        "NVIDIA L4",
        "Instinct MI100",
        "Lumex",
        None,
        "64",
    ]
    panel = make_panel(
        spark,
        {
            "a": [
                amd(system_id, accelerator=model)
                for system_id, model in enumerate(models)
            ]
        },
    )

    def render_breakdown(show_remainders):
        rows = (
            accelerators.model_breakdown(panel, rules, show_remainders)
            .orderBy("place")
            .collect()
        )
        return [f"{' ' * row.depth}{row.item} {row.server_count}" for row in rows]

    expected = [
        "Total systems 7",
        " NVIDIA 3",
        "  H100 1",
        f"  {OLDER_NVIDIA} 2",
        "   A100 variants 1",
        "   Other Ampere and older 1",
    ]
    expected += [" AMD 1", "  Other AMD 1", " other 1", "  Lumex 1", " none 2"]
    assert render_breakdown(True) == expected
    assert render_breakdown(False) == [line for line in expected if "Other" not in line]


def test_supports_custom_cohorts_and_labels(two_editions):
    old_df = trends.custom_cohort_counts(
        two_editions, {"old": lambda df: df.where("build_year < 2023")}, WINDOW
    )
    assert_rows(
        old_df,
        [("old", "2024.csv", 202400, 2022, 1), ("old", "2026.csv", 202600, 2021, 1)],
    )

    age_label = Label(
        "age",
        F.when(F.col("build_year") > 2024, "new").otherwise("old"),
        frozenset({"build_year"}),
    )
    counts_df = fill_categories(
        two_editions, count_systems(two_editions, age_label), "age", ["new"]
    )
    assert_rows(
        counts_df, [("2024.csv", 202400, "new", 0), ("2026.csv", 202600, "new", 3)]
    )


def test_successor_chain_can_span_all_editions(spark):
    panel = make_panel(
        spark, {str(2001 + step): [amd(step, site_id="1")] for step in range(18)}
    )
    expected = [
        (str(step), str(step + 1) if step < 17 else None, "17", 17 - step, True)
        for step in range(18)
    ]
    assert_rows(succession.build_successor_chains(panel), expected)
