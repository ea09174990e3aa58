"""Test queries against hand-calculated results for three small edition histories. All systems are synthetic."""

import pytest

from snaplens.cli import discover_queries
from tests.builders import append_part_file, amd, day, edition, intel, raw_file
from tests.comparing import assert_rows

A = "PERF_202306.csv"
B = "PERF_202311.csv"
C = "PERF_202406.csv"
HISTORY = {
    A: [
        amd(1, 2022, country="Peru", rmax="90"),
        amd(2, 2022, country="Chad", rmax="10"),
        intel(3, 2021),
    ],
    B: [
        amd(1, 2022, rmax="90"),
        amd(3, 2023, rmax="60", accelerator="MI300A"),
        amd(3, 2024),
    ],
    C: [
        amd(2, 2022, country="Chad"),
        amd(3, 2023, country="Chad", accelerator="MI300A"),
        amd(4, 2024, country="Peru"),
    ],
}
RULES = [
    ("cpu_vendor", "processor_generation", "amd", "AMD"),
    ("cpu_vendor", "processor_generation", "xeon", "Intel"),
    ("accelerator_vendor", "accelerator", "mi300a", "AMD"),
]

# Maps each query name to (filter condition, selected columns, expected rows).
EXPECTED = {
    "country_trend": (
        "true",
        "source_csv, country, place, server_count",
        [(A, "Chad", 1, 1), (A, "Peru", 2, 1), (C, "Chad", 1, 2), (C, "Peru", 2, 1)],
    ),
    "cpu_vendor_trend": (
        "server_count > 0",
        "source_csv, processor_technology_vendor, server_count",
        [(A, "AMD", 2), (A, "Intel", 1), (B, "AMD", 2), (C, "AMD", 3)],
    ),
    "gpu_vendor_trend": (
        "gpu_vendor = 'AMD'",
        "source_csv, server_count",
        [(A, 0), (B, 1), (C, 1)],
    ),
    "manufacturer_trend": (
        "manufacturer_group = 'Unknown'",
        "source_csv, server_count",
        [(A, 3), (B, 2), (C, 3)],
    ),
    "accelerator_share_growth": (
        "population = 'all' AND accelerator_vendor = 'AMD'",
        "source_csv, server_count, share_label, growth_label",
        [(A, 0, "0%", None), (B, 1, "100%", "new"), (C, 1, "100%", "0%")],
    ),
    "performance_concentration": (
        "top_percent = 50",
        "source_csv, server_count, cutoff_rmax, rmax_share",
        [(A, 1, 90.0, 0.9), (B, 1, 90.0, 0.6)],
    ),
    "fill_lacking_columns": (
        "true",
        "row_id, column_name, donor_csv, cell",
        [(3, "country", A, "Peru"), (4, "country", A, None), (5, "country", A, None)],
    ),
    "cohort_change_reasons": (
        "true",
        "current_source_csv, reason, server_count",
        [
            (B, "switched_in", 1),
            (B, "left_list", 1),
            (C, "returned", 1),
            (C, "new", 1),
            (C, "left_list", 1),
        ],
    ),
    "churn_by_manufacturer": (
        "true",
        "current_source_csv, manufacturer_group, previous_count, current_count, added, dropped, churn_rate",
        [(B, "Unknown", 3, 2, 0, 1, 1 / 3), (C, "Unknown", 2, 3, 2, 1, 0.5)],
    ),
    "listing_spells": (
        "server_key <> '4'",
        "server_key, spell_no, first_csv, last_csv, edition_count, ongoing",
        [
            ("1", 1, A, B, 2, False),
            ("2", 1, A, A, 1, False),
            ("2", 2, C, C, 1, True),
            ("3", 1, A, C, 3, True),
        ],
    ),
    "retention_by_entry_edition": (
        "true",
        "entry_csv, source_csv, editions_later, entered, still_listed, retention",
        [
            (A, A, 0, 3, 3, 1.0),
            (A, B, 1, 3, 2, 2 / 3),
            (A, C, 2, 3, 2, 2 / 3),
            (C, C, 0, 1, 1, 1.0),
        ],
    ),
    "system_version_history": (
        "server_key IN ('2', '3')",
        "server_key, version_no, valid_from_csv, valid_to_csv, accelerator",
        [
            ("2", 1, A, B, None),
            ("2", 2, C, None, None),
            ("3", 1, A, B, None),
            ("3", 2, B, None, "MI300A"),
        ],
    ),
    "market_cube": (
        f"source_csv = '{A}' AND rolled_up IN (3, 5, 7)",
        "rolled_up, country, cpu_vendor, server_count, total_rmax",
        [
            (3, "Chad", "*", 1, 10.0),
            (3, "Peru", "*", 1, 90.0),
            (3, "Unknown", "*", 1, 0.0),
            (5, "*", "AMD", 2, 100.0),
            (5, "*", "Intel", 1, 0.0),
            (7, "*", "*", 3, 100.0),
        ],
    ),
}


def at(site_id: str, site: str, system_name: str, rmax: int, rank: object) -> dict:
    return {
        "site_id": site_id,
        "site": site,
        "system_name": system_name,
        "rmax": str(rmax),
        "list_rank": str(rank),
    }


# Site 7 changes vendor and name, Cedar gets a new system ID, and AMD's total Rmax quadruples each year.
X = "PERF_202206.csv"
Y = "PERF_202306.csv"
Z = "PERF_202406.csv"
ECO = "eco_top_202406.csv"
SITE_HISTORY = {
    X: [
        intel(10, **at("7", "North Lab", "Ash", 10, 3)),
        intel(11, **at("7", "North Lab", "Birch", 30, 1)),
        amd(20, **at("8", "South Lab", "Cedar", 20, 2)),
    ],
    Y: [
        amd(12, **at("7.0", "North Labs", "Dogwood", 15, 3)),
        amd(13, **at("7", "North Lab", "Elm", 25, 2)),
        amd(21, **at("8", "South Lab", "Cedar", 40, 1)),
    ],
    Z: [
        amd(13, **at("7", "Polar Centre", "Elm", 250, 1)),
        amd(21, **at("8", "South Lab", "Cedar", 40, "second")),
        amd(30, **at("9", "Mouth Lab", "Fir", 30, 3)),
    ],
    ECO: [amd(30, list_rank="1"), amd(40, list_rank="2")],
}
REISSUE_OF_X = [
    SITE_HISTORY[X][0],
    {**SITE_HISTORY[X][1], "country": "Peru", "rmax": "31"},
    amd(22),
]
SOURCE_DAYS = {"a.csv": 5, "b.csv": 1}
OUTPUT_DAYS = {
    "csv/a.csv": 3,
    "csv/b.csv": 1,
    "cohort/a_amd.csv": 9,
    "cohort/b_amd.csv": 2,
    "year_tables": 9,
}

SITE_EXPECTED = {
    "rank_movement": (
        "true",
        "current_source_csv, server_key, previous_rank, current_rank, places_gained, rmax_ratio",
        [(Z, "13", 2.0, 1.0, 1.0, 10.0), (Z, "21", 1.0, None, None, 1.0)],
    ),
    "list_crossover": (
        "true",
        "server_key, listed_in, perf_rank, eco_rank",
        [
            ("13", "perf", 1.0, None),
            ("21", "perf", None, None),
            ("30", "both", 3.0, 1.0),
            ("40", "eco", None, 2.0),
        ],
    ),
    "survival_by_cpu_vendor": (
        "true",
        "cpu_vendor, duration, at_risk, exits, censored, survival",
        [("AMD", 1, 4, 1, 1, 0.75), ("AMD", 2, 2, 0, 2, 0.75)],
    ),
    "forecast_vendor_performance": (
        "true",
        "cpu_vendor, point_count, yearly_factor, forecast_rmax",
        [("AMD", 3, 4.0, 1280.0)],
    ),
    "link_system_identities": (
        "id_count > 1",
        "system_id, identity_id, id_count",
        [("20", "20", 2), ("21", "20", 2)],
    ),
    "churn_after_identity_linking": (
        "true",
        "current_source_csv, added_ids, dropped_ids, added_identities, dropped_identities",
        [(Y, 3, 3, 2, 2), (Z, 1, 1, 1, 1)],
    ),
    "merge_site_aliases": (
        "alias_count > 1",
        "site, listing_count, canonical_site, alias_count",
        [
            ("North Lab", 3, "North Lab", 3),
            ("North Labs", 1, "North Lab", 3),
            ("Polar Centre", 1, "North Lab", 3),
        ],
    ),
    "similar_site_names": (
        "true",
        "name_a, name_b, listings_a, listings_b",
        [("Mouth Lab", "South Lab", 1, 3), ("North Lab", "North Labs", 3, 1)],
    ),
    "site_portfolios": (
        "site_id = '7'",
        "source_csv, server_count, amd_count, maker_count, total_rmax, median_rmax, flagship_key",
        [
            (X, 2, 0, 1, 40.0, 20.0, "11"),
            (Y, 2, 2, 1, 40.0, 20.0, "13"),
            (Z, 1, 1, 1, 250.0, 250.0, "13"),
        ],
    ),
    "site_replacements": (
        "true",
        "current_source_csv, server_key, replacement_key, replacement_rmax",
        [
            (Y, "10", "12", 15.0),
            (Y, "11", None, None),
            (Y, "20", "21", 40.0),
            (Z, "12", None, None),
        ],
    ),
    "vendor_switch_matrix": (
        "true",
        "current_source_csv, from_vendor, to_vendor, site_count",
        [(Y, "Intel", "AMD", 1), (Y, "AMD", "AMD", 1), (Z, "AMD", "AMD", 2)],
    ),
    "reissue_differences": (
        "true",
        "server_key, difference, changed_columns",
        [
            ("11", "changed", "country,rmax"),
            ("20", "removed", None),
            ("22", "added", None),
        ],
    ),
    "plan_stale_outputs": (
        "true",
        "output_path, reason, rebuild",
        [
            ("csv/a.csv", "older", True),
            ("cohort/a_amd.csv", "input_rebuilt", True),
            ("csv/b.csv", "fresh", False),
            ("cohort/b_amd.csv", "fresh", False),
            ("year_tables", "input_rebuilt", True),
            ("report", "missing", True),
        ],
    ),
}


def interconnect_cells(family: str | None, **cells: str) -> dict:
    return {"interconnect_family": family, **cells}


# System 1 is duplicated in A, and its first row has a different CPU.
# B is marked as missing the accelerator, interconnect_family and processor_technology columns.
HARDWARE_HISTORY = {
    A: [
        intel(
            1,
            2022,
            **interconnect_cells(
                "Infiniband",
                accelerator="Lumex",
                list_rank="10",
                rmax="30",
                power_kw="10",
            ),
        ),
        amd(
            1,
            2022,
            **interconnect_cells(
                "Gigabit Ethernet",
                accelerator="mi300a",
                list_rank="9",
                rmax="99",
                power_kw="1",
            ),
        ),
        amd(
            2,
            2022,
            **interconnect_cells(
                " ethernet",
                accelerator="1,024",
                processor_technology="AMD",
                rmax="10",
                power_kw="2",
            ),
        ),
    ],
    B: [amd(1, 2022, **interconnect_cells("Ethernet", computer="Instinct rack"))],
    C: [
        amd(1, 2022, **interconnect_cells("Ethernet", accelerator=" Lumex")),
        amd(3, 2024, **interconnect_cells(None, accelerator="MI300A")),
        amd(4, 2024, **interconnect_cells(" ")),
        amd(5, 2021, **interconnect_cells("Slingshot")),
        amd(6, 2020, **interconnect_cells("Slingshot")),
    ],
}
HARDWARE_EXPECTED = {
    "edition_year_interconnect_counts": (
        "true",
        "source_csv, combo_label, server_count",
        [
            (A, "2022 | Ethernet", 2),
            (C, "2022 | Ethernet", 1),
            (C, "2024 | Unknown", 2),
            (C, "2021 | Slingshot", 1),
        ],
    ),
    "year_interconnect_trend": (
        "true",
        "source_csv, place, build_year, interconnect_family, server_count",
        [
            *[
                (A, 1, 2024, "Unknown", 0),
                (A, 2, 2021, "Slingshot", 0),
                (A, 3, 2022, "Ethernet", 2),
            ],
            *[
                (C, 1, 2024, "Unknown", 2),
                (C, 2, 2021, "Slingshot", 1),
                (C, 3, 2022, "Ethernet", 1),
            ],
        ],
    ),
    "accelerator_vendor_matrix": (
        "nvidia_count = 0 AND intel_count = 0 AND startswith(source_csv, 'PERF')",
        "population, source_csv, amd_count, other_count, accelerated_count",
        [
            *[("all", A, 0, 1, 1), ("all", B, 0, 0, 0), ("all", C, 1, 1, 2)],
            *[("cohort", A, 1, 0, 1), ("cohort", B, 0, 0, 0), ("cohort", C, 1, 1, 2)],
        ],
    ),
    "custom_classifier_counts": (
        f"source_csv = '{A}'",
        "rule_set, rule_label, server_count",
        [
            ("cpu_vendor", "AMD", 1),
            ("cpu_vendor", "Intel", 1),
            ("accelerator_vendor", "AMD", 0),
        ],
    ),
    "rule_coverage_audit": (
        "true",
        "rule_id, match_count, text_count",
        [(0, 8, 1), (1, 1, 1), (2, 2, 2)],
    ),
    "unmatched_values": (
        "true",
        "place, cell_text, listing_count, edition_count",
        [(1, "Lumex", 2, 2)],
    ),
    "column_fill_profile": (
        "column_name = 'interconnect_family' AND row_count > 0",
        "source_csv, is_present, row_count, null_count, blank_count, distinct_count, max_length",
        [
            (A, True, 3, 0, 0, 3, 16),
            (B, False, 1, 0, 0, 1, 8),
            (C, True, 5, 1, 1, 3, 9),
        ],
    ),
    "dedupe_systems": (
        f"source_csv = '{A}'",
        "server_key, row_id, processor_generation, copies, conflicting",
        [("1", 0, "Xeon Orrel", 2, True), ("2", 2, "AMD Korvin", 1, False)],
    ),
    "cohort_definition_overlap": (
        f"source_csv <> '{C}' AND listing_count = 1",
        "source_csv, by_generation, by_technology, by_accelerator",
        [
            (A, False, False, False),
            (A, True, False, True),
            (A, True, True, False),
            (B, True, True, False),
        ],
    ),
    "filter_amd_gpu_listings": (
        "true",
        "row_id, matched_column, matched_cell",
        [
            (1, "accelerator", "mi300a"),
            (3, "computer", "Instinct rack"),
            (5, "accelerator", "MI300A"),
        ],
    ),
    "vendor_performance_share": (
        f"source_csv <> '{C}'",
        "source_csv, cpu_vendor, total_rmax, count_share, rmax_share",
        [
            (A, "Intel", 30.0, 0.5, 0.75),
            (A, "AMD", 10.0, 0.5, 0.25),
            (B, "AMD", 0.0, 1.0, None),
        ],
    ),
    "top_systems_per_edition": (
        f"source_csv = '{A}'",
        "place, list_rank",
        [(1, "9"), (2, "10"), (3, None)],
    ),
    "efficiency_ranking": (
        "true",
        "server_key, gflops_per_watt, efficiency_rank",
        [("2", 5.0, 1), ("1", 3.0, 2)],
    ),
    "transitions_within_list": (
        "build_year = 2022",
        "list_name, previous_source_csv, current_source_csv, previous_count, added, dropped",
        [("perf", A, B, 2, 0, 1), ("perf", B, C, 1, 0, 0)],
    ),
    "approx_common_configurations": (
        "listing_count > 1",
        "processor_generation, accelerator, interconnect_family, listing_count",
        [("AMD Korvin", "", "Slingshot", 2)],
    ),
}


def write_history(data_dir, history, editions):
    rows = [
        {"source_csv": source_csv, **row}
        for source_csv, edition_rows in history.items()
        for row in edition_rows
    ]
    columns = (
        "rule_id",
        "rule_order",
        "rule_set",
        "target_column",
        "rule_regex",
        "rule_label",
    )
    append_part_file(data_dir, "editions", editions)
    append_part_file(
        data_dir,
        "listings",
        [{"row_id": row_id, **row} for row_id, row in enumerate(rows)],
    )
    append_part_file(
        data_dir,
        "label_rules",
        [
            dict(zip(columns, (i, i, *rule), strict=True))
            for i, rule in enumerate(RULES)
        ],
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    editions = [edition(A), edition(B, lacks=["country"]), edition(C)]
    return write_history(tmp_path_factory.mktemp("history"), HISTORY, editions)


@pytest.fixture(scope="module")
def site_history_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("site_history")
    sources = [
        raw_file(i, name, b"Rank\n1\n", modified_day)
        for i, (name, modified_day) in enumerate(SOURCE_DAYS.items())
    ]
    outputs = [
        {"feed_id": 1, "output_path": path, "modified_at": day(modified_day)}
        for path, modified_day in OUTPUT_DAYS.items()
    ]
    append_part_file(data_dir, "edition_reissues", [{"reissue_id": 1, **edition(X)}])
    append_part_file(
        data_dir,
        "reissued_listings",
        [{"reissue_id": 1, "row_id": i, **row} for i, row in enumerate(REISSUE_OF_X)],
    )
    append_part_file(data_dir, "feeds", [{"feed_id": 1, "forced": False}])
    append_part_file(data_dir, "raw_files", sources)
    append_part_file(data_dir, "working_files", outputs)
    return write_history(
        data_dir,
        SITE_HISTORY,
        [edition(X), edition(Y), edition(Z), edition(ECO, list_name="eco")],
    )


@pytest.fixture(scope="module")
def hardware_history_dir(tmp_path_factory):
    incomplete_edition = edition(
        B, lacks=["accelerator", "interconnect_family", "processor_technology"]
    )
    editions = [
        edition(A),
        edition("eco_top_202306.csv", list_name="eco"),
        incomplete_edition,
        edition(C),
    ]
    return write_history(
        tmp_path_factory.mktemp("hardware_history"), HARDWARE_HISTORY, editions
    )


def assert_example(result_df, condition, columns, expected_rows):
    assert_rows(result_df.where(condition).select(columns.split(", ")), expected_rows)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, history_dir, name):
    assert_example(discover_queries()[name](spark, history_dir), *EXPECTED[name])


@pytest.mark.parametrize("name", SITE_EXPECTED)
def test_query_returns_expected_rows_for_site_history(spark, site_history_dir, name):
    assert_example(
        discover_queries()[name](spark, site_history_dir), *SITE_EXPECTED[name]
    )


@pytest.mark.parametrize("name", HARDWARE_EXPECTED)
def test_query_returns_expected_rows_for_hardware_history(
    spark, hardware_history_dir, name
):
    assert_example(
        discover_queries()[name](spark, hardware_history_dir), *HARDWARE_EXPECTED[name]
    )
