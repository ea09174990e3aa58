"""Each report dataset scans only the trend partitions it needs. All listings are synthetic."""

import re

from snaplens.operators import lookup
from snaplens.operators.years import YearWindow
from snaplens.plans.runs import run_analysis
from snaplens.sources.releases import Release
from tests.builders import amd, edition, intel, make_panel
from tests.comparing import assert_rows, physical_plan

A = "a_202301.csv"
EMPTY = "a_202306.csv"
C = "a_202401.csv"
TRENDS_BY_REPORT = {
    "cohort_growth": {"cohort_size"},
    "accelerator_vendor_matrix": {"cohort_accelerators", "all_accelerators"},
    "country_trend": {"countries"},
    "build_year_trends": {"cohort_years", "gpu_years"},
}


def test_datasets_prune_trend_partitions_and_handle_edge_case_listings(
    spark, workspace, rules, monkeypatch
):
    listing_without_id = amd(0, country="Peru") | {"system_id": None}
    listings = {
        A: [
            amd(1, country="Chad"),
            amd(1, country="Peru"),
            amd(2, year="unknown"),
            intel(3),
        ],
        EMPTY: [],
        C: [amd(1, country="Chad"), listing_without_id, listing_without_id],
    }
    plans, original_write = {}, Release.write

    def write_spy(release, name, df, *args, **options):
        plans[name] = physical_plan(df, "formatted")
        original_write(release, name, df, *args, **options)

    monkeypatch.setattr(Release, "write", write_spy)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    panel = make_panel(spark, listings, edition(A, lacks=["accelerator"]))
    report = run_analysis(panel, rules, workspace, YearWindow(2026))

    assert_rows(
        report.read("cohort_growth").select("source_csv", "server_count"),
        [(A, 2), (EMPTY, 0), (C, 2)],
    )
    assert_rows(
        report.read("country_trend").select(
            "source_csv", "country", "place", "server_count"
        ),
        [(A, "Chad", 1, 1), (A, "Peru", 2, 0), (C, "Chad", 1, 1), (C, "Peru", 2, 1)],
    )
    assert_rows(report.read("gpu_system_growth").select("amd_gpu_count"), [(0,)] * 3)
    for name, trends in TRENDS_BY_REPORT.items():
        assert (
            set(re.findall(r"PartitionFilters: .*trend#\d+ = (\w+)", plans[name]))
            == trends
        )
