"""Report phase: build the datasets for the nine report pages as named tables."""

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from snaplens.errors import StaleInputError
from snaplens.functions import labels
from snaplens.functions.detection import AMD_WORD_PATTERN
from snaplens.functions.rules import RulePack
from snaplens.operators import accelerators, trends
from snaplens.operators.cohort import is_gpu_listing
from snaplens.operators.labelling import get_input_columns
from snaplens.operators.leaderboards import amd_leaderboards
from snaplens.operators.lookup import LookupTable
from snaplens.operators.ordered import key_hash
from snaplens.operators.trend_panels import TrendSpec, count_trends, build_trend_lines
from snaplens.operators.years import YearWindow, with_years
from snaplens.panel import Panel
from snaplens.plans.cohort_phase import read_cohort
from snaplens.plans.edition_store import audit
from snaplens.plans.workspace import Workspace
from snaplens.plans.year_phase import require_cohort_and_year_tables
from snaplens.session import run_concurrently
from snaplens.sources.releases import Release
from snaplens.sources.scratch import as_table

# Maps each dataset to its report page.
REPORT_PAGES = {
    "cohort_growth": 1,
    "latest_build_year_counts": 1,
    "build_year_trends": 1,
    "gpu_system_growth": 2,
    "top_countries": 3,
    "country_trend": 3,
    "interconnect_trend": 4,
    "year_interconnect_trend": 4,
    "accelerator_share_growth": 5,
    "latest_leaderboards": 6,
    "cpu_vendor_trend": 7,
    "gpu_vendor_trend": 7,
    "manufacturer_trend": 7,
    "accelerator_vendor_matrix": 8,
    "accelerator_model_breakdown": 9,
}

# Maps each dataset plotted as lines or bars across editions to the SQL expression for a row's series name.
_TREND_CATEGORIES = {
    "cohort_growth": "'all'",
    "gpu_system_growth": "'all'",
    "build_year_trends": "population || ':' || build_year",
    "country_trend": "country",
    "interconnect_trend": "interconnect_family",
    "year_interconnect_trend": "combo_label",
    "accelerator_share_growth": "population || ':' || accelerator_vendor",
    "cpu_vendor_trend": "processor_technology_vendor",
    "gpu_vendor_trend": "gpu_vendor",
    "manufacturer_trend": "manufacturer_group",
}

_FILE_STATE_COLUMNS = ("source_csv", "modified_at", "state")


def _cohort_trends(rules: RulePack, window: YearWindow) -> dict[str, TrendSpec]:
    year = f"if(build_year BETWEEN {window.first:d} AND {window.anchor:d}, build_year, NULL)"
    family = labels.interconnect_family()
    network_options = {"needs": "interconnect_family", "axis": "counted"}
    country = f"nvl2({year}, country, NULL)"
    year_and_family = f"{year} || ' | ' || interconnect_family"
    return {
        "cohort_size": TrendSpec("'all'"),
        "cohort_years": TrendSpec(year, ["build_year"], series="any", axis="counted"),
        "cohort_accelerators": TrendSpec(
            "accelerator_vendor",
            [labels.accelerator_vendor(rules)],
            needs="accelerator",
        ),
        "countries": TrendSpec(
            country,
            ["build_year", labels.country()],
            needs="country",
            series=10,
            axis="shown",
        ),
        "networks": TrendSpec(
            "interconnect_family", [family], series="latest", **network_options
        ),
        "year_networks": TrendSpec(
            year_and_family, ["build_year", family], series=20, **network_options
        ),
    }


def _market_trends(rules: RulePack) -> dict[str, TrendSpec]:
    vendors = [labels.accelerator_vendor(rules), labels.gpu_vendor()]
    manufacturer = f"if(has_manufacturer, manufacturer_group, '{labels.UNKNOWN}')"
    return {
        "gpu_size": TrendSpec("if(has_gpu, 'all', NULL)", ["has_gpu", "gpu_year"]),
        "gpu_years": TrendSpec(
            "gpu_year", ["has_gpu", "gpu_year"], series="any", axis="counted"
        ),
        "all_accelerators": TrendSpec(
            "accelerator_vendor", vendors, needs="accelerator"
        ),
        "gpu_vendors": TrendSpec(
            "gpu_vendor", vendors, needs="accelerator", series=labels.GPU_VENDORS
        ),
        "cpu_vendors": TrendSpec(
            "cpu_vendor", [labels.cpu_vendor(rules)], series=labels.CPU_VENDORS
        ),
        "makers": TrendSpec(
            manufacturer,
            ["has_manufacturer", labels.manufacturer_group(rules)],
            series=10,
        ),
    }


def _systems_with_gpu_columns(panel: Panel, years: DataFrame, cells: set[str]) -> Panel:
    """Return each system with the `cells` of its first listing, has_gpu and gpu_year, using a single scan.

    gpu_year is the build year of the system's first GPU listing within the report's year window.
    """
    keys = [*panel.edition, "server_key"]
    listing = F.struct("row_id", *sorted(cells - {"has_gpu", "gpu_year"}))
    return panel.with_rows(
        with_years(panel, years)
        .rows.withColumns({"first": listing, "has_gpu": is_gpu_listing(panel)})
        .withColumn(
            "gpu",
            F.expr(
                "if(has_gpu AND array_contains(years, build_year), (row_id, build_year), NULL)"
            ),
        )
        .groupBy(key_hash(keys), *keys)
        .agg(
            F.min("first").alias("first"),
            F.max("has_gpu").alias("has_gpu"),
            F.min("gpu").alias("gpu"),
        )
        .selectExpr(*panel.edition, "first.*", "has_gpu", "gpu.build_year AS gpu_year")
    )


def _bar_datasets(counts: Panel) -> dict[str, DataFrame]:
    """Build the datasets that depend only on the output of `count_trends`."""

    def select_trend(trend: str, category: str = "category") -> DataFrame:
        return counts.rows.where(F.col("trend") == trend).selectExpr(
            *counts.edition, category, "server_count"
        )

    vendor = "category AS accelerator_vendor"
    year = "try_cast(category AS int) AS build_year"
    vendors = trends.union_populations(
        counts,
        {
            name: select_trend(f"{name}_accelerators", vendor)
            for name in ("cohort", "all")
        },
    )
    years = trends.union_populations(
        counts,
        {name: select_trend(f"{name}_years", year) for name in ("cohort", "gpu")},
    )
    return {
        "accelerator_share_growth": accelerators.share_growth_from_counts(vendors),
        "accelerator_vendor_matrix": accelerators.vendor_matrix_from_counts(vendors),
        "latest_build_year_counts": trends.newest_year_counts(years),
        "cohort_growth": trends.edition_growth(
            counts.with_rows(select_trend("cohort_size"))
        ),
        "gpu_system_growth": trends.edition_growth(
            counts.with_rows(select_trend("gpu_size")), "amd_gpu_count"
        ),
    }


def _line_datasets(panel: Panel, points: DataFrame) -> dict[str, DataFrame]:
    """Build the datasets selected from the output of `build_trend_lines`."""

    def select_trend(trend: str, *columns: str) -> DataFrame:
        trend_points = points.where(F.col("trend") == trend)
        return trend_points.selectExpr(
            *panel.scope, "source_csv", "list_edition", *columns, "server_count"
        )

    year = "try_cast(substring_index(category, ' | ', 1) AS int) AS build_year"
    family = "substring(category, instr(category, ' | ') + 3) AS interconnect_family"
    years = {name: select_trend(f"{name}_years", year) for name in ("cohort", "gpu")}
    countries = select_trend("countries", "category AS country", "place")
    top_countries = countries.join(
        panel.editions.where("edition_seq = last_seq"),
        [*panel.scope, "source_csv"],
        "left_semi",
    )
    return {
        "top_countries": top_countries.select(
            *panel.scope, "place", "country", "server_count", "source_csv"
        ),
        "country_trend": countries,
        "build_year_trends": trends.union_named_results("population", years),
        "interconnect_trend": select_trend(
            "networks", "category AS interconnect_family", "place"
        ),
        "year_interconnect_trend": select_trend(
            "year_networks", "category AS combo_label", year, family, "place"
        ),
        "cpu_vendor_trend": select_trend(
            "cpu_vendors", "category AS processor_technology_vendor"
        ),
        "gpu_vendor_trend": select_trend("gpu_vendors", "category AS gpu_vendor"),
        "manufacturer_trend": select_trend(
            "makers", "category AS manufacturer_group", "place"
        ),
    }


def _latest_datasets(panel: Panel, rules: RulePack) -> dict[str, DataFrame]:
    """Build the datasets that read only the latest edition."""
    return {
        "accelerator_model_breakdown": accelerators.model_breakdown(panel, rules),
        "latest_leaderboards": amd_leaderboards(panel, rules),
    }


def _write_trends(
    release: Release,
    panel: Panel,
    members: Panel,
    year_tables: Release,
    rules: RulePack,
) -> list[tuple]:
    """Write the datasets for all trend panels, scanning the listings and the cohort once each.

    Counts and points are partitioned by trend because each of their many consumers reads only one or a few trends.
    """
    cohort_specs = _cohort_trends(rules, YearWindow(**year_tables.facts["window"]))
    market_specs = _market_trends(rules)
    input_columns = {
        column
        for spec in market_specs.values()
        for column in get_input_columns(*spec.dimensions)
    }
    systems = _systems_with_gpu_columns(
        panel, year_tables.read("year_window"), input_columns
    )
    lookup = LookupTable.of(
        count_trends(members, cohort_specs).union(count_trends(systems, market_specs)),
        ["trend"],
    )
    # Coalesce a small counts table to one partition so downstream queries avoid a shuffle.
    counts = replace(
        panel,
        rows=lookup.table.coalesce(1) if lookup.is_small else lookup.table,
        unique=True,
    )
    points = build_trend_lines(counts, cohort_specs | market_specs, lookup.is_small)
    steps = [
        lambda: _write_datasets(
            release, _line_datasets(panel, as_table(points, ["trend"]))
        ),
        lambda: _write_datasets(release, _bar_datasets(counts)),
    ]
    return list(chain.from_iterable(run_concurrently(release.series.spark, steps)))


def _have_same_rows(df: DataFrame, other: DataFrame, columns: Sequence[str]) -> bool:
    return (
        df.select(*columns)
        .union(other.select(*columns))
        .groupBy(*columns)
        .count()
        .where("count <> 2")
        .isEmpty()
    )


def _have_same_state(panel: Panel, members: Panel) -> bool:
    columns = [
        *panel.edition,
        "last_seq",
        "source_csv",
        "modified_at",
        "present_columns",
    ]
    if panel.in_memory and members.in_memory:
        return sorted(panel.editions.select(*columns).collect()) == sorted(
            members.editions.select(*columns).collect()
        )
    return _have_same_rows(panel.editions, members.editions, columns)


def _build_release_metadata(year_tables: Release, rules: RulePack) -> dict[str, str]:
    return {
        "year_tables": year_tables.token,
        "rules": hashlib.sha256(repr(rules.rules).encode()).hexdigest(),
    }


def report_is_current(
    files: DataFrame, rules: RulePack, workspace: Workspace, window: YearWindow
) -> bool:
    """Return whether all three phases of a single list are up to date with its files, by source_csv and modified_at."""
    cohort = workspace["cohort"].built_from(
        scope=(), pattern=AMD_WORD_PATTERN, renumber=False
    )
    year_tables = cohort and workspace["year_tables"].built_from(
        cohort=cohort.token, window=asdict(window)
    )
    report = year_tables and workspace["report"].built_from(
        **_build_release_metadata(year_tables, rules)
    )
    return bool(report) and _have_same_rows(
        files.selectExpr("*", "'sound' AS state"), audit(cohort), _FILE_STATE_COLUMNS
    )


def _write_datasets(
    release: Release, datasets: dict[str, DataFrame]
) -> list[tuple[str, int, int]]:
    """Write the datasets concurrently and return their index entries."""

    def write(name: str) -> tuple[str, int, int]:
        observation = Observation()
        release.write(
            name, datasets[name].observe(observation, F.count("*").alias("rows"))
        )
        return name, REPORT_PAGES[name], observation.get["rows"]

    return run_concurrently(
        release.series.spark, [partial(write, name) for name in datasets]
    )


def _write_index(release: Release, entries: list[tuple[str, int, int]]) -> None:
    table = pa.table(
        list(zip(*entries, strict=True)), names=["dataset", "report_page", "row_count"]
    )
    index = release.series.spark.createDataFrame(
        table, "dataset string, report_page int, row_count bigint"
    )
    release.write("index", index.coalesce(1))


def build_report(
    panel: Panel,
    rules: RulePack,
    workspace: Workspace,
    force: bool = False,
    audited: bool = False,
) -> Release:
    """Publish the `REPORT_PAGES` datasets and their `index`, unless the inputs and rules are unchanged.

    The year window comes from the stored year tables. The listings, cohort and year tables must be built from the same
    editions so the report reflects a consistent snapshot. `audited` has the same meaning as in the build-year phase.
    """
    cohort, year_tables = require_cohort_and_year_tables(workspace, audited)
    members = read_cohort(cohort)
    if not _have_same_state(panel, members):
        raise StaleInputError(
            "The editions have changed since the cohort was built; run the cohort phase first"
        )

    metadata = _build_release_metadata(year_tables, rules)
    if not force and (current := workspace["report"].built_from(**metadata)):
        return current

    with workspace["report"].publish(**metadata) as release:
        steps = [
            partial(_write_trends, release, panel, members, year_tables, rules),
            lambda: _write_datasets(release, _latest_datasets(panel, rules)),
        ]
        _write_index(
            release, list(chain.from_iterable(run_concurrently(workspace.spark, steps)))
        )
    return release


def trend_counts(report: Release, scope: Sequence[str] = ()) -> DataFrame:
    """Union the counts of all trend panels in a report into one table: dataset, source_csv, category, server_count."""
    panels = {
        name: report.read(name)
        .withColumnRenamed("amd_gpu_count", "server_count")
        .selectExpr(*scope, "source_csv", f"{category} AS category", "server_count")
        for name, category in _TREND_CATEGORIES.items()
    }
    return trends.union_named_results("dataset", panels).select(
        *scope, "dataset", "source_csv", "category", "server_count"
    )
