"""Count trends across editions. Systems are deduplicated per edition, keeping the first listing in the input."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions import labels
from snaplens.functions.detection import has_amd_generation
from snaplens.functions.percent import growth_label
from snaplens.functions.rules import RulePack
from snaplens.operators.counting import (
    count_by,
    count_systems,
    fill_categories,
    fill_series,
    with_previous_counts,
)
from snaplens.operators.ordered import number_rows, top_n_per_group
from snaplens.operators.rule_table import RuleTable
from snaplens.operators.years import YearWindow, filter_by_build_years
from snaplens.panel import Panel
from snaplens.sources.scratch import materialize

Selections = Mapping[str, Callable[[DataFrame], DataFrame]]


def union_named_results(
    name_column: str, results: Mapping[str, DataFrame]
) -> DataFrame:
    """Union results by column name, adding each result's name as the first column. Missing columns become null."""
    tagged_dfs = [
        df.select(F.lit(name).alias(name_column), "*") for name, df in results.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def union_populations(panel: Panel, populations: Mapping[str, DataFrame]) -> Panel:
    """Union named sets of rows or counts into one panel, so a dataset can be computed for all of them in one pass."""
    return panel.per_population(
        union_named_results("population", populations), populations
    )


def edition_growth(panel: Panel, count_column: str = "server_count") -> DataFrame:
    """Return each edition's system count, the previous edition's count and a growth label."""
    counts = with_previous_counts(panel, count_systems(panel))
    return counts.withColumn(
        "growth_label", growth_label("server_count", "previous_server_count")
    ).selectExpr(
        *panel.scope,
        "source_csv",
        "list_edition",
        f"server_count AS {count_column}",
        "previous_server_count AS previous_count",
        "growth_label",
    )


def year_counts(panel: Panel, window: YearWindow) -> DataFrame:
    """Count systems per edition and recent build year, keyed by edition_seq. Zero counts are omitted."""
    return count_systems(panel, "build_year").where(window.holds())


def year_counts_within(listings: Panel, years: DataFrame) -> DataFrame:
    """Compute `year_counts` for another cohort's `years_with_data`, filtering by year before deduplication."""
    return count_systems(filter_by_build_years(listings, years), "build_year")


def newest_year_counts(counts: Panel) -> DataFrame:
    """Filter a panel of `year_counts` to the latest list date with counts, even if a later edition exists."""
    edition_counts = counts.by_edition(counts.rows, "build_year", "server_count")
    latest = edition_counts.groupBy(*counts.scope).agg(
        F.expr("max(list_edition) AS list_edition")
    )
    return edition_counts.join(
        latest, [*counts.scope, "list_edition"], "left_semi"
    ).select(*edition_counts.columns)


def year_trend(counts: Panel) -> DataFrame:
    """Zero-fill a panel of `year_counts` across the editions and years present in it."""
    years = counts.rows.select(*counts.scope, "build_year").distinct()
    return counts.by_edition(
        fill_series(counts, counts.rows, years, axis=counts.rows),
        "build_year",
        "server_count",
    )


def _top_latest_counts(
    panel: Panel, counts: DataFrame, tie_breaker: str, limit: int | None
) -> DataFrame:
    """Rank the latest edition's counts in descending order and return the top `limit`, or all if it is None."""
    latest = panel.with_rows(counts).latest().rows
    order_by = [F.desc("server_count"), tie_breaker]
    if limit is not None:
        return top_n_per_group(latest, panel.edition, order_by, limit)
    return (
        number_rows(latest, panel.edition, order_by)
        .withColumn("place", F.expr("int(place)"))
        .drop("group_size")
    )


def _top_series(
    panel: Panel, counts: DataFrame, tie_breaker: str, limit: int | None
) -> DataFrame:
    return _top_latest_counts(panel, counts, tie_breaker, limit).drop(
        "edition_seq", "server_count"
    )


def country_counts(
    panel: Panel, window: YearWindow, allowed_countries: Collection[str] | None = None
) -> DataFrame:
    """Count recently built systems per edition and country.

    The year filter runs before deduplication. `allowed_countries` is an optional allowlist; if empty, nothing matches.
    """
    counts = count_systems(
        panel.having("country").where(window.holds()), labels.country()
    )
    if allowed_countries is not None:
        counts = counts.where(F.col("country").isin(*allowed_countries))
    return panel.by_edition(counts, "country", "server_count")


def _count_recent_by_country(panel: Panel, window: YearWindow) -> DataFrame:
    return count_by(
        panel.having("country").systems("country", "build_year").where(window.holds()),
        labels.country(),
    )


def top_countries(panel: Panel, window: YearWindow, limit: int = 10) -> DataFrame:
    """Return the countries with the most recently built systems in the latest edition, ranked by count."""
    counts = _count_recent_by_country(panel.latest(), window)
    top_counts = panel.with_names(
        _top_latest_counts(panel, counts, "country", limit), source_csv="edition_seq"
    )
    return top_counts.select(
        *panel.scope, "place", "country", "server_count", "source_csv"
    )


def country_trend(panel: Panel, window: YearWindow, limit: int = 10) -> DataFrame:
    """Return counts for the `top_countries` across all editions where any of them has a recently built system."""
    counts = materialize(_count_recent_by_country(panel, window))
    top_series = _top_series(panel, counts, "country", limit)
    axis = counts.join(top_series, [*panel.scope, "country"], "left_semi")
    return panel.by_edition(
        fill_series(panel, counts, top_series, axis), "country", "place", "server_count"
    )


def interconnect_counts(panel: Panel, window: YearWindow) -> DataFrame:
    """Count total, AMD and recently built AMD systems per edition and interconnect family.

    Deduplication precedes the AMD counts, so each system is classified by the CPU in its first listing.
    """
    is_amd = has_amd_generation()
    flagged = panel.having("interconnect_family").with_columns(
        amd_count=is_amd.cast("int"),
        recent_amd_count=F.when(is_amd & window.holds(), 1).otherwise(0),
    )
    measures = ["amd_count", "recent_amd_count"]
    counts = count_systems(flagged, labels.interconnect_family(), sums=measures)
    return panel.by_edition(counts, "interconnect_family", "server_count", *measures)


def interconnect_trend(panel: Panel) -> DataFrame:
    """Return counts across nonempty editions for the latest edition's interconnect families, ranked by size."""
    counts = materialize(
        count_systems(panel.having("interconnect_family"), labels.interconnect_family())
    )
    families = _top_series(panel, counts, "interconnect_family", limit=None)
    zero_filled = fill_series(panel, counts, families, axis=counts)
    return panel.by_edition(zero_filled, "interconnect_family", "place", "server_count")


def year_interconnect_counts(panel: Panel, window: YearWindow) -> DataFrame:
    """Return nonzero system counts per edition, recent build year and interconnect family, keyed by edition_seq."""
    counts = count_systems(
        panel.having("interconnect_family"), "build_year", labels.interconnect_family()
    )
    return counts.where(window.holds()).selectExpr(
        "*", "build_year || ' | ' || interconnect_family AS combo_label"
    )


def year_interconnect_trend(
    panel: Panel, window: YearWindow, limit: int = 20
) -> DataFrame:
    """Return trends for the latest edition's top `year_interconnect_counts` across editions with any counts."""
    counts = materialize(year_interconnect_counts(panel, window))
    zero_filled = fill_series(
        panel, counts, _top_series(panel, counts, "combo_label", limit), axis=counts
    )
    return panel.by_edition(
        zero_filled,
        "combo_label",
        "build_year",
        "interconnect_family",
        "place",
        "server_count",
    )


def cpu_vendor_trend(panel: Panel, rules: RulePack) -> DataFrame:
    """Count systems per edition and CPU vendor, including zero counts."""
    zero_filled = fill_categories(
        panel,
        count_systems(panel, labels.cpu_vendor(rules)),
        "cpu_vendor",
        labels.CPU_VENDORS,
    )
    return zero_filled.withColumnRenamed("cpu_vendor", "processor_technology_vendor")


def gpu_vendor_trend(panel: Panel, rules: RulePack) -> DataFrame:
    """Count accelerated systems per edition and GPU market vendor, including zero counts."""
    counts = count_systems(
        panel.having("accelerator"),
        labels.accelerator_vendor(rules),
        labels.gpu_vendor(),
    )
    return fill_categories(panel, counts, "gpu_vendor", labels.GPU_VENDORS)


def manufacturer_trend(panel: Panel, rules: RulePack, limit: int = 10) -> DataFrame:
    """Return counts across all editions for the latest edition's top manufacturer groups.

    Systems from files without a manufacturer column are labelled 'Unknown'.
    """
    manufacturer_panel = panel.with_columns(
        manufacturer=F.expr("if(has_manufacturer, manufacturer, NULL)")
    )
    counts = materialize(
        count_systems(manufacturer_panel, labels.manufacturer_group(rules))
    )
    top_series = _top_series(panel, counts, "manufacturer_group", limit)
    zero_filled = fill_series(panel, counts, top_series, axis=panel.editions)
    return panel.by_edition(zero_filled, "manufacturer_group", "place", "server_count")


def custom_cohort_counts(
    panel: Panel, cohorts: RuleTable | Selections, window: YearWindow
) -> DataFrame:
    """Count systems per cohort, edition and recent build year.

    Cohorts are defined either by any number of filters (see `RuleTable.of_filters`) or by named functions that
    select rows. Each function receives the listings of all editions at once.
    """
    if isinstance(cohorts, RuleTable):
        matched = cohorts.with_hits(panel.rows.where(window.holds()))
        rows = matched.selectExpr(
            "*", "explode(array_distinct(hits.rule_set)) AS cohort_name"
        )
    else:
        rows_by_cohort = {
            name: select_rows(panel.rows) for name, select_rows in cohorts.items()
        }
        rows = union_named_results("cohort_name", rows_by_cohort).where(window.holds())
    counts = count_systems(
        replace(panel, rows=rows, scope=("cohort_name", *panel.scope)), "build_year"
    )
    edition_counts = panel.by_edition(
        counts, "cohort_name", "build_year", "server_count"
    )
    return edition_counts.selectExpr("cohort_name", "* EXCEPT (cohort_name)")
