"""Time series queries for system counts across editions."""

from pyspark.sql import DataFrame, SparkSession

from snaplens.operators import trends
from snaplens.operators.cohort import filter_cohort_listings, filter_gpu_listings
from snaplens.operators.years import YearWindow, years_with_data
from snaplens.panel import Panel
from snaplens.queries.inputs import ANCHOR_YEAR, load_panel, load_rules
from snaplens.sources.scratch import materialize


def _year_counts(panel: Panel, window: YearWindow) -> Panel:
    cohort_counts_df = materialize(
        trends.year_counts(filter_cohort_listings(panel), window)
    )
    years_df = years_with_data(panel.with_rows(cohort_counts_df), window)
    gpu_counts_df = materialize(
        trends.year_counts_within(filter_gpu_listings(panel), years_df)
    )
    return trends.union_populations(
        panel, {"cohort": cohort_counts_df, "gpu": gpu_counts_df}
    )


def build_year_window(
    spark: SparkSession,
    data_dir: str,
    anchor_years: tuple[int, ...] = (2024, 2026, 2030, 2040),
) -> DataFrame:
    """Return the recent build years with cohort systems per anchor year, falling back to all of them if none match."""
    cohort = filter_cohort_listings(load_panel(spark, data_dir)).systems("build_year")
    windows_df = years_with_data(cohort, *map(YearWindow, anchor_years))
    years_df = windows_df.selectExpr(
        "*", "posexplode(years) AS (newer_years, build_year)"
    )
    return years_df.selectExpr(
        "anchor_year", "build_year", "newer_years + 1 AS place", "is_fallback"
    )


def edition_build_year_counts(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Count cohort systems by edition and recent build year."""
    cohort = filter_cohort_listings(load_panel(spark, data_dir))
    return cohort.by_edition(
        trends.year_counts(cohort, YearWindow(anchor_year)),
        "build_year",
        "server_count",
    )


def cohort_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AMD processor cohort size per edition and its growth over the previous edition."""
    return trends.edition_growth(filter_cohort_listings(load_panel(spark, data_dir)))


def gpu_system_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AMD GPU system count per edition and its growth over the previous edition."""
    return trends.edition_growth(
        filter_gpu_listings(load_panel(spark, data_dir)), "amd_gpu_count"
    )


def latest_build_year_counts(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Count AMD processor and AMD GPU systems by build year in the latest edition that has any."""
    return trends.newest_year_counts(
        _year_counts(load_panel(spark, data_dir), YearWindow(anchor_year))
    )


def build_year_trends(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Return gap-filled time series of AMD processor and AMD GPU system counts by build year."""
    return trends.year_trend(
        _year_counts(load_panel(spark, data_dir), YearWindow(anchor_year))
    )


def top_countries(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Return the top ten countries by number of recently built cohort systems in the latest edition."""
    return trends.top_countries(
        filter_cohort_listings(load_panel(spark, data_dir)), YearWindow(anchor_year)
    )


def country_trend(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Return per-edition counts for the countries in `top_countries`."""
    return trends.country_trend(
        filter_cohort_listings(load_panel(spark, data_dir)), YearWindow(anchor_year)
    )


def edition_country_counts(
    spark: SparkSession,
    data_dir: str,
    anchor_year: int = ANCHOR_YEAR,
    countries: list[str] | None = None,
) -> DataFrame:
    """Count recently built systems with any CPU by edition and country, optionally filtered to `countries`."""
    return trends.country_counts(
        load_panel(spark, data_dir), YearWindow(anchor_year), countries
    )


def edition_interconnect_counts(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Count all systems, AMD systems and recently built AMD systems by edition and interconnect family."""
    return trends.interconnect_counts(
        load_panel(spark, data_dir), YearWindow(anchor_year)
    )


def interconnect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-edition counts for the latest cohort's interconnect families, ranked by size."""
    return trends.interconnect_trend(
        filter_cohort_listings(load_panel(spark, data_dir))
    )


def edition_year_interconnect_counts(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Count each edition's cohort systems for every combination of recent build year and interconnect family."""
    cohort = filter_cohort_listings(load_panel(spark, data_dir))
    counts_df = trends.year_interconnect_counts(cohort, YearWindow(anchor_year))
    return cohort.by_edition(
        counts_df, "build_year", "interconnect_family", "combo_label", "server_count"
    )


def year_interconnect_trend(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Return per-edition counts for the latest cohort's top twenty (build year, interconnect family) pairs."""
    return trends.year_interconnect_trend(
        filter_cohort_listings(load_panel(spark, data_dir)), YearWindow(anchor_year)
    )


def cpu_vendor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all systems by edition and CPU vendor."""
    return trends.cpu_vendor_trend(
        load_panel(spark, data_dir), load_rules(spark, data_dir)
    )


def gpu_vendor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accelerated systems by edition and GPU market vendor."""
    return trends.gpu_vendor_trend(
        load_panel(spark, data_dir), load_rules(spark, data_dir)
    )


def manufacturer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-edition counts for the latest edition's top ten manufacturer groups."""
    return trends.manufacturer_trend(
        load_panel(spark, data_dir), load_rules(spark, data_dir)
    )
