"""Queries for vendor market share and leaderboards."""

from pyspark.sql import DataFrame, SparkSession

from snaplens.functions import labels
from snaplens.operators import accelerators, leaderboards, market
from snaplens.operators.cohort import build_cohort_and_all_populations
from snaplens.queries.inputs import load_panel, load_rules


def accelerator_vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count systems per edition and accelerator vendor, for the cohort and the full list."""
    return accelerators.vendor_counts(
        build_cohort_and_all_populations(load_panel(spark, data_dir)),
        load_rules(spark, data_dir),
    )


def accelerator_vendor_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot accelerated system counts by vendor into one row per edition, for the cohort and the full list."""
    return accelerators.vendor_matrix(
        build_cohort_and_all_populations(load_panel(spark, data_dir)),
        load_rules(spark, data_dir),
    )


def accelerator_share_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each accelerator vendor's share, growth and stacked bar offset, for the cohort and the full list."""
    return accelerators.share_growth(
        build_cohort_and_all_populations(load_panel(spark, data_dir)),
        load_rules(spark, data_dir),
    )


def accelerator_model_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a hierarchical breakdown of the latest edition's systems by accelerator vendor, model family and model."""
    return accelerators.model_breakdown(
        load_panel(spark, data_dir), load_rules(spark, data_dir)
    )


def vendor_performance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CPU vendor's share of systems and of measured performance, per edition."""
    return market.vendor_shares(
        load_panel(spark, data_dir), load_rules(spark, data_dir)
    )


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-edition cube of system counts and performance by country, CPU vendor and accelerator vendor."""
    rules = load_rules(spark, data_dir)
    dimensions = (
        labels.country(),
        labels.cpu_vendor(rules),
        labels.accelerator_vendor(rules),
    )
    return market.build_performance_cube(load_panel(spark, data_dir), *dimensions)


def performance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each edition's performance contributed by its fastest 1%, 10% and 50% of systems."""
    return market.compute_performance_concentration(load_panel(spark, data_dir))


def latest_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest edition's top 10 AMD processor and top 10 AMD accelerator listings, formatted for display."""
    return leaderboards.amd_leaderboards(
        load_panel(spark, data_dir), load_rules(spark, data_dir)
    )


def top_systems_per_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 listings by rank for each edition."""
    return leaderboards.top_listings(load_panel(spark, data_dir))


def efficiency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each edition's systems by performance per watt, excluding those without a power measurement."""
    return leaderboards.efficiency_ranking(load_panel(spark, data_dir))
