"""Queries about the sites that own the systems."""

from pyspark.sql import DataFrame, SparkSession

from snaplens.operators import identity, sites, succession
from snaplens.queries.inputs import SPEED_LIST, load_panel, load_rules


def site_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site per edition: systems, AMD systems, manufacturers, performance and flagship system."""
    return sites.summarize_site_portfolios(
        load_panel(spark, data_dir), load_rules(spark, data_dir)
    )


def vendor_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites that keep or switch their leading CPU vendor between consecutive speed list editions."""
    return sites.count_vendor_switches(
        load_panel(spark, data_dir, SPEED_LIST), load_rules(spark, data_dir)
    )


def site_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each system dropped from the speed list to its most likely replacement among the site's new systems."""
    return sites.find_replacements(load_panel(spark, data_dir, SPEED_LIST))


def trace_successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each speed list system through its site's successor chain to the final system."""
    return succession.build_successor_chains(load_panel(spark, data_dir, SPEED_LIST))


def similar_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of site names that differ by a single edit, as candidates for merging."""
    return identity.similar_site_names(load_panel(spark, data_dir))


def merge_site_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site name variant to a canonical name, grouping variants by shared site IDs."""
    return identity.resolve_site_aliases(load_panel(spark, data_dir))
