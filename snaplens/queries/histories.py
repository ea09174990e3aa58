"""Queries that track individual systems across editions of the speed list."""

from pyspark.sql import DataFrame, SparkSession

from snaplens.functions import labels
from snaplens.operators import identity, lifecycle
from snaplens.plans.registry import upsert_registry, read_registry
from snaplens.plans.workspace import Workspace
from snaplens.queries.inputs import SPEED_LIST, load_panel, load_rules


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's continuous listing periods, with the duration and best rank of each."""
    return lifecycle.compute_listing_periods(load_panel(spark, data_dir, SPEED_LIST))


def retention_by_entry_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group systems by entry edition and compute their retention rate in each later edition."""
    return lifecycle.compute_retention(load_panel(spark, data_dir, SPEED_LIST))


def survival_by_cpu_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long new systems remain listed by CPU vendor, treating those still listed as right-censored."""
    return lifecycle.survival(
        load_panel(spark, data_dir, SPEED_LIST),
        labels.cpu_vendor(load_rules(spark, data_dir)),
    )


def system_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return each system's hardware versions, with the range of editions in which each is valid."""
    with Workspace(spark, output_dir)["version_history"].publish() as release:
        release.write(
            "history",
            lifecycle.version_history(load_panel(spark, data_dir, SPEED_LIST)),
        )
    return release.read("history")


def upsert_system_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_year: int = 2023,
) -> DataFrame:
    """Initialize a registry from editions delivered before `start_year`, upsert later editions, and return it."""
    panel = load_panel(spark, data_dir, SPEED_LIST)
    workspace = Workspace(spark, output_dir)
    upsert_registry(panel.only(f"year(modified_at) < {start_year:d}"), workspace)
    return read_registry(upsert_registry(panel, workspace))


def link_system_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map system IDs from all lists to resolved identities, linking the IDs of a renumbered machine."""
    return identity.resolve_system_identities(load_panel(spark, data_dir))


def churn_after_identity_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count additions and drops by ID and by resolved identity. The difference is false churn from renumbering."""
    return identity.identity_churn(
        load_panel(spark, data_dir), load_panel(spark, data_dir, SPEED_LIST)
    )
