"""Queries that plan downloads and rebuilds for each feed."""

from pyspark.sql import DataFrame, SparkSession

from snaplens.operators import acquisition
from snaplens.operators.staleness import check_output_staleness
from snaplens.plans.intake import publish_download_plan
from snaplens.plans.workspace import Workspace
from snaplens.sources.raw_files import get_source_files
from snaplens.sources.tables import read_table


def missing_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected June and November editions missing from each feed, with their URLs."""
    return acquisition.find_missing_editions(
        read_table(spark, data_dir, "feeds"), read_table(spark, data_dir, "raw_files")
    )


def extract_download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the workbook URL from each successfully fetched edition page, falling back to the default URL."""
    return acquisition.resolve_download_links(read_table(spark, data_dir, "list_pages"))


def plan_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decide whether to skip or fetch each expected edition, and publish the pending downloads and invalid feeds."""
    feeds, raw_files, pages = (
        read_table(spark, data_dir, name)
        for name in ("feeds", "raw_files", "list_pages")
    )
    return publish_download_plan(
        feeds, raw_files, pages, Workspace(spark, output_dir)
    ).read("plan")


def plan_stale_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which of each feed's stored outputs a rerun must rebuild, and why."""
    source_files = get_source_files(read_table(spark, data_dir, "raw_files"))
    return check_output_staleness(
        source_files,
        read_table(spark, data_dir, "working_files"),
        read_table(spark, data_dir, "feeds"),
    )
