"""Ingestion jobs that run before analysis: download planning, quarantining invalid listings and imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.operators.acquisition import validate_feeds, build_download_plan
from snaplens.operators.completion import impute_missing_columns
from snaplens.operators.quality import with_failed_checks
from snaplens.panel import Panel
from snaplens.plans.workspace import Workspace
from snaplens.sources.releases import Release
from snaplens.sources.tables import CELL_COLUMNS


def publish_download_plan(
    feeds: DataFrame, raw_files: DataFrame, list_pages: DataFrame, workspace: Workspace
) -> Release:
    """Publish the `plan` for all requested editions, the `files_to_fetch`, and the `rejected_feeds` with reasons."""
    invalid = validate_feeds(feeds).where("rejection IS NOT NULL")
    rejected = invalid.select("feed_id", "list_type", "span_years", "rejection")
    with workspace["downloads"].publish() as release:
        release.write_all(
            {
                "plan": build_download_plan(feeds, raw_files, list_pages),
                "rejected_feeds": rejected,
            }
        )
        release.write(
            "files_to_fetch",
            release.read("plan").where("action = 'fetch'").drop("action"),
        )
    return release


def quarantine_listings(panel: Panel, workspace: Workspace) -> Release:
    """Publish all `listings` under verdict=sound or, with their problems, under verdict=quarantine.

    One condition and its opposite fill the folders, so every listing lands in exactly one. Each has its own write, as
    a single one would sort all listings by their verdict.
    """
    checked = with_failed_checks(panel).select(
        *panel.scope, "row_id", "source_csv", *CELL_COLUMNS, "problems"
    )
    is_valid = F.size("problems") == 0
    valid = checked.where(is_valid).withColumn(
        "problems", F.array().cast("array<string>")
    )
    with workspace["validation"].publish() as release:
        release.write_parts(
            "listings",
            "verdict",
            {"sound": valid, "quarantine": checked.where(~is_valid)},
        )
    return release


def publish_imputed_listings(panel: Panel, workspace: Workspace) -> Release:
    """Publish all `listings`, imputing columns missing from their edition and recording each imputed value's source."""
    with workspace["completed"].publish() as release:
        release.write("listings", impute_missing_columns(panel))
    return release
