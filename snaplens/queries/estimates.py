"""Queries that compute sketch-based approximations or train and evaluate models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from snaplens.functions import labels
from snaplens.models.column_roles import suggest_roles
from snaplens.models.common import ModelResult
from snaplens.models.exit_risk import predict_exits
from snaplens.models.forecast import forecast_performance
from snaplens.models.matching import match_systems, with_resolved_keys
from snaplens.models.power import estimate_power
from snaplens.models.profiles import cluster_profiles
from snaplens.models.vendor_suggestion import suggest_vendors
from snaplens.operators import sketches
from snaplens.operators.churn import year_transitions
from snaplens.operators.cohort import filter_cohort_listings
from snaplens.operators.years import YearWindow
from snaplens.plans.workspace import Workspace
from snaplens.queries.inputs import ANCHOR_YEAR, SPEED_LIST, load_panel, load_rules
from snaplens.sources.raw_files import decode_valid_blocks
from snaplens.sources.releases import Releases
from snaplens.sources.tables import read_table

logger = logging.getLogger(__name__)


def _publish_report_and_get_predictions(
    model_result: ModelResult, target: Releases
) -> DataFrame:
    with target.publish() as release:
        release.write("report", model_result.report)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s: %s",
            release.path("report"),
            [row.asDict() for row in release.read("report").take(20)],
        )
    return model_result.predictions


def approx_distinct_systems(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a sketch per edition and country, then merge them to estimate distinct systems per country."""
    with Workspace(spark, output_dir)["system_sketches"].publish() as release:
        release.write("sketches", sketches.system_sketches(load_panel(spark, data_dir)))
    return sketches.distinct_systems(release.read("sketches"))


def approx_rmax_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of measured performance per edition and CPU vendor."""
    return sketches.rmax_quantiles(
        load_panel(spark, data_dir), labels.cpu_vendor(load_rules(spark, data_dir))
    )


def approx_common_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hardware configurations that account for at least 0.5% of all listings."""
    return sketches.find_frequent_configurations(load_panel(spark, data_dir))


def approx_edition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of systems shared by each pair of editions, including non-consecutive pairs."""
    return sketches.estimate_edition_overlap(load_panel(spark, data_dir))


def predict_list_exit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each system's probability of dropping off the latest speed list.

    Trains on earlier editions and publishes the test score.
    """
    return _publish_report_and_get_predictions(
        predict_exits(load_panel(spark, data_dir, SPEED_LIST)),
        Workspace(spark, output_dir)["exit_model"],
    )


def estimate_missing_power(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate power draw for all systems in the latest edition, measured or not, and publish the test error."""
    return _publish_report_and_get_predictions(
        estimate_power(load_panel(spark, data_dir)),
        Workspace(spark, output_dir)["power_model"],
    )


def suggest_cpu_vendor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict CPU vendors from the latest edition's system descriptions, and publish the test accuracy."""
    model_result = suggest_vendors(
        load_panel(spark, data_dir), load_rules(spark, data_dir)
    )
    return _publish_report_and_get_predictions(
        model_result, Workspace(spark, output_dir)["vendor_model"]
    )


def suggest_column_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each raw file column's role from its values alone, and publish the agreement with the headers."""
    model_result = suggest_roles(
        load_panel(spark, data_dir),
        decode_valid_blocks(read_table(spark, data_dir, "raw_files")),
    )
    return _publish_report_and_get_predictions(
        model_result, Workspace(spark, output_dir)["column_model"]
    )


def cluster_system_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each system to one of eight clusters by size, speed and power, and publish cluster centroids and sizes."""
    return _publish_report_and_get_predictions(
        cluster_profiles(load_panel(spark, data_dir)),
        Workspace(spark, output_dir)["profile_clusters"],
    )


def forecast_vendor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each CPU vendor's annual growth in total speed list performance, and forecast one year ahead."""
    return forecast_performance(
        load_panel(spark, data_dir, SPEED_LIST),
        labels.cpu_vendor(load_rules(spark, data_dir)),
    )


def match_systems_without_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the most likely system ID for each listing in editions without IDs, and publish precision and recall."""
    return _publish_report_and_get_predictions(
        match_systems(load_panel(spark, data_dir)),
        Workspace(spark, output_dir)["match_model"],
    )


def transitions_after_matching(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Compute cohort transitions with matched IDs as keys, avoiding the false churn caused by editions without IDs."""
    panel = load_panel(spark, data_dir)
    cohort = with_resolved_keys(
        filter_cohort_listings(panel), match_systems(panel).predictions
    )
    return year_transitions(cohort, YearWindow(anchor_year))
