"""Queries that compare editions."""

from pyspark.sql import DataFrame, SparkSession

from snaplens.functions import labels
from snaplens.operators import churn, comparison
from snaplens.operators.cohort import filter_cohort_listings
from snaplens.operators.years import YearWindow
from snaplens.queries.inputs import ANCHOR_YEAR, SPEED_LIST, load_panel, load_rules
from snaplens.sources.tables import read_table


def edition_transitions(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Count AMD processor systems added and dropped between consecutive editions, per recent build year."""
    return churn.year_transitions(
        filter_cohort_listings(load_panel(spark, data_dir)), YearWindow(anchor_year)
    )


def transitions_within_list(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Compute `edition_transitions` per list, comparing each edition with the previous edition of the same list."""
    panel_by_list = load_panel(spark, data_dir).split_by("list_name")
    return churn.year_transitions(
        filter_cohort_listings(panel_by_list), YearWindow(anchor_year)
    )


def membership_changes(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Return the individual systems counted as added or dropped in `edition_transitions`."""
    return churn.membership_changes(
        filter_cohort_listings(load_panel(spark, data_dir)), YearWindow(anchor_year)
    )


def cohort_change_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the speed list's cohort changes by reason: new and returning systems, CPU changes, and list exits."""
    return churn.count_change_reasons(load_panel(spark, data_dir, SPEED_LIST))


def churn_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additions, drops and churn rate per manufacturer group between consecutive speed list editions."""
    manufacturer_label = labels.manufacturer_group(load_rules(spark, data_dir))
    return churn.label_churn(
        load_panel(spark, data_dir, SPEED_LIST), manufacturer_label
    )


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank change and performance ratio of each system retained between speed list editions."""
    return churn.rank_movement(load_panel(spark, data_dir, SPEED_LIST))


def list_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each system's ranks on the speed and efficiency lists of the same month."""
    return comparison.compare_list_ranks(load_panel(spark, data_dir))


def reissue_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the systems that each reissued file would add, remove or change in the loaded edition."""
    reissues = read_table(spark, data_dir, "edition_reissues")
    reissued_listings = read_table(spark, data_dir, "reissued_listings")
    return comparison.reissue_differences(
        load_panel(spark, data_dir), reissues, reissued_listings
    )
