"""Queries that order, key, validate and filter the listings of converted editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplens.functions.detection import has_amd_generation, mentions_amd
from snaplens.functions.file_names import list_label, stem
from snaplens.functions.numbers import number
from snaplens.operators import quality
from snaplens.operators.cohort import (
    filter_cohort_listings,
    find_gpu_mentions,
    with_provenance,
)
from snaplens.operators.counting import fill_editions
from snaplens.operators.completion import FILLABLE_COLUMNS
from snaplens.operators.years import YearWindow
from snaplens.plans.exports import export_editions, compute_export_stats
from snaplens.plans.intake import publish_imputed_listings, quarantine_listings
from snaplens.plans.workspace import Workspace
from snaplens.queries.inputs import ANCHOR_YEAR, load_panel, load_rules


def edition_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's sequence number, predecessor, labels, and listing and system counts."""
    panel = load_panel(spark, data_dir)
    edition_counts = panel.rows.groupBy("edition_seq").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT server_key) AS system_count"),
    )
    label_columns = stem("source_csv").alias("short_label"), list_label(
        "source_csv"
    ).alias("source_list")
    return fill_editions(panel, edition_counts).select(
        "source_csv",
        "list_edition",
        "edition_seq",
        "previous_source_csv",
        *label_columns,
        "row_count",
        "system_count",
    )


def key_and_type_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's system key, key type and build year, with rank and Rmax parsed as numbers."""
    listings = load_panel(spark, data_dir).rows
    numeric_columns = number("list_rank").alias("rank_number"), number("rmax").alias(
        "rmax_number"
    )
    return listings.select(
        "row_id", "source_csv", "key_kind", "server_key", "build_year", *numeric_columns
    )


def validate_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine listings with a missing ID, unparsable values or a duplicate key, and return the validation errors."""
    validation_results = quarantine_listings(
        load_panel(spark, data_dir), Workspace(spark, output_dir)
    ).read("listings")
    return validation_results.where("verdict = 'quarantine'").selectExpr(
        "row_id", "explode(problems) AS problem", "source_csv"
    )


def column_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness per edition, distinguishing missing columns from missing values."""
    return quality.profile_columns(load_panel(spark, data_dir))


def dedupe_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listing per system and edition, flagging those with conflicting duplicates."""
    return quality.repeats(load_panel(spark, data_dir))


def cohort_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AMD processor cohort as one listing per system and edition, with provenance columns."""
    columns = ("build_year", "processor_generation")
    cohort = filter_cohort_listings(load_panel(spark, data_dir)).systems(*columns)
    return with_provenance(cohort).select(
        "row_id", "source_file", "source_list", "server_key", *columns
    )


def filter_amd_listings(
    spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Return listings that mention AMD in any descriptive column, flagging recent builds and cohort eligibility."""
    listings = load_panel(spark, data_dir).rows.where(mentions_amd())
    return listings.select(
        "row_id",
        "source_csv",
        "server_key",
        "build_year",
        F.coalesce(YearWindow(anchor_year).holds(), F.lit(False)).alias("is_recent"),
        has_amd_generation().alias("by_generation"),
    )


def filter_amd_gpu_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that mention an AMD GPU, regardless of CPU, along with the matching cell."""
    return find_gpu_mentions(load_panel(spark, data_dir))


def cohort_definition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far processor generation, processor technology and accelerator agree on which listings are AMD's."""
    return quality.count_amd_definition_overlap(
        load_panel(spark, data_dir), load_rules(spark, data_dir)
    )


def export_editions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each edition as CSV with its own columns, then read the files back and return their statistics."""
    return compute_export_stats(
        export_editions(load_panel(spark, data_dir), Workspace(spark, output_dir))
    )


def fill_lacking_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute an edition's missing columns from each system's nearest other edition, and return the imputed values."""
    imputed_listings = publish_imputed_listings(
        load_panel(spark, data_dir), Workspace(spark, output_dir)
    ).read("listings")
    when_clauses = " ".join(
        f"WHEN '{column}' THEN {column}" for column in FILLABLE_COLUMNS
    )
    return imputed_listings.selectExpr(
        "*", "explode(donors) AS (column_name, donor_csv)"
    ).selectExpr(
        "row_id",
        "column_name",
        "source_csv",
        "donor_csv",
        f"CASE column_name {when_clauses} END AS cell",
    )
