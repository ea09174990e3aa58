"""Queries that apply and audit the rule packs."""

from pyspark.sql import DataFrame, SparkSession

from snaplens.functions import labels
from snaplens.operators import rule_audit, trends
from snaplens.operators.labelling import get_input_columns, label_rows
from snaplens.operators.rule_table import RuleTable
from snaplens.operators.years import YearWindow
from snaplens.queries.inputs import ANCHOR_YEAR, load_panel, load_rule_table, load_rules
from snaplens.sources.scratch import materialize
from snaplens.sources.tables import read_table


def label_accelerators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listing with its accelerator vendor, GPU market vendor, model family and model."""
    rules = load_rules(spark, data_dir)
    vendor_labels = (
        labels.bare_count(),
        labels.accelerator_vendor(rules),
        labels.gpu_vendor(),
    )
    output_labels = (
        *vendor_labels,
        labels.model_family(rules),
        labels.model_detail(rules),
    )
    return label_rows(load_panel(spark, data_dir).rows, *output_labels).select(
        "row_id", *[label.name for label in output_labels]
    )


def label_cpu_maker_interconnect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listing with its CPU vendor, manufacturer group and interconnect family."""
    rules = load_rules(spark, data_dir)
    output_labels = (
        labels.cpu_vendor(rules),
        labels.manufacturer_group(rules),
        labels.interconnect_family(),
    )
    listings = load_panel(spark, data_dir).rows
    distinct_inputs = materialize(
        listings.select(*get_input_columns(*output_labels)).distinct()
    )
    for label in output_labels:
        listings = label_rows(listings, label, vocabulary=distinct_inputs)
    return listings.select(
        "row_id", "cpu_vendor", "manufacturer_group", "interconnect_family"
    )


def custom_cohort_counts(
    spark: SparkSession,
    data_dir: str,
    anchor_year: int = ANCHOR_YEAR,
    selections: trends.Selections | None = None,
) -> DataFrame:
    """Count systems per edition and recent build year for each user-defined cohort in cohort_filters.

    If provided, `selections` overrides that table with a mapping from cohort name to listing filter function.
    """
    cohort_filters = selections or RuleTable.of_filters(
        read_table(spark, data_dir, "cohort_filters")
    )
    return trends.custom_cohort_counts(
        load_panel(spark, data_dir), cohort_filters, YearWindow(anchor_year)
    )


def custom_classifier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count systems per edition and label for each built-in or user-defined rule set, including zero counts."""
    return rule_audit.label_counts(
        load_panel(spark, data_dir), load_rule_table(spark, data_dir)
    )


def rule_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches and how often it takes precedence, to identify unused and shadowed rules."""
    return rule_audit.compute_rule_coverage(
        load_panel(spark, data_dir), load_rule_table(spark, data_dir)
    )


def unmatched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent unmatched CPU, accelerator and manufacturer values as candidates for new rules."""
    return rule_audit.unmatched_values(
        load_panel(spark, data_dir), load_rules(spark, data_dir)
    )
