"""Input table loaders shared by the queries."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from snaplens.functions.rules import RulePack
from snaplens.operators.rule_table import RuleTable
from snaplens.panel import Panel
from snaplens.sources.tables import read_table

# Default end of the recent-year window. Fixed so that results do not depend on the current date.
ANCHOR_YEAR = 2026

# System history queries use only this series, so editions of other lists are not interleaved with it.
SPEED_LIST = "perf"


def load_panel(
    spark: SparkSession, data_dir: str, list_name: str | None = None
) -> Panel:
    """Load the listings of all editions as a single sequence, optionally filtered to one list."""
    editions = read_table(spark, data_dir, "editions")
    if list_name is not None:
        editions = editions.where(F.col("list_name") == list_name)
    return Panel.of(editions, read_table(spark, data_dir, "listings"))


def load_rules(spark: SparkSession, data_dir: str) -> RulePack:
    """Load the rules for the built-in vendor, manufacturer and model labels from the label_rules table."""
    is_built_in = F.col("rule_set").isin(RulePack.default().set_names)
    return RulePack.from_table(
        read_table(spark, data_dir, "label_rules").where(is_built_in)
    )


def load_rule_table(spark: SparkSession, data_dir: str) -> RuleTable:
    """Load the full label_rules table, including user-defined rule sets, with no limit on the number of rules."""
    return RuleTable.of(read_table(spark, data_dir, "label_rules"))
