"""Audit rule packs against the listings: label counts, rule coverage and unmatched values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.functions.numbers import is_numeric_only
from snaplens.functions.rules import RulePack
from snaplens.functions.text import trim_whitespace
from snaplens.operators.counting import count_systems, fill_series
from snaplens.operators.ordered import top_n_per_group
from snaplens.operators.repeats import deduplicate_listings
from snaplens.operators.rule_table import FIRST_HITS_SQL, RuleTable
from snaplens.panel import Panel
from snaplens.sources.scratch import as_table

# The text column that each vendor rule set is meant to classify.
VENDOR_TEXT_COLUMNS = {
    "cpu_vendor": "cpu_text",
    "accelerator_vendor": "accelerator",
    "manufacturer_group": "manufacturer",
}


def _count_distinct_inputs(
    df: DataFrame,
    group_keys: Sequence[str],
    input_columns: Mapping[str, frozenset[str]],
) -> tuple[DataFrame, dict[str, Column]]:
    """Count `listings` per distinct combination of each rule set's input values, in a single scan.

    This lets the rules run once per combination. Each row is replicated per grouping set (a distinct set of input
    columns), with the other columns set to null. Also returns the filter that selects each rule set's grouping set.
    """
    grouping_sets = {
        columns: index
        for index, columns in enumerate(dict.fromkeys(input_columns.values()))
    }
    grouping_id = F.col("_shape")
    masked_columns = [
        F.when(
            grouping_id.isin(
                [index for columns, index in grouping_sets.items() if column in columns]
            ),
            F.col(column),
        ).alias(column)
        for column in sorted(frozenset().union(*grouping_sets))
    ]
    exploded = df.withColumn("_shape", F.explode(F.lit(list(grouping_sets.values()))))
    counts = exploded.groupBy(*group_keys, grouping_id, *masked_columns).agg(
        F.expr("count(*) AS listings")
    )
    return counts, {
        rule_set: grouping_id == grouping_sets[columns]
        for rule_set, columns in input_columns.items()
    }


def label_counts(panel: Panel, rules: RuleTable) -> DataFrame:
    """Count systems per edition, rule set and label, including zero counts. Unlabelled systems are excluded."""
    label_columns = ["rule_set", "rule_label"]
    systems = deduplicate_listings(panel, *rules.targets)
    labelled = rules.with_hits(systems.rows).selectExpr(
        "*", f"inline({FIRST_HITS_SQL})"
    )
    counts = count_systems(systems.with_rows(labelled), *label_columns)
    series = rules.rules.select(*label_columns).distinct()
    if panel.scope:
        # Every series has a row for every label, so this cross join is no larger than the result.
        series = series.crossJoin(panel.editions.select(*panel.scope).distinct())
    return panel.by_edition(
        fill_series(panel, counts, series, axis=panel.editions),
        *label_columns,
        "server_count",
    )


def compute_rule_coverage(panel: Panel, rules: RuleTable) -> DataFrame:
    """Count each rule's matching listings, listings where it is the first match, and distinct matching texts."""
    input_counts = as_table(panel.rows.groupBy(*rules.targets).count())
    matches = rules.matches(input_counts)
    match_counts = (
        rules.with_hits(input_counts, matches)
        .selectExpr(
            "count",
            f"{FIRST_HITS_SQL}.rule_id AS winners",
            "explode(hits.rule_id) AS rule_id",
        )
        .withColumn("wins", F.expr("if(array_contains(winners, rule_id), count, 0)"))
        .groupBy("rule_id")
        .agg(F.sum("count").alias("match_count"), F.sum("wins").alias("win_count"))
    )
    matched_texts = matches.table.select(
        trim_whitespace("cell").alias("text"),
        F.explode("hits.rule_id").alias("rule_id"),
    )
    text_counts = matched_texts.groupBy("rule_id").agg(
        F.count_distinct("text").alias("text_count")
    )
    all_rules = rules.rules.select("rule_id", "rule_set", "rule_label")
    return (
        all_rules.join(match_counts, "rule_id", "left")
        .join(text_counts, "rule_id", "left")
        .fillna(0)
    )


def unmatched_values(panel: Panel, rules: RulePack, limit: int = 20) -> DataFrame:
    """Return the most frequent CPU, accelerator and manufacturer values that no rule labels."""
    input_columns = {
        rule_set: rules.targets(rule_set) | {column}
        for rule_set, column in VENDOR_TEXT_COLUMNS.items()
    }
    input_counts, filters = _count_distinct_inputs(
        panel.rows, panel.edition, input_columns
    )
    filters["accelerator_vendor"] &= ~is_numeric_only("accelerator")
    map_args = []
    for rule_set, column in VENDOR_TEXT_COLUMNS.items():
        map_args += [
            F.lit(rule_set),
            F.when(
                filters[rule_set] & F.isnull(rules.label(rule_set)),
                trim_whitespace(column),
            ),
        ]
    unmatched_counts = (
        input_counts.select(
            "*", F.explode_outer(F.create_map(*map_args)).alias("rule_set", "cell_text")
        )
        .where("cell_text <> ''")
        .groupBy(*panel.scope, "rule_set", "cell_text")
        .agg(
            F.expr("sum(listings) AS listing_count"),
            F.expr("count(DISTINCT edition_seq) AS edition_count"),
        )
    )
    top_values = top_n_per_group(
        unmatched_counts,
        [*panel.scope, "rule_set"],
        [F.desc("listing_count"), "cell_text"],
        limit,
    )
    return top_values.select(
        *panel.scope, "rule_set", "place", "cell_text", "listing_count", "edition_count"
    )
