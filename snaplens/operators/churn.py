"""Churn and rank changes between consecutive editions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.detection import has_amd_generation
from snaplens.functions.labels import Label
from snaplens.functions.numbers import number, parse_positive_number
from snaplens.operators.ordered import all_fixed_width, key_hash
from snaplens.operators.years import YearWindow
from snaplens.panel import Panel

CHURN_COUNT_COLUMNS = ("previous_count", "current_count", "added", "dropped")


def align_previous_and_current(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Align each key's first previous row with its first current row, as flagged by the boolean column is_current.

    Returns the keys, in_previous, in_current, and each column as previous_<name> and current_<name>. This single
    aggregation replaces two deduplications and a full outer join, and partially aggregates hot keys before the shuffle.
    """
    agg_exprs = []
    for side, condition in (("previous", "NOT is_current"), ("current", "is_current")):
        agg_exprs.append(f"bool_or({condition}) AS in_{side}")
        agg_exprs += [
            f"min_by({column}, {order}) FILTER (WHERE {condition}) AS {side}_{column}"
            for column in columns
        ]
    hash_prefix = [] if all_fixed_width(df, [order, *columns]) else [key_hash(keys)]
    return (
        df.groupBy(*hash_prefix, *keys).agg(*map(F.expr, agg_exprs)).drop("_key_hash")
    )


def align_consecutive_editions(
    panel: Panel,
    *columns: str,
    key: Sequence[str] = ("server_key",),
    order: str = "row_id",
) -> DataFrame:
    """Apply `align_previous_and_current` to each pair of consecutive editions. edition_seq refers to the later one."""
    exploded_df = (
        panel.rows.selectExpr("*", "explode(array(true, false)) AS is_current")
        .withColumn(
            "edition_seq", F.expr("if(is_current, edition_seq, edition_seq + 1)")
        )
        .where("edition_seq > 1 AND edition_seq <= last_seq")
    )
    return align_previous_and_current(
        exploded_df, [*panel.edition, *key], columns, order
    )


def _aggregate_transitions(
    transitions: DataFrame, edition_keys: Sequence[str], group_column: str
) -> DataFrame:
    """Sum `systems` into churn counts from previous_<group_column> to current_<group_column>; null means not listed."""
    exploded_df = transitions.selectExpr(
        *edition_keys,
        "systems",
        f"NOT previous_{group_column} <=> current_{group_column} AS moved",
        f"posexplode(array(previous_{group_column}, current_{group_column})) AS (side, {group_column})",
    ).where(f"{group_column} IS NOT NULL")
    return exploded_df.groupBy(*edition_keys, group_column).agg(
        F.expr("sum(if(side = 0, systems, 0)) AS previous_count"),
        F.expr("sum(if(side = 1, systems, 0)) AS current_count"),
        F.expr("sum(if(side = 1 AND moved, systems, 0)) AS added"),
        F.expr("sum(if(side = 0 AND moved, systems, 0)) AS dropped"),
    )


def year_transitions(cohort: Panel, window: YearWindow) -> DataFrame:
    """Count previous, current, added and dropped systems per pair of consecutive editions and recent build year.

    A system's year comes from its first listing. If that changes, it is dropped from one year and added to another.
    """
    transitions = align_consecutive_editions(cohort, "build_year").selectExpr(
        "*", "1 AS systems"
    )
    churn_counts = _aggregate_transitions(
        transitions, cohort.edition, "build_year"
    ).where(window.holds())
    return cohort.by_pair(
        churn_counts,
        "build_year",
        *CHURN_COUNT_COLUMNS,
        "current_count - previous_count AS net_change",
    )


def label_churn(panel: Panel, label: Label) -> DataFrame:
    """Compute churn counts like `year_transitions`, grouped by any label and with each group's churn rate."""
    input_columns = sorted(label.reads)
    prefixed_columns = [
        f"{side}_{column}"
        for side in ("previous", "current")
        for column in input_columns
    ]
    transitions = (
        align_consecutive_editions(panel, *input_columns)
        .groupBy(*panel.edition, "in_previous", "in_current", *prefixed_columns)
        .agg(F.expr("count(*) AS systems"))
    )
    for side in ("previous", "current"):
        renamed_df = transitions.withColumnsRenamed(
            {f"{side}_{column}": column for column in input_columns}
        )
        transitions = renamed_df.withColumn(
            f"{side}_{label.name}", F.when(F.col(f"in_{side}"), label.value)
        ).drop(*input_columns)
    churn_counts = _aggregate_transitions(transitions, panel.edition, label.name)
    return panel.by_pair(
        churn_counts,
        label.name,
        *CHURN_COUNT_COLUMNS,
        "try_divide(dropped, previous_count) AS churn_rate",
    )


def membership_changes(cohort: Panel, window: YearWindow) -> DataFrame:
    """Return the system keys that `year_transitions` counts as added or dropped."""
    changes = (
        align_consecutive_editions(cohort, "build_year")
        .where("NOT previous_build_year <=> current_build_year")
        .selectExpr(
            "*",
            "posexplode(array(previous_build_year, current_build_year)) AS (side, build_year)",
        )
        .where(window.holds())
    )
    return cohort.by_pair(
        changes,
        "build_year",
        "server_key",
        "if(side = 0, 'dropped', 'added') AS direction",
    )


def rank_movement(panel: Panel) -> DataFrame:
    """Return both ranks, the places gained and the Rmax ratio for each system listed in two consecutive editions."""
    parsed_panel = panel.with_columns(
        rank=number("list_rank"), rmax=parse_positive_number("rmax")
    )
    retained_df = align_consecutive_editions(parsed_panel, "rank", "rmax").where(
        "in_previous AND in_current"
    )
    return panel.by_pair(
        retained_df,
        "server_key",
        "previous_rank",
        "current_rank",
        "previous_rank - current_rank AS places_gained",
        "current_rmax / previous_rmax AS rmax_ratio",
    )


def count_change_reasons(panel: Panel) -> DataFrame:
    """Count cohort entries and exits by reason, based on each system's history on the full list."""
    histories = (
        panel.rows.withColumn("is_member", has_amd_generation())
        .groupBy(*panel.scope, "server_key")
        .agg(
            F.expr("collect_set(edition_seq) AS listed"),
            F.expr("collect_set(edition_seq) FILTER (WHERE is_member) AS member"),
        )
    )
    entry_reason = """CASE
        WHEN array_contains(member, seq - 1) THEN NULL
        WHEN array_contains(listed, seq - 1) THEN 'switched_in'
        WHEN array_min(listed) < seq THEN 'returned'
        ELSE 'new' END"""
    exit_reason = """CASE
        WHEN array_contains(member, seq + 1) THEN NULL
        WHEN array_contains(listed, seq + 1) THEN 'switched_out'
        ELSE 'left_list' END"""
    counts = (
        histories.selectExpr("*", "explode(member) AS seq")
        .selectExpr(
            *panel.scope,
            "seq",
            f"posexplode(array({entry_reason}, {exit_reason})) AS (step, reason)",
        )
        .where("reason IS NOT NULL")
        .groupBy(*panel.scope, F.expr("seq + step AS edition_seq"), "reason")
        .agg(F.expr("count(*) AS server_count"))
    )
    return panel.by_pair(counts, "reason", "server_count")
