"""Accelerator market analysis: vendor counts per edition and a model breakdown of the latest edition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.functions import labels
from snaplens.functions.percent import growth_label, share_label
from snaplens.functions.rules import RulePack
from snaplens.operators.counting import (
    count_systems,
    fill_categories,
    fill_editions,
    with_previous_counts,
)
from snaplens.operators.ordered import number_rows
from snaplens.panel import Panel

# Maps each accelerator vendor to its pivoted count column, in stacked bar order from bottom to top.
VENDOR_COUNT_COLUMNS = {
    "NVIDIA": "nvidia_count",
    "AMD": "amd_count",
    "Intel": "intel_count",
    "other": "other_count",
}

# Display order of vendors and older NVIDIA models in the model breakdown.
BREAKDOWN_VENDORS = ("NVIDIA", "AMD", "Intel", "other", "none")
BREAKDOWN_DETAILS = (
    "A100 variants",
    "Tesla V100",
    "Volta GV100",
    "Tesla P100",
    "Tesla GP100",
    "A40",
)


def _count_by_vendor(panel: Panel, rules: RulePack) -> DataFrame:
    return count_systems(panel.having("accelerator"), labels.accelerator_vendor(rules))


def _pivot_vendor_counts(panel: Panel) -> DataFrame:
    accelerated_df = panel.rows.where(
        F.col("accelerator_vendor").isin(*VENDOR_COUNT_COLUMNS)
    )
    agg_exprs = [
        F.expr(f"sum(if(accelerator_vendor = '{vendor}', server_count, 0)) AS {column}")
        for vendor, column in VENDOR_COUNT_COLUMNS.items()
    ]
    return accelerated_df.groupBy(*panel.edition).agg(
        *agg_exprs, F.expr("sum(server_count) AS accelerated_count")
    )


def vendor_counts(panel: Panel, rules: RulePack) -> DataFrame:
    """Count systems per edition and vendor. All counts, even 'none', are 0 if the file has no accelerator column."""
    return fill_categories(
        panel,
        _count_by_vendor(panel, rules),
        "accelerator_vendor",
        labels.ACCELERATOR_VENDORS,
    )


def vendor_matrix(panel: Panel, rules: RulePack) -> DataFrame:
    """Pivot accelerated system counts to one row per edition, with a column per vendor and a total."""
    return vendor_matrix_from_counts(panel.with_rows(_count_by_vendor(panel, rules)))


def vendor_matrix_from_counts(panel: Panel) -> DataFrame:
    """Compute `vendor_matrix` from a panel already aggregated to server_count by accelerator_vendor."""
    return fill_editions(panel, _pivot_vendor_counts(panel)).select(
        *panel.scope,
        "source_csv",
        "list_edition",
        *VENDOR_COUNT_COLUMNS.values(),
        "accelerated_count",
    )


def share_growth(panel: Panel, rules: RulePack) -> DataFrame:
    """Return each vendor's stacked bar segment per edition: its count, offset, share and growth."""
    return share_growth_from_counts(panel.with_rows(_count_by_vendor(panel, rules)))


def share_growth_from_counts(panel: Panel) -> DataFrame:
    """Compute `share_growth` from a panel already aggregated to server_count by accelerator_vendor."""
    columns = list(VENDOR_COUNT_COLUMNS.values())
    segments = [
        F.struct(
            F.expr(f"'{vendor}' AS accelerator_vendor"),
            F.expr(f"{column} AS server_count"),
            F.expr(f"{' + '.join(['0L', *columns[:index]])} AS stack_offset"),
            share_label(column, "accelerated_count").alias("share_label"),
            growth_label(column, f"previous_{column}").alias("growth_label"),
        )
        for index, (vendor, column) in enumerate(VENDOR_COUNT_COLUMNS.items())
    ]
    edition_counts = with_previous_counts(panel, _pivot_vendor_counts(panel))
    return edition_counts.select(
        *panel.scope, "source_csv", "list_edition", F.inline(F.array(*segments))
    )


def _position_in_list(items: Sequence[str], column: str) -> Column:
    """Return the 1-based position of a column's value in `items`, or null if it is not found."""
    return F.nullif(
        F.array_position(F.lit(list(items)).cast("array<string>"), F.col(column)),
        F.lit(0),
    )


def _breakdown_positions(rules: RulePack, show_unmatched: bool) -> dict[str, Column]:
    """Return sort positions for a row's vendor, family and detail; null for values excluded from the breakdown."""
    family_positions = []
    for vendor, (rule_set, fallback_label) in labels.MODEL_FAMILIES.items():
        families = (
            sorted(rules.labels(rule_set))
            if vendor == "Intel"
            else rules.labels(rule_set)
        )
        if show_unmatched or fallback_label == labels.OLDER_NVIDIA:
            families.append(fallback_label)
        family_positions.append(
            F.when(
                F.expr(f"accelerator_vendor = '{vendor}'"),
                _position_in_list(families, "model_family"),
            )
        )
    details = (
        [*BREAKDOWN_DETAILS, labels.OTHER_OLDER_NVIDIA]
        if show_unmatched
        else BREAKDOWN_DETAILS
    )
    return {
        "vendor_place": _position_in_list(BREAKDOWN_VENDORS, "accelerator_vendor"),
        "family_place": F.coalesce(
            *family_positions, F.expr("if(accelerator_vendor = 'other', 1, NULL)")
        ),
        "detail_place": _position_in_list(details, "model_detail"),
    }


def model_breakdown(
    panel: Panel, rules: RulePack, show_unmatched: bool = False
) -> DataFrame:
    """Roll up the latest edition's counts into a hierarchy: total, vendors, model families and older NVIDIA models.

    Accelerators from other vendors keep their raw names and are sorted by descending count. Models that match no rule
    count towards their parent but get their own row only with `show_unmatched`.
    """
    model_labels = (
        labels.accelerator_vendor(rules),
        labels.model_family(rules),
        labels.model_detail(rules),
    )
    leaf_counts = count_systems(
        panel.latest().having("accelerator"), "accelerator", *model_labels
    )
    group_columns = [
        "depth",
        "accelerator_vendor",
        "item",
        "vendor_place",
        "family_place",
        "detail_place",
    ]
    hierarchy_sql = f"""stack(4,
        0, NULL, 'Total systems', 0L, 0L, 0L,
        1, accelerator_vendor, accelerator_vendor, vendor_place, 0L, 0L,
        2, accelerator_vendor, coalesce(model_family, accelerator), vendor_place, family_place, 0L,
        3, accelerator_vendor, model_detail, vendor_place, family_place, detail_place) AS ({", ".join(group_columns)})"""
    rollup_df = (
        leaf_counts.withColumns(_breakdown_positions(rules, show_unmatched))
        .selectExpr(*panel.edition, "server_count", hierarchy_sql)
        .where(
            "vendor_place IS NOT NULL AND family_place IS NOT NULL AND detail_place IS NOT NULL"
        )
        .groupBy(*panel.edition, *group_columns)
        .agg(F.expr("sum(server_count) AS server_count"))
    )
    sort_keys = [
        "vendor_place",
        "family_place",
        "detail_place",
        F.desc("server_count"),
        "item",
    ]
    return number_rows(rollup_df, panel.edition, sort_keys).selectExpr(
        *panel.scope,
        "int(place) AS place",
        "depth",
        "accelerator_vendor",
        "item",
        "server_count",
    )
