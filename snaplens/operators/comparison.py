"""Compare systems across two lists of the same month or two versions of the same file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.numbers import number
from snaplens.operators.churn import align_previous_and_current
from snaplens.panel import Panel, layout_flags, with_keys
from snaplens.sources.scratch import local_copy

# Columns used to detect changes between a reissued file and the loaded version.
REISSUE_COLUMNS = (
    "system_name",
    "country",
    "year_built",
    "processor_generation",
    "accelerator",
    "rmax",
)


def compare_list_ranks(panel: Panel) -> DataFrame:
    """Return each system's performance and efficiency ranks for months in which both lists have system ids."""
    editions_with_ids = panel.having("system_id").editions

    def get_list_editions(list_name: str) -> DataFrame:
        return editions_with_ids.where(f"list_name = '{list_name}'").selectExpr(
            *panel.scope, "list_edition", f"edition_seq AS {list_name}_seq"
        )

    pair_key = [*panel.scope, "list_edition", "perf_seq", "eco_seq"]
    pairs = get_list_editions("perf").join(
        get_list_editions("eco"), [*panel.scope, "list_edition"]
    )
    pair_lookup = pairs.selectExpr(
        *pair_key,
        "stack(2, perf_seq, false, eco_seq, true) AS (edition_seq, is_current)",
    )
    pair_lookup = local_copy(pair_lookup) or pair_lookup
    paired = panel.restricted_to(
        panel.editions.join(pair_lookup, panel.edition, "left_semi")
    )
    rows = (
        paired.rows.drop("list_edition")
        .join(pair_lookup, panel.edition)
        .withColumn("rank", number("list_rank"))
    )
    aligned = align_previous_and_current(rows, [*pair_key, "server_key"], ["rank"])
    return panel.with_names(aligned, perf_csv="perf_seq", eco_csv="eco_seq").selectExpr(
        *panel.scope,
        "perf_csv",
        "eco_csv",
        "server_key",
        "list_edition",
        "CASE WHEN NOT in_current THEN 'perf' WHEN NOT in_previous THEN 'eco' ELSE 'both' END AS listed_in",
        "previous_rank AS perf_rank",
        "current_rank AS eco_rank",
    )


def _union_previous_and_current(
    previous: DataFrame, current: DataFrame, *columns: str
) -> DataFrame:
    return previous.selectExpr(*columns, "false AS is_current").union(
        current.selectExpr(*columns, "true")
    )


def reissue_differences(
    loaded: Panel, reissues: DataFrame, reissued_listings: DataFrame
) -> DataFrame:
    """Return the systems that each reissue of a loaded file would add, remove or change.

    Keys are derived separately for each version, from the columns available in its file.
    """
    matched_reissues = reissues.join(loaded.editions, "source_csv", "left_semi")
    layouts = matched_reissues.selectExpr("reissue_id", "source_csv", *layout_flags())
    before = loaded.rows.join(
        matched_reissues.select("source_csv", "reissue_id"), "source_csv"
    )
    after = with_keys(reissued_listings.join(layouts, "reissue_id"))

    keys = ["reissue_id", "server_key"]
    rows = _union_previous_and_current(
        before, after, *keys, "row_id", f"({', '.join(REISSUE_COLUMNS)}) AS cells"
    )
    changed_sql = ", ".join(
        f"if(previous_cells.{c} <=> current_cells.{c}, NULL, '{c}')"
        for c in REISSUE_COLUMNS
    )
    change_type_sql = "CASE WHEN NOT in_previous THEN 'added' WHEN NOT in_current THEN 'removed' ELSE 'changed' END"
    return (
        align_previous_and_current(rows, keys, ["cells"])
        .where("NOT previous_cells <=> current_cells")
        .join(reissues, "reissue_id")
        .selectExpr(
            *keys,
            "source_csv",
            f"{change_type_sql} AS difference",
            f"if(in_previous AND in_current, concat_ws(',', {changed_sql}), NULL) AS changed_columns",
        )
    )


def compare_cohorts(old: Panel, new: Panel) -> DataFrame:
    """Count, per edition, the systems in each cohort, those only in `new`, and those whose source row changed."""
    keys = [*new.edition, "server_key"]
    systems = align_previous_and_current(
        _union_previous_and_current(old.rows, new.rows, *keys, "row_id"),
        keys,
        ["row_id"],
    )
    return systems.groupBy(*new.edition).agg(
        F.expr("count_if(in_previous) AS old_count"),
        F.expr("count_if(in_current) AS new_count"),
        F.expr("count_if(NOT in_previous) AS gained"),
        F.expr("count_if(previous_row_id <> current_row_id) AS row_swapped"),
    )
