"""Rank listings within each edition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions import labels
from snaplens.functions.detection import has_amd_technology
from snaplens.functions.numbers import number, parse_positive_number
from snaplens.functions.rules import RulePack
from snaplens.operators.ordered import number_rows, top_n_per_group
from snaplens.panel import Panel

# Columns shown in a printed leaderboard.
DISPLAY_COLUMNS = (
    "list_rank",
    "system_name",
    "manufacturer",
    "country",
    "year_built",
    "processor",
    "accelerator",
)


def top_n_by_rank(
    listings: DataFrame, group_keys: Sequence[str], limit: int, rank: str = "list_rank"
) -> DataFrame:
    """Return the top `limit` listings per group by numeric `rank`, with nulls last and ties in file order."""
    return top_n_per_group(
        listings, group_keys, [number(F.expr(rank)).asc_nulls_last(), "row_id"], limit
    )


def top_listings(panel: Panel, limit: int = 10) -> DataFrame:
    """Return each edition's top-ranked listings, falling back to file order if the file has no rank column."""
    top_ranked = top_n_by_rank(
        panel.rows, panel.edition, limit, rank="if(has_list_rank, list_rank, NULL)"
    )
    return top_ranked.select(
        *panel.scope,
        "source_csv",
        "place",
        "row_id",
        "server_key",
        "list_rank",
        "system_name",
        "rmax",
    )


def amd_leaderboards(panel: Panel, rules: RulePack, limit: int = 10) -> DataFrame:
    """Return the latest edition's AMD processor and AMD accelerator leaderboards, with nulls as empty strings."""
    has_amd_accelerator = F.col("has_accelerator") & (
        labels.accelerator_vendor(rules).value == "AMD"
    )
    boards = F.array(
        F.when(has_amd_technology(), "processor"),
        F.when(has_amd_accelerator, "accelerator"),
    )
    candidates = (
        panel.latest()
        .rows.withColumn(
            "system_name", F.expr("if(has_system_name, system_name, computer)")
        )
        .withColumn("board", F.explode_outer(boards))
        .where("board IS NOT NULL")
    )
    display_exprs = [
        f"coalesce({column}, '') AS {column}" for column in DISPLAY_COLUMNS
    ]
    return top_n_by_rank(candidates, [*panel.edition, "board"], limit).selectExpr(
        *panel.scope, "board", "place", *display_exprs
    )


def efficiency_ranking(panel: Panel) -> DataFrame:
    """Rank each edition's systems by descending performance per watt, excluding those missing either metric."""
    efficiency = parse_positive_number("rmax") / parse_positive_number("power_kw")
    valid_systems = (
        panel.with_columns(gflops_per_watt=efficiency)
        .systems("gflops_per_watt")
        .where("gflops_per_watt IS NOT NULL")
    )
    ranked = number_rows(
        valid_systems.rows.drop("last_seq"),
        panel.edition,
        [F.desc("gflops_per_watt"), "row_id"],
    )
    return panel.by_edition(
        ranked, "server_key", "gflops_per_watt", "place AS efficiency_rank"
    ).drop("list_edition")
