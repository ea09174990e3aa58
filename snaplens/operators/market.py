"""Distribution of system counts and measured performance across vendors, countries and the fastest systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions import labels
from snaplens.functions.labels import Label
from snaplens.functions.numbers import parse_positive_number
from snaplens.functions.rules import RulePack
from snaplens.operators.counting import count_systems
from snaplens.operators.ordered import number_rows
from snaplens.panel import Panel


def aggregate_performance(panel: Panel, *dimensions: Label) -> DataFrame:
    """Count systems and sum their valid Rmax by edition and dimensions. total_rmax is 0 if no Rmax is valid."""
    rmax_panel = panel.with_columns(total_rmax=parse_positive_number("rmax"))
    return count_systems(rmax_panel, *dimensions, sums=["total_rmax"]).fillna(
        0, ["total_rmax"]
    )


def vendor_shares(panel: Panel, rules: RulePack) -> DataFrame:
    """Compute each CPU vendor's share of the system count and total Rmax per edition."""
    edition_window = f"OVER (PARTITION BY {', '.join(panel.edition)})"
    shares = aggregate_performance(panel, labels.cpu_vendor(rules)).selectExpr(
        "*",
        f"server_count / sum(server_count) {edition_window} AS count_share",
        f"try_divide(total_rmax, sum(total_rmax) {edition_window}) AS rmax_share",
    )
    return panel.by_edition(
        shares, "cpu_vendor", "server_count", "total_rmax", "count_share", "rmax_share"
    )


def build_performance_cube(panel: Panel, *dimensions: Label) -> DataFrame:
    """Compute `aggregate_performance` for every subset of the dimensions.

    A rolled-up dimension is shown as '*' and sets its bit in rolled_up. The first dimension is the most significant bit.
    """
    dimension_names = [label.name for label in dimensions]
    dimension_bits = {
        name: 1 << position for position, name in enumerate(reversed(dimension_names))
    }
    subsets = [
        [name for name in dimension_names if not mask & dimension_bits[name]]
        for mask in range(1 << len(dimension_names))
    ]
    cube = (
        aggregate_performance(panel, *dimensions)
        .groupingSets(
            [[*panel.edition, *subset] for subset in subsets],
            *panel.edition,
            *dimension_names,
        )
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("sum(server_count) AS server_count"),
            F.expr("sum(total_rmax) AS total_rmax"),
        )
    )
    dimension_exprs = [
        f"if(rolled_up & {dimension_bits[name]} > 0, '*', {name}) AS {name}"
        for name in dimension_names
    ]
    return panel.by_edition(
        cube, "rolled_up", *dimension_exprs, "server_count", "total_rmax"
    ).drop("list_edition")


def compute_performance_concentration(
    panel: Panel, percents: tuple[int, ...] = (1, 10, 50)
) -> DataFrame:
    """Compute the exact Rmax share and cutoff Rmax of the top N percent of systems in each edition."""
    systems = (
        panel.with_columns(rmax=parse_positive_number("rmax")).systems("rmax").rows
    )
    systems_with_rmax = systems.where("rmax IS NOT NULL").select(
        *panel.edition, "rmax", "row_id"
    )
    concentration = (
        number_rows(systems_with_rmax, panel.edition, [F.desc("rmax"), "row_id"])
        .withColumn("top_percent", F.explode(F.lit(list(percents))))
        .withColumn("server_count", F.expr("(group_size * top_percent + 99) div 100"))
        .groupBy(*panel.edition, "top_percent", "server_count")
        .agg(
            F.expr("min(rmax) FILTER (WHERE place <= server_count) AS cutoff_rmax"),
            F.expr(
                "sum(rmax) FILTER (WHERE place <= server_count) / sum(rmax) AS rmax_share"
            ),
        )
    )
    return panel.by_edition(
        concentration, "top_percent", "server_count", "cutoff_rmax", "rmax_share"
    ).drop("list_edition")
