"""Compute counts for all report trend panels in one grouping-sets aggregation, then zero-fill them in a second pass.

Each panel's results match the equivalent standalone operator in `trends` or `accelerators`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplens.functions.labels import Label
from snaplens.operators.counting import fill_series
from snaplens.operators.labelling import get_input_columns, with_labels
from snaplens.operators.ordered import number_rows
from snaplens.panel import Panel


@dataclass(frozen=True)
class TrendSpec:
    """Configuration for a trend panel that counts systems by edition and category.

    `category` is a SQL expression over `dimensions` (columns and labels). Null categories are excluded, as are
    editions missing the required column named by `needs`.

    `series` selects the categories to plot: an explicit list, an integer for the top N in the latest edition, 'latest'
    for all in the latest edition, or 'any' for all with a count. If it is empty, only counts are computed.

    `axis` selects the editions to plot: 'all', 'counted' for those with any count, or 'shown' for those with a count
    in one of the plotted series.
    """

    category: str
    dimensions: Sequence[Label | str] = ()
    needs: str | None = None
    series: Sequence[str] | int | Literal["latest", "any"] = ()
    axis: Literal["all", "counted", "shown"] = "all"

    @property
    def labels(self) -> list[Label]:
        """The dimensions that are derived labels rather than plain columns."""
        return [
            dimension for dimension in self.dimensions if isinstance(dimension, Label)
        ]

    @property
    def is_fixed(self) -> bool:
        """Whether the series are listed explicitly rather than derived from the counts."""
        return not isinstance(self.series, int | str)


def count_trends(systems: Panel, trends: Mapping[str, TrendSpec]) -> DataFrame:
    """Return the nonzero server_count per `trend`, edition and `category`. Input must be deduplicated by system.

    Each trend's input columns form a grouping set, so labels are evaluated once per distinct value.
    """
    columns_by_trend = {
        name: tuple(get_input_columns(*spec.dimensions))
        for name, spec in trends.items()
    }
    input_columns = sorted(set().union(*columns_by_trend.values()))
    grouping_sets = [
        [*systems.edition, *columns]
        for columns in dict.fromkeys(columns_by_trend.values())
    ]
    counts = systems.rows.groupingSets(
        grouping_sets, *systems.edition, *input_columns
    ).agg(F.grouping_id().alias("_set"), F.count("*").alias("server_count"))
    counts = counts.join(
        systems.editions.select(*systems.edition, "present_columns"), systems.edition
    )

    # A label may overwrite an input column, so preserve the original values in a struct for the next trend.
    counts = counts.selectExpr(*systems.edition, "server_count", "struct(*) AS _row")
    for name, spec in trends.items():
        applies = F.col("_set") == sum(
            1 << bit
            for bit, col in enumerate(reversed(input_columns))
            if col not in columns_by_trend[name]
        )
        if spec.needs:
            applies &= F.array_contains("present_columns", spec.needs)
        labels = [
            replace(label, value=F.when(applies, label.value)) for label in spec.labels
        ]
        unpacked = counts.selectExpr(
            "*",
            *[
                f"_row.{column}"
                for column in (*input_columns, "_set", "present_columns")
            ],
        )
        category = F.when(applies, F.expr(f"string({spec.category})")).alias(f"_{name}")
        counts = with_labels(unpacked, *labels).select(*counts.columns, category)
    map_entries_sql = ", ".join(f"'{name}', _{name}" for name in trends)
    unpivoted = counts.selectExpr(
        "*", f"explode_outer(map({map_entries_sql})) AS (trend, category)"
    )
    categorized = unpivoted.where("category IS NOT NULL")
    return categorized.groupBy("trend", *systems.edition, "category").agg(
        F.sum("server_count").alias("server_count")
    )


def build_trend_lines(
    counts: Panel, trends: Mapping[str, TrendSpec], is_small: bool = False
) -> DataFrame:
    """Build the zero-filled points of each series along its axis from a panel of `count_trends` results.

    Series selected from the latest edition include their rank in it as `place`, by descending count and then category.
    Set `is_small` if the counts were measured to be small, to run in a single task without a shuffle.
    """

    def matches_spec(**criteria: object) -> Column:
        return trend.isin(
            [
                name
                for name, spec in trends.items()
                if criteria.items() <= vars(spec).items()
            ]
        )

    plotted_trends = [name for name, spec in trends.items() if spec.series]
    rows = counts.rows.where(F.col("trend").isin(plotted_trends))
    panel = counts.per_population(
        rows.withColumnRenamed("trend", "population"), plotted_trends
    )
    trend = F.col("population")
    series_keys = [*panel.scope, "category"]
    limits = [
        F.when(trend == name, spec.series)
        for name, spec in trends.items()
        if isinstance(spec.series, int)
    ]
    fixed_series = [
        F.when(trend == name, F.lit(list(spec.series)))
        for name, spec in trends.items()
        if spec.is_fixed
    ]

    latest = panel.latest()
    limit = F.coalesce(*limits, F.lit(0))
    ranked = _rank_counts(
        latest.where(matches_spec(series="latest") | (limit > 0)), is_small
    )
    top_series = ranked.where(matches_spec(series="latest") | (F.col("place") <= limit))
    series = (
        top_series.selectExpr(*series_keys, "int(place)")
        .union(
            panel.rows.where(matches_spec(series="any"))
            .selectExpr(*series_keys, "NULL")
            .distinct()
        )
        .union(
            latest.editions.select(
                *panel.scope,
                F.explode(F.coalesce(*fixed_series, F.array())),
                F.lit(None),
            )
        )
    )
    axis = (
        panel.editions.where(matches_spec(axis="all"))
        .select(*panel.edition)
        .union(panel.rows.where(matches_spec(axis="counted")).select(*panel.edition))
        .union(
            panel.rows.where(matches_spec(axis="shown"))
            .join(top_series, series_keys, "left_semi")
            .select(*panel.edition)
        )
    )
    if is_small:
        series = series.coalesce(1)
        axis = axis.coalesce(1)
    points = panel.by_edition(
        fill_series(panel, panel.rows, series, axis),
        "category",
        "place",
        "server_count",
    )
    return points.withColumnRenamed("population", "trend")


def _rank_counts(counts: Panel, is_small: bool) -> DataFrame:
    order_by = [F.desc("server_count"), "category"]
    if is_small:
        return counts.rows.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*counts.edition).orderBy(*order_by)),
        )
    return number_rows(counts.rows, counts.edition, order_by)
