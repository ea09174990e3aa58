"""Forecast the growth of measured performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.labels import Label
from snaplens.operators.market import aggregate_performance
from snaplens.panel import Panel

MIN_DATES = 3


def forecast_performance(panel: Panel, label: Label) -> DataFrame:
    """Fit exponential growth to each group's total Rmax over the dated editions, and forecast one year ahead."""
    totals = aggregate_performance(panel, label).where("total_rmax > 0")
    points = panel.by_edition(
        totals,
        label.name,
        "(list_edition div 100 * 12 + list_edition % 100) / 12 AS x",
        "ln(total_rmax) AS y",
    )
    regression_stats = (
        points.where("list_edition > 0")
        .groupBy(*panel.scope, label.name)
        .agg(
            F.expr("int(count(*)) AS point_count"),
            F.expr("size(collect_set(x)) AS dates"),
            F.expr("regr_slope(y, x) AS slope"),
            F.expr("avg(y) AS level"),
            F.expr("max(x) + 1 - avg(x) AS years_ahead"),
        )
    )
    return regression_stats.where(f"dates >= {MIN_DATES}").selectExpr(
        *panel.scope,
        label.name,
        "point_count",
        "exp(slope) AS yearly_factor",
        "exp(level + slope * years_ahead) AS forecast_rmax",
    )
