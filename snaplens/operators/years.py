"""Define and filter by windows of recent build years."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.operators.lookup import LookupTable
from snaplens.panel import Panel


@dataclass(frozen=True)
class YearWindow:
    """An inclusive range of `span` years ending at `anchor`. The anchor is explicit so that runs are reproducible."""

    anchor: int
    span: int = 6

    def __post_init__(self) -> None:
        if self.span < 1:
            raise ValueError(
                f"A year window must span at least one year, not {self.span}"
            )

    @property
    def first(self) -> int:
        """The earliest year in the window."""
        return self.anchor - self.span + 1

    def holds(self, year_column: str = "build_year") -> Column:
        """Return a predicate that checks whether a year is in the window. It evaluates to null for a null year."""
        return F.expr(f"{year_column} BETWEEN {self.first:d} AND {self.anchor:d}")


def years_with_data(cohort: Panel, *windows: YearWindow) -> DataFrame:
    """For each series and window, return the build years within the window that occur in any edition.

    `years` is sorted in descending order. If there are none, it falls back to the full window and is_fallback is true.
    """
    scope = cohort.scope
    min_year = min(window.first for window in windows)
    max_year = max(window.anchor for window in windows)
    build_years = cohort.rows.where(
        YearWindow(max_year, max_year - min_year + 1).holds()
    ).select(*scope, "build_year")
    all_series = cohort.editions.selectExpr(*scope, "int(NULL) AS build_year")
    series_years = (
        build_years.unionByName(all_series)
        .groupBy(*scope)
        .agg(F.expr("collect_set(build_year) AS present"))
    )
    candidates_sql = ", ".join(
        f"sequence({window.anchor:d}, {window.first:d})" for window in windows
    )
    return (
        series_years.selectExpr("*", f"explode(array({candidates_sql})) AS candidates")
        .selectExpr("*", "NOT arrays_overlap(candidates, present) AS is_fallback")
        .selectExpr(
            *scope,
            "candidates[0] AS anchor_year",
            "if(is_fallback, candidates, array_intersect(candidates, present)) AS years",
            "is_fallback",
        )
    )


def with_years(panel: Panel, years: DataFrame) -> Panel:
    """Add to each row the `years` array that `years_with_data` returned for its series."""
    if not panel.scope:
        return panel.with_columns(years=F.lit(years.first().years))
    return panel.with_rows(
        LookupTable.of(years.select(*panel.scope, "years")).attach(
            panel.rows, panel.scope
        )
    )


def filter_by_build_years(panel: Panel, years: DataFrame) -> Panel:
    """Filter to rows whose build year is in the `years_with_data` result for their series."""
    return panel.with_rows(
        with_years(panel, years)
        .rows.where("array_contains(years, build_year)")
        .drop("years")
    )
