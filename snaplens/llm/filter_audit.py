"""Count the rows each filter removes under every possible filter ordering.

A *state* is the set of filters applied so far, stored as a bitmask, and an *edge* in the subset lattice applies one more
filter. The rows an edge removes do not depend on the path to its state, so the k! orderings share k 2^(k-1) edges. A
single aggregation counts rows by the set of filters they fail, and all other metrics are derived from those counts.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def path_counts(num_filters: int) -> tuple[list[int], list[int]]:
    """Count the lattice paths from the empty set to each state, and from each state to the full filter set."""
    states = range(1 << num_filters)
    edges = [
        (state, state | 1 << bit)
        for state in states
        for bit in range(num_filters)
        if not state >> bit & 1
    ]
    forward = [int(state == states[0]) for state in states]
    backward = [int(state == states[-1]) for state in states]
    for src, dst in edges:
        forward[dst] += forward[src]
    for src, dst in reversed(edges):
        backward[src] += backward[dst]
    return forward, backward


class FilterAudit(NamedTuple):
    """Per-edge counts from `audit_filters`. Bit i of a state corresponds to the filter `names[i]`."""

    names: list[str]
    edges: DataFrame

    def shapley_values(self) -> DataFrame:
        """Return `mean_removed` over all orderings per part and filter. These sum to the rows failing any filter."""
        mean_removed = F.expr("first(shapley) / sum(orders) AS mean_removed")
        return self.edges.groupBy(
            "part", F.get(F.lit(self.names), "filter").alias("filter")
        ).agg(mean_removed)

    def steps(self, separator: str = ",") -> DataFrame:
        """Return the edge counts for each part, `filter_order` and 1-based `step`. Produces k * k! rows per part."""
        paths = self.edges.sparkSession.sql(
            "SELECT CAST(array() AS array<int>) AS path"
        )
        for _ in self.names:
            next_filter = f"explode(array_except(sequence(0, {len(self.names) - 1}), path)) AS next"
            paths = paths.selectExpr("path", next_filter).selectExpr(
                "array_append(path, next) AS path"
            )
        filter_order = F.array_join(
            F.transform("path", lambda bit: F.get(F.lit(self.names), bit)), separator
        )
        path_steps = paths.select(
            "path", filter_order.alias("filter_order"), F.posexplode("path")
        ).selectExpr(
            "filter_order",
            "pos + 1 AS step",
            "aggregate(slice(path, 1, pos), 0, (state, bit) -> state | shiftleft(1, bit)) AS state",
            "col AS filter",
        )
        count_cols = self.edges.drop("part", "state", "filter", "orders").columns
        return self.edges.join(path_steps, ["state", "filter"]).select(
            "part", "filter_order", "step", *count_cols
        )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column | None = None,
    watched: Mapping[str, Column] | None = None,
) -> FilterAudit:
    """Audit filters, grouped by `part`. Each filter is a predicate that is true for the rows that fail it.

    Each edge has a `part`, `state` and `filter`, the number of orderings that use it (`orders`), and these counts:

    - kept: rows remaining after the edge; removed: rows it removes; <name>_lost: removed rows matching `watched[name]`
    - redundant: rows that fail its filter but were already removed; unique_fails: rows that fail only this filter
    - shapley: rows removed by its filter, summed over all orderings

    Null predicates count as false. A null part is its own group, and without `part` all rows form a single group.
    Duplicate rows are all counted, other columns are ignored, and empty input produces no parts or edges.
    """
    if not filters:
        raise ValueError("There is no filter to audit")
    watched = watched or {}
    failure_mask = sum(
        F.when(predicate, 1 << bit).otherwise(0)
        for bit, predicate in enumerate(filters.values())
    )
    mask_counts = df.groupBy(
        (F.lit("") if part is None else part).alias("part"), failure_mask.alias("fails")
    ).agg(
        F.count("*").alias("rows"),
        *[
            F.count_if(predicate).alias(f"{name}_lost")
            for name, predicate in watched.items()
        ],
    )
    exploded = (
        mask_counts.selectExpr(
            "*", f"explode(sequence(0, {len(filters) - 1})) AS filter"
        )
        .selectExpr(
            "*",
            "shiftleft(1, filter) AS bit",
            f"explode(sequence(0, {2 ** len(filters) - 1})) AS state",
        )
        .where("state & bit = 0")
        .selectExpr(
            "*", "fails & state <> 0 AS is_gone", "fails & bit <> 0 AS is_failing"
        )
    )

    def sum_if(condition: str, column: str = "rows") -> Column:
        return F.expr(f"sum(if({condition}, `{column}`, 0))")

    edges = exploded.groupBy("part", "state", "filter").agg(
        sum_if("NOT is_gone AND NOT is_failing").alias("kept"),
        sum_if("NOT is_gone AND is_failing").alias("removed"),
        sum_if("is_gone AND is_failing").alias("redundant"),
        sum_if("fails = bit").alias("unique_fails"),
        *[
            sum_if("NOT is_gone AND is_failing", f"{name}_lost").alias(f"{name}_lost")
            for name in watched
        ],
    )
    forward, backward = (
        F.lit(counts).cast("array<bigint>") for counts in path_counts(len(filters))
    )
    num_orderings = F.get(forward, "state") * F.get(
        backward, F.expr("state | shiftleft(1, filter)")
    )
    shapley = F.expr("sum(orders * removed) OVER (PARTITION BY part, filter)")
    return FilterAudit(
        list(filters),
        edges.withColumn("orders", num_orderings).withColumn("shapley", shapley),
    )
