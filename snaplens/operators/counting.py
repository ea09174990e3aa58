"""Count systems per edition and zero-fill sparse counts to produce dense series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.labels import Label
from snaplens.operators.labelling import get_input_columns, with_labels
from snaplens.panel import Panel


def count_by(
    panel: Panel, *dimensions: Label | str, sums: Sequence[str] = ()
) -> DataFrame:
    """Group by edition and `dimensions`, counting rows as server_count and summing the columns in `sums`.

    Labels are evaluated on distinct input values, which are far fewer than the rows. An existing server_count is used
    as the row weight, so the result can be rolled up again to a coarser grain.
    """
    labels = [dimension for dimension in dimensions if isinstance(dimension, Label)]
    columns = [dimension for dimension in dimensions if isinstance(dimension, str)]
    sum_exprs = [F.expr(f"sum({column}) AS {column}") for column in sums]
    count_sql = (
        "sum(server_count)" if "server_count" in panel.rows.columns else "count(*)"
    )
    by_inputs = panel.rows.groupBy(*panel.edition, *get_input_columns(*dimensions))
    counts = by_inputs.agg(F.expr(f"{count_sql} AS server_count"), *sum_exprs)
    if not labels:
        return counts
    by_labels = with_labels(counts, *labels).groupBy(
        *panel.edition, *columns, *[label.name for label in labels]
    )
    return by_labels.agg(F.expr("sum(server_count) AS server_count"), *sum_exprs)


def count_systems(
    panel: Panel, *dimensions: Label | str, sums: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to each system's first listing per edition, then apply `count_by`."""
    return count_by(
        panel.systems(*get_input_columns(*dimensions), *sums), *dimensions, sums=sums
    )


def fill_editions(panel: Panel, counts: DataFrame) -> DataFrame:
    """Left join per-edition counts onto the catalog, filling missing counts with 0."""
    measures = [column for column in counts.columns if column not in panel.edition]
    return panel.editions.join(counts, panel.edition, "left").fillna(0, measures)


def fill_categories(
    panel: Panel, counts: DataFrame, column: str, categories: Sequence[str]
) -> DataFrame:
    """Return a zero-filled server_count for every edition and category, dropping values not in `categories`."""
    category = F.explode(F.lit(list(categories)).cast("array<string>"))
    zeros = panel.editions.select(
        *panel.edition, category.alias(column), F.expr("0L AS server_count")
    )
    observed = counts.where(F.col(column).isin(*categories)).select(*zeros.columns)
    dense = (
        observed.union(zeros)
        .groupBy(*panel.edition, column)
        .agg(F.expr("sum(server_count) AS server_count"))
    )
    return panel.by_edition(dense, column, "server_count")


def fill_series(
    panel: Panel, counts: DataFrame, series: DataFrame, axis: DataFrame
) -> DataFrame:
    """Return a zero-filled server_count for every row of `series` and every edition in `axis`.

    The columns that `series` shares with `counts` identify a series; its other columns pass through unchanged.
    """
    editions = axis.select(*panel.edition)
    if panel.scope:
        grid = series.join(editions.distinct(), list(panel.scope))
    else:
        edition_seqs = editions.agg(F.collect_set("edition_seq")).scalar()
        grid = (
            series.withColumn("_places", edition_seqs)
            .withColumn("edition_seq", F.explode("_places"))
            .drop("_places")
        )
    join_keys = [column for column in grid.columns if column in counts.columns]
    return grid.join(counts, join_keys, "left").fillna(0, ["server_count"])


def with_previous_counts(panel: Panel, counts: DataFrame) -> DataFrame:
    """Apply `fill_editions` and add the previous edition's counts as previous_<name> (null for the first edition)."""
    measures = [column for column in counts.columns if column not in panel.edition]
    shifted = counts.selectExpr("*", "explode(array(0, 1)) AS _step").withColumn(
        "edition_seq", F.expr("edition_seq + _step")
    )
    paired_counts = shifted.groupBy(*panel.edition).agg(
        *[
            F.expr(f"sum({name}) FILTER (WHERE _step = 0) AS {name}")
            for name in measures
        ],
        *[
            F.expr(f"sum({name}) FILTER (WHERE _step = 1) AS previous_{name}")
            for name in measures
        ],
    )
    return fill_editions(panel, paired_counts).withColumns(
        {
            f"previous_{name}": F.expr(f"if(edition_seq > 1, previous_{name}, NULL)")
            for name in measures
        }
    )
