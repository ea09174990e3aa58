"""Impute an edition's missing columns from the same system's listings in other editions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.functions.keys import clean_id
from snaplens.functions.text import is_blank
from snaplens.operators.lookup import LookupTable
from snaplens.panel import Panel
from snaplens.sources.tables import CELL_COLUMNS

# Exclude list_rank, which is edition-specific, and system_id, which is the join key across editions.
FILLABLE_COLUMNS = tuple(
    column for column in CELL_COLUMNS if column not in ("list_rank", "system_id")
)


def impute_missing_columns(panel: Panel) -> DataFrame:
    """Return all listings with missing columns imputed and a `donors` map from each such column to its source edition.

    The donor is the nearest earlier edition with both the column and the system id, falling back to the nearest later
    one. The value comes from the id's first listing there, even if null. Without a donor or an id, both the value and
    the donor are null.

    Only listings with an id and a missing column are joined to the fill values, and only the columns they need are
    read from donors. All other values reach the output without a shuffle.
    """
    rows = _with_missing_columns(panel)
    is_imputable = F.expr("id IS NOT NULL AND size(lacking) > 0")
    null_fills = F.lit(None).cast("map<string, struct<donor string, cell string>>")
    passthrough = _apply_fill_values(
        rows.where(~is_imputable).withColumn("fills", null_fills), panel.scope
    )

    incomplete = panel.only(
        F.array_contains("present_columns", "system_id")
        & (F.size(_missing_columns()) > 0)
    )
    fill_columns = sorted(
        name
        for (name,) in incomplete.editions.select(F.explode(_missing_columns()))
        .distinct()
        .collect()
    )
    if not fill_columns:
        return passthrough
    fill_lookup = LookupTable.of(_find_fill_values(rows, panel, fill_columns))
    join_keys = [*panel.edition, "id"]
    joined = fill_lookup.attach(
        _with_missing_columns(incomplete).where(is_imputable),
        join_keys,
        "left",
        load=F.col("listing_count"),
    )
    return passthrough.union(_apply_fill_values(joined, panel.scope))


def _missing_columns() -> Column:
    """Return the `FILLABLE_COLUMNS` missing from a catalog row's file."""
    fillable = F.lit(list(FILLABLE_COLUMNS))
    return F.coalesce(F.array_except(fillable, "present_columns"), fillable)


def _with_missing_columns(panel: Panel) -> DataFrame:
    """Add `lacking` (the edition's missing column names) and `id` (the cleaned system id, if any) to each listing."""
    rows = panel.rows.join(
        panel.editions.select(*panel.edition, _missing_columns().alias("lacking")),
        panel.edition,
    )
    return rows.withColumn(
        "id",
        F.when(F.col("has_system_id") & ~is_blank("system_id"), clean_id("system_id")),
    )


def _apply_fill_values(rows: DataFrame, scope: Sequence[str]) -> DataFrame:
    value_exprs = [
        f"if(array_contains(lacking, '{name}'), fills['{name}'].cell, {name}) AS {name}"
        for name in CELL_COLUMNS
    ]
    donors_sql = "map_from_arrays(lacking, transform(lacking, name -> fills[name].donor)) AS donors"
    return rows.selectExpr(*scope, "row_id", "source_csv", *value_exprs, donors_sql)


def _find_fill_values(
    rows: DataFrame, panel: Panel, fill_columns: Sequence[str]
) -> DataFrame:
    """Return, per edition and id, the listing_count and a map from each missing column to its donor and value.

    `fill_columns` must include every column missing from any listing with an id. Each id's collected history has one
    entry per edition.
    """
    names_sql = ", ".join(f"'{name}'" for name in fill_columns)
    nearest_donor_sql = f"""array_min(transform(
        filter(history, other -> NOT array_contains(other.lacking, name)),
        other -> struct(
            other.edition_seq > edition_seq AS is_later,
            abs(other.edition_seq - edition_seq) AS distance,
            other.source_csv AS donor,
            element_at(other.cells, int(array_position(array({names_sql}), name))) AS cell)))"""
    entry_sql = f"(edition_seq, listing_count, source_csv, lacking, array({', '.join(fill_columns)}) AS cells)"
    first_listings = (
        rows.where("id IS NOT NULL")
        .groupBy(*panel.edition, "id")
        .agg(
            F.min(F.struct("row_id", *fill_columns)).alias("first"),
            F.expr("count(*) AS listing_count"),
        )
        .select(
            *panel.edition,
            "id",
            "listing_count",
            *[f"first.{name}" for name in fill_columns],
        )
    )
    if panel.in_memory:
        # Joining a small catalog needs no shuffle, so repartition first to avoid shuffling its file names and layouts.
        first_listings = first_listings.repartition(*panel.scope, "id")
    return (
        first_listings.join(
            panel.editions.select(
                *panel.edition, "source_csv", _missing_columns().alias("lacking")
            ),
            panel.edition,
        )
        .groupBy(*panel.scope, "id")
        .agg(F.expr(f"collect_list({entry_sql}) AS history"))
        .selectExpr("*", "inline(filter(history, own -> size(own.lacking) > 0))")
        .withColumn(
            "fills",
            F.expr(
                f"map_from_arrays(lacking, transform(lacking, name -> {nearest_donor_sql}))"
            ),
        )
        .select(*panel.edition, "id", "listing_count", "fills")
    )
