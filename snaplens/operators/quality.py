"""Data quality checks and column profiling for listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.functions import labels
from snaplens.functions.detection import has_amd_generation, has_amd_technology
from snaplens.functions.labels import Label
from snaplens.functions.numbers import parse_positive_number
from snaplens.functions.rules import RulePack
from snaplens.functions.text import is_blank
from snaplens.operators.counting import count_by
from snaplens.operators.lookup import LookupTable
from snaplens.operators.ordered import key_hash
from snaplens.operators.repeats import find_duplicate_systems, split_by_systems
from snaplens.panel import Panel
from snaplens.sources.scratch import as_table
from snaplens.sources.tables import CELL_COLUMNS

# Duplicate listings of a system conflict if they differ in any of these columns.
CONFLICT_COLUMNS = ("processor_generation", "year_built", "accelerator", "country")


def repeats(panel: Panel) -> DataFrame:
    """Return each system's first listing per edition, with its listing count and whether its duplicates conflict."""
    keys = [*panel.edition, "server_key"]
    conflict_struct = f"({', '.join(CONFLICT_COLUMNS)})"
    systems = panel.rows.groupBy(key_hash(keys), *keys).agg(
        F.expr("min((row_id, system_name, year_built, processor_generation)) AS kept"),
        F.expr("count(*) AS copies"),
        F.expr(f"min({conflict_struct}) <> max({conflict_struct}) AS conflicting"),
    )
    return panel.by_edition(
        systems, "server_key", "kept.*", "copies", "conflicting"
    ).drop("list_edition")


def _build_quality_checks() -> dict[str, Column]:
    rank = parse_positive_number("list_rank")
    return {
        "no_id": F.col("has_system_id") & is_blank("system_id"),
        "bad_year": F.isnull("build_year") & ~is_blank("year_built"),
        "future_year": F.expr("list_edition > 0 AND build_year > list_edition div 100"),
        "bad_rank": ~F.coalesce(F.rint(rank) == rank, is_blank("list_rank")),
        "bad_rmax": F.isnull(parse_positive_number("rmax")) & ~is_blank("rmax"),
        "repeated_key": F.expr("row_id > first_row_id"),
    }


def with_failed_checks(panel: Panel) -> DataFrame:
    """Add `problems`, the names of the checks that each listing fails; empty for a valid listing.

    One narrow scan finds the duplicate keys and the first listing of each. If there are too many to broadcast, only
    the listings that may have a duplicate key are shuffled for the join.
    """
    keys = [*panel.edition, "server_key"]
    duplicates = LookupTable.of(find_duplicate_systems(panel))
    if duplicates.is_small:
        joined = duplicates.attach(panel.rows, keys, "left")
    else:
        unique_rows, candidate_rows = split_by_systems(panel, duplicates.table)
        joined = as_table(
            duplicates.attach(candidate_rows, keys, "left", load=F.col("copies"))
        )
        joined = joined.unionByName(unique_rows, allowMissingColumns=True)
    failed_checks = F.array_remove(
        F.array(
            *[
                F.when(condition, name).otherwise("")
                for name, condition in _build_quality_checks().items()
            ]
        ),
        "",
    )
    return joined.withColumn("problems", failed_checks).drop("first_row_id", "copies")


def profile_columns(panel: Panel) -> DataFrame:
    """Profile each source column per edition: presence in the file and exact null, blank and distinct counts."""
    value_counts = (
        panel.rows.selectExpr(
            *panel.edition,
            f"posexplode(array({', '.join(CELL_COLUMNS)})) AS (column_no, cell)",
        )
        .groupBy(*panel.edition, "column_no", "cell")
        .agg(F.expr("count(*) AS cells"))
        .withColumn("is_blank", is_blank("cell"))
    )
    count_exprs = {
        "row_count": "sum(cells)",
        "null_count": "sum(cells) FILTER (WHERE cell IS NULL)",
        "blank_count": "sum(cells) FILTER (WHERE cell IS NOT NULL AND is_blank)",
        "distinct_count": "count(cell)",
    }
    column_stats = value_counts.groupBy(*panel.edition, "column_no").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()],
        F.expr("max(length(cell)) AS max_length"),
    )
    grid = panel.editions.select(
        "*", F.posexplode(F.lit(list(CELL_COLUMNS))).alias("column_no", "column_name")
    )
    return grid.join(column_stats, [*panel.edition, "column_no"], "left").selectExpr(
        *panel.scope,
        "source_csv",
        "column_name",
        "array_contains(present_columns, column_name) IS TRUE AS is_present",
        *[f"coalesce({name}, 0) AS {name}" for name in count_exprs],
        "max_length",
    )


def count_amd_definition_overlap(panel: Panel, rules: RulePack) -> DataFrame:
    """Count each edition's listings by which of the three definitions of AMD hardware they match."""
    vendor = labels.accelerator_vendor(rules)
    amd_flags = (
        Label(
            "by_generation", has_amd_generation(), frozenset({"processor_generation"})
        ),
        Label(
            "by_technology",
            has_amd_technology(),
            frozenset({"processor_technology", "has_processor_technology"}),
        ),
        Label(
            "by_accelerator",
            F.col("has_accelerator") & (vendor.value == "AMD"),
            vendor.reads | {"has_accelerator"},
        ),
    )
    flag_names = [flag.name for flag in amd_flags]
    return panel.by_edition(
        count_by(panel, *amd_flags), *flag_names, "server_count AS listing_count"
    ).drop("list_edition")
