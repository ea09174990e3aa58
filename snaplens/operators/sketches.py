"""Approximate aggregations using mergeable sketches, for queries that would otherwise shuffle every key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions import labels
from snaplens.functions.keys import clean_id
from snaplens.functions.labels import Label
from snaplens.functions.numbers import parse_positive_number
from snaplens.functions.text import trim_whitespace
from snaplens.operators.labelling import label_rows
from snaplens.panel import Panel
from snaplens.sources.scratch import materialize

# 2^14 registers or samples per sketch give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

CONFIGURATION_COLUMNS = ("processor_generation", "accelerator", "interconnect_family")


def system_sketches(panel: Panel) -> DataFrame:
    """Build a HyperLogLog sketch of system IDs per edition and country. IDs are hashed so that empty IDs are counted."""
    sketch = F.hll_sketch_agg(F.xxhash64(clean_id("system_id")), SKETCH_BITS)
    grouped = panel.rows.where("system_id IS NOT NULL").groupBy(
        *panel.scope, "source_csv", labels.country().column
    )
    return grouped.agg(F.expr("count(*) AS listing_count"), sketch.alias("sketch"))


def distinct_systems(sketches: DataFrame) -> DataFrame:
    """Merge any subset of `system_sketches` to estimate distinct system counts per country and worldwide."""
    scopes_sql = "stack(2, 'country', country, 'world', '*') AS (scope, country)"
    return (
        sketches.selectExpr(scopes_sql, "listing_count", "sketch")
        .groupBy("scope", "country")
        .agg(
            F.expr("sum(listing_count) AS listing_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_systems"),
        )
    )


def rmax_quantiles(
    panel: Panel, label: Label, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the systems' valid Rmax per edition and label."""
    systems = panel.with_columns(speed=parse_positive_number("rmax")).systems(
        "speed", *sorted(label.reads)
    )
    quantile_values = F.percentile_approx(
        "speed", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    quantiles = (
        label_rows(
            systems.rows.where("speed IS NOT NULL"), label, vocabulary=panel.rows
        )
        .groupBy(*panel.edition, label.name)
        .agg(
            F.expr("count(*) AS server_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantile_values).alias(
                "quantiles"
            ),
        )
        .selectExpr("*", "explode(quantiles) AS (percentile, rmax_value)")
    )
    return panel.by_edition(
        quantiles, label.name, "percentile", "server_count", "rmax_value"
    ).drop("list_edition")


def find_frequent_configurations(panel: Panel, per_mille: int = 5) -> DataFrame:
    """Return the CPU, accelerator and interconnect combinations that make up at least `per_mille` of all listings.

    The counts are exact: cardinality is low enough that partial aggregation leaves little to shuffle.
    """
    cleaned_columns = [
        F.coalesce(trim_whitespace(column), F.lit("")).alias(column)
        for column in CONFIGURATION_COLUMNS
    ]
    raw_counts = panel.rows.groupBy(*CONFIGURATION_COLUMNS).count()
    counts = materialize(
        raw_counts.groupBy(*cleaned_columns).agg(F.expr("sum(count) AS listing_count"))
    )
    threshold = counts.selectExpr(f"sum(listing_count) * {per_mille:d}").scalar()
    return counts.where(F.expr("listing_count * 1000") >= threshold)


def estimate_edition_overlap(panel: Panel) -> DataFrame:
    """Estimate the Jaccard similarity of system keys for every pair of editions, using one theta sketch per edition."""
    sketches = materialize(
        panel.rows.groupBy(*panel.edition, "last_seq", "source_csv").agg(
            F.expr(f"theta_sketch_agg(xxhash64(server_key), {SKETCH_BITS}) AS sketch")
        )
    )
    earlier_sketches = sketches.where("edition_seq < last_seq").selectExpr(
        *panel.scope,
        "source_csv AS earlier_csv",
        "sketch AS earlier",
        "explode(sequence(edition_seq + 1, last_seq)) AS edition_seq",
    )
    intersection_size = "theta_sketch_estimate(theta_intersection(earlier, sketch))"
    union_size = (
        f"theta_sketch_estimate(theta_union(earlier, sketch, {SKETCH_BITS + 2}))"
    )
    return earlier_sketches.join(sketches, panel.edition).selectExpr(
        *panel.scope,
        "earlier_csv",
        "source_csv AS later_csv",
        f"least({intersection_size} / {union_size}, 1) AS jaccard",
    )
