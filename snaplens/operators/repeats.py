"""Detect and remove duplicate listings within an edition without shuffling the full rows of unique systems.

A key-only scan finds the duplicated systems, and a fixed-size Bloom filter of their keys is broadcast. As the filter
saturates, more false positives go through the exact, shuffle-based path, but the result stays the same.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.panel import Panel
from snaplens.sources.scratch import as_table

# Bloom filter size in 64-bit words. Each key sets three bits in a single word.
FILTER_WORDS = 1 << 19


def find_duplicate_systems(panel: Panel) -> DataFrame:
    """Return the edition, server_key, first_row_id and listing count (`copies`) of each duplicated system."""
    grouped = panel.rows.groupBy(*panel.edition, "server_key")
    return grouped.agg(
        F.expr("min(row_id) AS first_row_id"), F.expr("count(*) AS copies")
    ).where("copies > 1")


def split_by_systems(panel: Panel, systems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into (non-matches, candidates) using a Bloom filter of `systems`.

    The candidates include every listing of these systems, plus any false positives.
    """
    hash_sql = f"xxhash64({', '.join(panel.edition)}, server_key)"
    word_index = F.expr(f"pmod({hash_sql}, {FILTER_WORDS}) AS _word")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_filter = as_table(
        systems.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed = panel.rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    is_absent = bitmask.bitwiseAND(F.expr("~coalesce(_bits, 0L)")) != 0
    return probed.where(is_absent).drop("_word", "_bits"), probed.where(
        ~is_absent
    ).drop("_word", "_bits")


def deduplicate_listings(panel: Panel, *columns: str) -> Panel:
    """Deduplicate like `Panel.systems`, for columns so wide that rescanning the rows is cheaper than shuffling them."""
    if panel.unique:
        return panel
    unique_rows, candidate_rows = split_by_systems(panel, find_duplicate_systems(panel))
    deduplicated = as_table(panel.with_rows(candidate_rows).systems(*columns).rows)
    return replace(
        panel,
        rows=unique_rows.select(*deduplicated.columns).union(deduplicated),
        unique=True,
    )
