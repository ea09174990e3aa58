"""Build chains of successive systems at a site using pointer jumping.

A *slot* is an (edition, site) pair, and its *successor* is the first new system listed there. A system's successor is
that of the slot after its last listing. A *path* is a segment of a chain: it runs from server_key to final_key and
points to the slot (next_seq, next_site). All systems that leave the same slot share the rest of their chain, so
chains are resolved among successors only and joined to the other systems once, at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.keys import clean_id
from snaplens.operators.lookup import LookupTable
from snaplens.operators.ordered import first_rows, key_hash
from snaplens.panel import Panel
from snaplens.sources.scratch import materialize

# The columns that describe where a path ends.
_PATH_END_COLUMNS = ("final_key", "still_listed", "next_seq", "next_site")


def build_successor_chains(panel: Panel) -> DataFrame:
    """Return each system's successor, its chain's final system, the hop count, and whether the final system is still listed."""
    paths = materialize(_build_initial_paths(panel))
    successors = LookupTable.of(_select_successors(paths, panel.scope))
    # Every hop leads to a later edition, which bounds the chain length. Each iteration doubles the hops covered.
    max_hops = (panel.editions.agg(F.max("last_seq")).first()[0] or 1) - 1
    covered_hops = 1
    while covered_hops < max_hops:
        successors = LookupTable.of(_pointer_jump(successors, panel.scope))
        covered_hops *= 2
    return _with_successor_path(paths, successors, panel.scope).selectExpr(
        *panel.scope,
        "server_key",
        "onward.server_key AS successor_key",
        "coalesce(onward.final_key, server_key) AS final_key",
        "coalesce(onward.systems, 0) AS hops",
        "coalesce(onward.still_listed, still_listed) AS still_listed",
    )


def _build_initial_paths(panel: Panel) -> DataFrame:
    """Build a single-node path for each system, with its first listing as `debut`."""
    system_keys = [*panel.scope, "server_key"]
    endpoints = (
        panel.rows.withColumn("site", clean_id("site_id"))
        .groupBy(key_hash(system_keys), *system_keys)
        .agg(
            F.expr("min((edition_seq, row_id, site)) AS debut"),
            F.expr("min(struct(-edition_seq AS recency, row_id, site)) AS farewell"),
            F.expr("max(edition_seq) + 1 AS next_seq"),
            F.expr("any(edition_seq = last_seq) AS still_listed"),
        )
    )
    return endpoints.selectExpr(
        *system_keys,
        "debut",
        "server_key AS final_key",
        "still_listed",
        "next_seq",
        "farewell.site AS next_site",
    )


def _select_successors(paths: DataFrame, scope: tuple[str, ...]) -> DataFrame:
    """Return the successor's path for each slot (slot_seq, slot_site), with its node count in `systems`."""
    first_listings = paths.where(
        "debut.site IS NOT NULL AND debut.edition_seq > 1"
    ).selectExpr(
        *scope,
        "debut.edition_seq AS slot_seq",
        "debut.site AS slot_site",
        "debut.row_id",
        "server_key",
        *_PATH_END_COLUMNS,
    )
    return first_rows(first_listings, [*scope, "slot_seq", "slot_site"]).selectExpr(
        "*", "1 AS systems"
    )


def _with_successor_path(
    paths: DataFrame, successors: LookupTable, scope: tuple[str, ...]
) -> DataFrame:
    """Add `onward`, the successor path of the slot that each path points to, or null if there is none.

    All systems that leave a large site after the same edition share a slot, so this join has hot keys.
    """
    slot_lookup = successors.select(
        *scope, "slot_seq AS next_seq", "slot_site AS next_site", "struct(*) AS onward"
    )
    return slot_lookup.attach(paths, [*scope, "next_seq", "next_site"], "left")


def _pointer_jump(successors: LookupTable, scope: tuple[str, ...]) -> DataFrame:
    return _with_successor_path(successors.table, successors, scope).selectExpr(
        *scope,
        "slot_seq",
        "slot_site",
        "server_key",
        *[
            f"if(onward IS NULL, {column}, onward.{column}) AS {column}"
            for column in _PATH_END_COLUMNS
        ],
        "systems + coalesce(onward.systems, 0) AS systems",
    )
