"""Near-duplicate detection for embeddings using an exact epsilon grid order join.

Distinct vectors are sorted by their `grid_order` cells on the leading principal axes and split into equal-sized blocks,
so dense cells cannot cause task skew. The self-join starts from the full sequence and splits intervals level by level,
using only their bounds. Vectors are fetched only for block pairs that the bounds cannot resolve, and the recursion then
continues within a task. Each task returns a count and one edge per vector instead of materialising the pairs.

Pruning effectiveness depends on the data. Vectors spread uniformly over many dimensions fall within epsilon of each
other on any small set of axes, in which case the cost is quadratic in the number of vectors.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.llm.batches import apply_chunked_udf
from snaplens.llm.grid_order import (
    TOLERANCE,
    BlockJoin,
    Bounds,
    Grid,
    normalise_vectors,
)
from snaplens.llm.vectors import vectors_to_matrix, matrix_to_vectors, is_finite
from snaplens.llm.whitening import fit_whitening
from snaplens.operators.graph import connected_components
from snaplens.operators.lookup import LookupTable
from snaplens.operators.ordered import number_rows
from snaplens.sources.scratch import Scratch, as_table, freeing_shuffles

# Per-interval summary: a representative node, the total vector weight and the bounds.
_SUMMARY_SCHEMA = """place bigint, node bigint, weight bigint,
    low array<double>, high array<double>, centre array<double>, radius double"""
_LINKS_SCHEMA = "node bigint, links bigint, partner bigint"
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class JoinSettings:
    """Tuning options for partitioning the join. They do not affect the result.

    The grid has at most `axes` axes, and each interval splits into `fan_out` children. A block holds about
    `block_bytes` of vectors, or less if needed to give every core a block pair.
    """

    axes: int = 12
    fan_out: int = 8
    block_bytes: int = 16 << 20


def cluster_embeddings(
    rows: DataFrame, cosine: float = 0.9, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster embeddings and return one row per vec_id with `n_links`, `component_id` and `kept`.

    Two vectors are linked if their cosine similarity is at least `cosine` (inclusive), and every link is found. The
    component_id is the smallest vec_id in the connected component, and that row is marked as kept.

    Embeddings that are null, empty or zero, or contain a null or non-finite value, have no links. Short embeddings are
    zero-padded. Rows are deduplicated by vec_id, with one of their valid vectors selected by hash.
    Rows with a null vec_id are excluded. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 < cosine < 1:
        raise ValueError(f"The cosine must lie between -1 and 1, not at {cosine}")
    is_valid = is_finite() & F.expr(
        "array_max(embedding) > 0 OR array_min(embedding) < 0"
    )
    # Collapse exact duplicates into one weighted node, keyed by a 128-bit hash.
    hash_key = F.when(
        is_valid, F.struct(*[F.xxhash64(F.lit(seed), "embedding") for seed in (1, 2)])
    ).alias("name")
    hashed = rows.select(F.col("vec_id").cast("bigint"), "embedding", hash_key).where(
        "vec_id IS NOT NULL"
    )
    with Scratch() as scratch, freeing_shuffles(rows.sparkSession):
        members = as_table(hashed.groupBy("vec_id").agg(F.min("name").alias("name")))
        by_hash = members.where("name IS NOT NULL").groupBy("name")
        nodes = as_table(
            by_hash.agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
        )
        vectors = as_table(
            hashed.drop("vec_id")
            .dropDuplicates(["name"])
            .join(nodes, "name")
            .drop("name")
        )
        return scratch.keep(
            _assign_component_ids(
                members, nodes, _find_links(vectors, cosine, settings)
            )
        )


def drop_similar_embeddings(rows: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Return the rows whose vec_id is null or is kept by `cluster_embeddings`, preserving all columns."""
    duplicates = LookupTable.of(
        cluster_embeddings(rows, cosine).where("NOT kept").select("vec_id")
    )
    keyed = rows.select(F.col("vec_id").cast("bigint"), F.struct("*").alias("row"))
    return duplicates.attach(keyed, ["vec_id"], "left_anti").select("row.*")


def _find_links(vectors: DataFrame, cosine: float, settings: JoinSettings) -> DataFrame:
    """Return `_LINKS_SCHEMA` rows: `links` sums to a node's total neighbour weight; `partner` edges span the components."""
    spark = vectors.sparkSession
    count, dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if count < 2:
        return spark.createDataFrame([], _LINKS_SCHEMA)
    with Scratch() as scratch:
        grid = _fit_grid(vectors, dimensions, cosine, settings.axes)
        target_blocks = 2 * math.sqrt(spark.sparkContext.defaultParallelism)
        block_rows = math.ceil(
            min(settings.block_bytes / (8 * dimensions), count / target_blocks)
        )
        ordered = _assign_grid_positions(vectors, grid).withColumn(
            "block", F.expr(f"(place - 1) DIV {block_rows}")
        )
        candidate_pairs, near_links = _join_intervals(
            ordered, -(-count // block_rows), grid, settings.fan_out
        )
        return scratch.keep(
            _join_blocks(ordered, candidate_pairs, grid).union(near_links)
        )


def _fit_grid(
    vectors: DataFrame, dimensions: int, cosine: float, num_axes: int
) -> Grid:
    def normalise(embeddings: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            normalise_vectors(vectors_to_matrix(embeddings, dimensions))
        )

    unit_vectors = vectors.select(
        apply_chunked_udf(normalise, "array<double>", F.col("embedding")).alias(
            "embedding"
        )
    )
    pca = fit_whitening(unit_vectors, num_axes)
    return Grid(cosine, pca.mean, pca.directions)


def _assign_grid_positions(vectors: DataFrame, grid: Grid) -> DataFrame:
    """Add `place`, each vector's 1-based position in grid order."""

    def to_cells(embeddings: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            grid.cells(
                normalise_vectors(vectors_to_matrix(embeddings, len(grid.origin)))
            )
        )

    with_cells = vectors.withColumns(
        {
            "all": F.lit(0),
            "cells": apply_chunked_udf(to_cells, "array<int>", F.col("embedding")),
        }
    )
    return number_rows(with_cells, ["all"], ["cells", "node"]).select(
        *vectors.columns, "place"
    )


def _build_summary(key: tuple, parts: pa.Table, bounds: Bounds) -> pa.Table:
    totals = {
        "place": key[0].as_py(),
        "node": np.min(parts["node"]),
        "weight": np.sum(parts["weight"]),
    }
    return pa.table(
        {column: [value] for column, value in (totals | bounds._asdict()).items()}
    )


def _build_summary_levels(
    ordered: DataFrame, num_blocks: int, grid: Grid, fan_out: int
) -> list[LookupTable]:
    """Summarise each block, then merge `fan_out` summaries at a time until a level has at most `fan_out` rows."""

    def summarise_block(key: tuple, block: pa.Table) -> pa.Table:
        unit_vectors = normalise_vectors(
            vectors_to_matrix(block["embedding"], len(grid.origin))
        )
        points = grid.coordinates(unit_vectors)
        return _build_summary(
            key, block, Bounds.around(points, points, unit_vectors, 0)
        )

    def merge_summaries(key: tuple, parts: pa.Table) -> pa.Table:
        return _build_summary(
            key,
            parts,
            Bounds.around(
                *[np.array(parts[field].to_pylist()) for field in Bounds._fields]
            ),
        )

    levels = [
        LookupTable.of(
            ordered.groupBy("block").applyInArrow(summarise_block, _SUMMARY_SCHEMA)
        )
    ]
    while num_blocks > fan_out ** len(levels):
        children = levels[-1].table.withColumn(
            "parent", F.expr(f"place DIV {fan_out:d}")
        )
        levels.append(
            LookupTable.of(
                children.groupBy("parent").applyInArrow(
                    merge_summaries, _SUMMARY_SCHEMA
                )
            )
        )
    return levels


def _classify_interval_pair(grid: Grid) -> Column:
    """Classify the bounds `one` and `other` as provably 'near' or 'far', or 'open' if unresolved. Mirrors `Bounds`."""

    def l2_norm_sql(parts: str) -> str:
        return f"sqrt(aggregate({parts}, 0D, (total, part) -> total + part * part))"

    gaps = "transform(one.low, (low, axis) -> greatest(low - other.high[axis], other.low[axis] - one.high[axis], 0))"
    min_dist = F.expr(l2_norm_sql(gaps))
    max_dist = F.expr(
        l2_norm_sql("zip_with(one.centre, other.centre, (x, y) -> x - y)")
        + " + one.radius + other.radius"
    )
    return (
        F.when(min_dist > grid.epsilon + TOLERANCE, "far")
        .when(max_dist < grid.epsilon - TOLERANCE, "near")
        .otherwise("open")
    )


def _join_intervals(
    ordered: DataFrame, num_blocks: int, grid: Grid, fan_out: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate block pairs (a, b) to compare and the `_LINKS_SCHEMA` rows for provably near intervals."""
    pairs = ordered.sparkSession.sql("SELECT 0L AS a, 0L AS b")
    near_pairs = []
    for depth, level in reversed(
        list(enumerate(_build_summary_levels(ordered, num_blocks, grid, fan_out)))
    ):
        for join_key, side in (("a", "one"), ("b", "other")):
            child_ids = F.expr(
                f"explode(sequence({fan_out:d} * {join_key}, {fan_out:d} * ({join_key} + 1) - 1))"
            )
            summaries = level.select(f"place AS {join_key}", f"struct(*) AS {side}")
            pairs = summaries.attach(pairs.withColumn(join_key, child_ids), [join_key])
        classified = (
            pairs.where("a <= b")
            .withColumn("verdict", _classify_interval_pair(grid))
            .where("verdict <> 'far'")
        )
        side_exprs = [
            f"({side}.node, {side}.weight) AS {side}" for side in ("one", "other")
        ]
        classified = as_table(classified.selectExpr("a", "b", "verdict", *side_exprs))
        near_pairs.append(
            classified.where("verdict = 'near'").withColumn(
                "span", F.lit(fan_out**depth)
            )
        )
        pairs = classified.where("verdict = 'open'").select("a", "b")
    return pairs, _link_near_intervals(ordered, reduce(DataFrame.union, near_pairs))


def _link_near_intervals(ordered: DataFrame, near: DataFrame) -> DataFrame:
    """Connect all vectors in each near interval pair, adding each interval's weight to the other's link counts."""
    unpivot_expr = "stack(2, a, one.node, other.weight, b, other.node, if(a = b, 0, one.weight)) AS (place, partner, gain)"
    increments = (
        near.selectExpr("span", "a = b AS is_own", unpivot_expr)
        .groupBy("span", "place", "partner")
        .agg(F.sum("gain").alias("gain"), F.max("is_own").alias("is_own"))
        .selectExpr(
            "explode(sequence(span * place, span * (place + 1) - 1)) AS block",
            "partner",
            "gain",
            "is_own",
        )
    )
    member_links = ordered.join(increments, "block").selectExpr(
        "node", "gain - if(is_own, weight, 0) AS links", "partner"
    )
    return member_links.union(near.selectExpr("one.node", "0L", "other.node"))


def _join_blocks(ordered: DataFrame, pairs: DataFrame, grid: Grid) -> DataFrame:
    def join_pair(vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("place")
        nodes, weights, blocks = (
            vectors[column].to_numpy() for column in ("node", "weight", "block")
        )
        block_join = BlockJoin(
            grid, vectors_to_matrix(vectors["embedding"], len(grid.origin)), weights
        )
        intervals = [
            block_join.interval(np.flatnonzero(blocks == block))
            for block in np.unique(blocks)
        ]
        block_join.join(intervals[0], intervals[-1])
        linked = np.flatnonzero(block_join.links)
        return pa.table(
            {
                "node": nodes[linked],
                "links": block_join.links[linked],
                "partner": nodes[block_join.roots(linked)],
            }
        )

    # Comparisons dominate the cost, so scale the partition count by the number of pairs rather than by data size.
    tasks = min(2 * pairs.count() + 1, _MAX_TASKS)
    pair_blocks = pairs.selectExpr(
        "a", "b", "explode(array_distinct(array(a, b))) AS block"
    )
    return (
        ordered.join(pair_blocks, "block")
        .repartition(tasks, "a", "b")
        .groupBy("a", "b")
        .applyInArrow(join_pair, _LINKS_SCHEMA)
    )


def _assign_component_ids(
    members: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(
        links.selectExpr("node AS a", "partner AS b").distinct()
    )
    component_stats = LookupTable.of(
        components.groupBy("component").agg(
            F.min("node").alias("first"), F.count("*").alias("size")
        )
    )
    node_stats = (
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            component_stats.attach(components, ["component"], load=F.col("size")),
            "node",
            "left",
        )
        .selectExpr(
            "name",
            "weight",
            "weight - 1 + coalesce(links, 0) AS links",
            "coalesce(first, node) AS first",
        )
    )
    joined = LookupTable.of(node_stats.where("links > 0")).attach(
        members, ["name"], "left"
    )
    labelled = joined.selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(first, vec_id) AS component_id",
    )
    return labelled.selectExpr("*", "vec_id = component_id AS kept")
