"""Exact verification of Jaccard join candidates that avoids all-pairs comparisons within a cluster.

In a large cluster of near-duplicates, every pair of members is a candidate. Candidates that share a posting list are
therefore compared with one representative set, the list's *pivot*, and those similar to it are connected through it.
The remaining nodes can only match another candidate if both differ from the pivot in mostly the same shingles. This
is rare, and such pairs are found by joining on their symmetric differences with the pivot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplens.llm.shingles import JaccardThreshold
from snaplens.llm.tiled_join import tiled_join
from snaplens.operators.lookup import LookupTable
from snaplens.sources.scratch import as_table


def find_verified_edges(
    shingle_sets: DataFrame, postings: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return edges (a, b) between similar nodes such that any two similar sets are in the same connected component."""
    members = _compute_symmetric_differences(
        shingle_sets, as_table(_build_pivot_neighbourhoods(postings)), threshold
    )
    pivot_edges = members.where("is_close").selectExpr("node AS a", "pivot AS b")
    return pivot_edges.union(_find_non_pivot_edges(members, threshold))


def _build_pivot_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Build (pivot, node) rows such that both nodes of every candidate pair share a pivot.

    Any pivot gives a correct result, but a representative one is faster. A posting list's *leader* is the node that
    overlaps most with others, among those containing the list's subset. The pivot is that node's own most frequent
    leader, so the many posting lists of a near-duplicate cluster resolve to a single pivot.
    """
    mean_log_frequency = F.avg(F.when(F.col("whole"), F.log("wholes"))).over(
        Window.partitionBy("node")
    )
    shared_count = F.count_if("whole").over(Window.partitionBy("node"))
    postings = as_table(
        postings.withColumn("standing", mean_log_frequency * shared_count)
    )
    posting_stats = LookupTable.large(
        postings.groupBy("signature").agg(
            F.expr("max((standing, node)) FILTER (WHERE whole).node AS leader"),
            F.expr("any(seeks_whole) AS wholes_sought"),
            F.expr("any(seeks_cut) AS cuts_sought"),
            F.count("*").alias("entries"),
        )
    )
    is_candidate = "seeks_whole OR seeks_cut OR if(whole, wholes_sought, cuts_sought)"
    node_leaders = as_table(
        posting_stats.attach(postings, ["signature"], load=F.col("entries"))
        .groupBy("node", "leader")
        .agg(
            F.count_if("whole").alias("lists"),
            F.expr(f"any({is_candidate}) AS involved"),
        )
    )
    pivots = node_leaders.groupBy(F.col("node").alias("follower")).agg(
        F.expr("max((lists, leader)).leader AS pivot")
    )
    assignments = LookupTable.of(pivots.withColumnRenamed("follower", "leader")).attach(
        node_leaders.where("involved"), ["leader"]
    )
    return assignments.where("pivot <> node").select("pivot", "node").distinct()


def _compute_symmetric_differences(
    shingle_sets: DataFrame, neighbourhoods: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Compute each node's `deviation`: the symmetric difference between its shingles and its pivot's.

    Two sets have the same symmetric difference as their deviations, so they are similar if and only if their summed
    `excess` is at most 2 * scale times the overlap of their deviations. `least_excess` is the pivot's own excess,
    which is a lower bound for every set.
    """
    pivots = shingle_sets.selectExpr("node AS pivot", "shingles AS pivot_shingles")
    pivot_lookup = LookupTable.large(
        pivots.join(neighbourhoods.groupBy("pivot").count(), "pivot")
    )
    return as_table(
        pivot_lookup.attach(
            neighbourhoods.join(shingle_sets, "node"), ["pivot"], load=F.col("count")
        ).selectExpr(
            "pivot",
            "node",
            "concat(array_except(shingles, pivot_shingles), array_except(pivot_shingles, shingles)) AS deviation",
            f"{threshold.scale}L * size(deviation) - {threshold.allowance}L * size(shingles) AS excess",
            f"-{threshold.allowance}L * size(pivot_shingles) AS least_excess",
            "excess + least_excess <= 0 AS is_close",
        )
    )


def _find_non_pivot_edges(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Find similar pairs within a neighbourhood where one node, the `outsider`, is not similar to the pivot.

    Uses prefix filtering, with each deviation sorted rarest shingle first. At the first shingle two deviations share,
    their `remaining` counts bound the overlap, so only the rare shingles in each prefix need to be joined.
    """
    overlap_weight = 2 * threshold.scale
    ranked_df = _order_shingles_by_frequency(members)
    prefix_shingles = ranked_df.where(
        f"{overlap_weight} * remaining > excess - least_excess"
    )
    outsiders = ranked_df.where("NOT is_close").selectExpr(
        "pivot",
        "shingle",
        "anchor AS outsider_anchor",
        "struct(node, excess, remaining) AS outsider",
    )
    # Nodes with the same anchor are already connected. Join on anchors first to avoid generating those pairs.
    anchor_bounds = outsiders.groupBy("pivot", "shingle", "outsider_anchor").agg(
        F.expr(f"max({overlap_weight} * outsider.remaining - outsider.excess) AS room")
    )
    joined_df = tiled_join(
        prefix_shingles, as_table(anchor_bounds), ["pivot", "shingle"]
    )
    pruned_df = as_table(
        joined_df.where("anchor <> outsider_anchor AND excess <= room")
    )
    candidates = (
        tiled_join(pruned_df, outsiders, ["pivot", "shingle", "outsider_anchor"])
        .where(
            f"excess + outsider.excess <= {overlap_weight} * least(remaining, outsider.remaining)"
        )
        .groupBy(
            F.least("node", "outsider.node").alias("a"),
            F.greatest("node", "outsider.node").alias("b"),
        )
        .agg(F.min("pivot").alias("pivot"))
    )
    for endpoint in ("a", "b"):
        endpoint_df = members.selectExpr(
            "pivot",
            f"node AS {endpoint}",
            f"struct(deviation, excess) AS {endpoint}_side",
        )
        candidates = candidates.join(endpoint_df, ["pivot", endpoint])
    overlap = "size(array_intersect(a_side.deviation, b_side.deviation))"
    return candidates.where(
        f"a_side.excess + b_side.excess <= {overlap_weight}L * {overlap}"
    ).select("a", "b")


def _order_shingles_by_frequency(members: DataFrame) -> DataFrame:
    """Rank the shingles shared by two or more deviations, in neighbourhoods with an outsider and another node.

    A node's `anchor` is the pivot with the most similar nodes among the pivots it is similar to, or the node itself
    if there is none.
    """
    pivot_stats = LookupTable.of(
        members.groupBy("pivot").agg(
            F.count_if("is_close").alias("followers"),
            F.expr("count(*) > 1 AND any(NOT is_close) AS is_open"),
        )
    )
    members = pivot_stats.attach(members, ["pivot"])
    anchors = members.groupBy("node").agg(
        F.expr(
            "coalesce(max((followers, pivot)) FILTER (WHERE is_close).pivot, node) AS anchor"
        )
    )
    shingles = members.where("is_open").selectExpr(
        "pivot",
        "node",
        "excess",
        "least_excess",
        "is_close",
        "explode(deviation) AS shingle",
    )
    shared_counts = LookupTable.large(
        shingles.groupBy("pivot", "shingle").count().where("count > 1")
    )
    frequency_window = Window.partitionBy("pivot", "node").orderBy(
        F.desc("count"), "shingle"
    )
    counted_df = shared_counts.attach(
        shingles, ["pivot", "shingle"], load=F.col("count")
    ).join(anchors, "node")
    return as_table(
        counted_df.withColumn(
            "remaining", F.row_number().over(frequency_window).cast("bigint")
        ).drop("count")
    )
