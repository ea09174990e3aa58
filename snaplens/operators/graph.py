"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.operators.lookup import LookupTable
from snaplens.sources.scratch import Scratch, as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by one of the component's nodes.

    `edges` must have columns a and b of the same type. Nodes with only self-loops are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020) until no edges remain: every node merges into the
    neighbour with the lowest hash, which removes a constant fraction of the nodes per iteration regardless of path
    length. Adjacency lists are never collected, and the hashes are seeded, so task retries are deterministic.
    """
    with Scratch() as scratch:
        edges = as_table(edges.where("a <> b").select("a", "b"))
        mappings: list[LookupTable] = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                LookupTable.of(_select_merge_targets(edges, seed=len(mappings)))
            )
            contracted = as_table(_contract_edges(edges, mappings[-1]))
            scratch.drop(edges)
            edges = contracted

        resolved = mappings.pop()
        components = resolved.table
        while mappings:
            roots = resolved.select("node AS component", "component AS root")
            components = roots.attach(
                mappings.pop().table, ["component"], "left"
            ).selectExpr("node", "coalesce(root, component) AS component")
            if mappings:
                resolved = LookupTable.of(components)
        return scratch.keep(components)


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's merge target: either itself or a neighbour.

    On alternate iterations, leaf nodes merge into their only neighbour regardless of hash, so a star graph contracts
    in two iterations.
    """
    min_endpoint_sql = "least({}, {})".format(
        *[
            f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)"
            for endpoint in "ab"
        ]
    )
    directed_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", f"{min_endpoint_sql} AS offer"
    )
    target_sql = (
        "min(offer).node"
        if seed % 2
        else "if(min(neighbour) = max(neighbour), min(neighbour), min(offer).node)"
    )
    return directed_edges.groupBy("node").agg(F.expr(f"{target_sql} AS component"))


def _contract_edges(edges: DataFrame, mapping: LookupTable) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = mapping.select(f"node AS {endpoint}", "component").attach(
            edges, [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
