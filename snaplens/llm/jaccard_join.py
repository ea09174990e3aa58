"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

`partition_index` generates candidates and `verification` checks them against the full sets. No similar pair is missed,
and pairs within a group of duplicates are never materialised. Shingles are identified by 64-bit hashes, so the
probability of a collision between two 1,000-word documents is about 1 in 10^13.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.llm.arrays import to_byte_array, to_list_array
from snaplens.llm.batches import (
    apply_chunked_udf,
    to_struct_array,
    whole_text,
    flatten_struct,
)
from snaplens.llm.partition_index import (
    SizeBands,
    find_singleton_documents,
    probed_postings,
)
from snaplens.llm.shingles import JaccardThreshold, shingle_sets
from snaplens.llm.verification import find_verified_edges
from snaplens.operators.graph import connected_components
from snaplens.operators.lookup import LookupTable
from snaplens.operators.ordered import top_n_per_group
from snaplens.sources.scratch import Scratch, as_table, freeing_shuffles


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Cluster documents and return one row per doc_id with `n_shingles`, `component_id` and `component_size`.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at least `similarity`.
    The component_id is the smallest doc_id in the connected component.

    Null or blank texts have an empty shingle set and no links. Rows sharing a doc_id are treated as one document, with
    the links of all its texts and the largest shingle count. Rows with a null doc_id cannot be identified and are
    excluded. Other columns are ignored.
    """
    bands = SizeBands.of(JaccardThreshold.of(similarity))
    docs = docs.select(
        F.col("doc_id").cast("bigint"), whole_text("text").alias("text")
    ).where("doc_id IS NOT NULL")
    num_rows, text_bytes = docs.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    with Scratch(text_bytes) as scratch, freeing_shuffles(docs.sparkSession):
        ids = (
            docs.groupBy("doc_id")
            .count()
            .join(
                find_singleton_documents(docs, num_rows, text_bytes, width, bands),
                "doc_id",
                "left",
            )
        )
        prefiltered = as_table(
            ids.selectExpr("doc_id", "if(count = 1, size, NULL) AS size").distinct()
        )
        candidates = LookupTable.of(prefiltered.where("size IS NULL").select("doc_id"))
        sets, members = _deduplicate_shingle_sets(
            candidates.attach(docs, ["doc_id"], "left_semi"), width
        )
        links = find_verified_edges(sets, probed_postings(sets, bands), bands.threshold)
        singletons = prefiltered.where("size IS NOT NULL").selectExpr(
            "doc_id", "size", "doc_id", "1L"
        )
        return scratch.keep(_assign_component_ids(members, links).union(singletons))


def _deduplicate_shingle_sets(
    docs: DataFrame, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct shingle sets as (node, shingles), and a (doc_id, size, node) row for every text.

    Exact duplicates collapse into a single node. Empty sets have a null node.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, width)
        content = to_byte_array(8 * offsets, shingles, pa.binary())
        return to_struct_array(
            shingles=to_list_array(offsets, shingles.view(np.int64)), content=content
        )

    shingle_struct = apply_chunked_udf(
        compute_shingles, "shingles array<bigint>, content binary", F.col("text")
    )
    with Scratch() as scratch:
        size_and_hash = [
            "bigint(size(shingles)) AS size",
            "unhex(sha2(content, 224)) AS name",
        ]
        hashed = as_table(
            flatten_struct(docs, shingle_struct).selectExpr(
                "doc_id", "shingles", *size_and_hash
            )
        )
        deduplicated = top_n_per_group(
            hashed.where("size > 0"), ["name"], ["doc_id"], 1
        )
        sets = scratch.keep(
            deduplicated.select(
                F.monotonically_increasing_id().alias("node"), "name", "shingles"
            )
        )
        members = LookupTable.of(sets.select("name", "node")).attach(
            hashed.drop("shingles"), ["name"], "left"
        )
        return sets.drop("name"), scratch.keep(members.drop("name"))


def _assign_component_ids(members: DataFrame, links: DataFrame) -> DataFrame:
    documents = as_table(
        members.groupBy("doc_id").agg(
            F.max("size").alias("n_shingles"), F.min("node").alias("node")
        )
    )
    same_doc_links = (
        members.selectExpr("doc_id", "node AS a")
        .distinct()
        .join(documents, "doc_id")
        .select("a", "node")
    )
    components = LookupTable.of(connected_components(links.union(same_doc_links)))
    labelled = as_table(
        components.attach(documents, ["node"], "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(component, node) AS component"
        )
    )
    component_stats = LookupTable.of(
        labelled.groupBy("component").agg(
            F.min("doc_id").alias("smallest"), F.count("*").alias("size")
        )
    )
    return component_stats.attach(
        labelled, ["component"], "left", load=F.col("size")
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "coalesce(size, 1L) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest doc_id in each `cluster_near_duplicates` component, preserving all columns.

    Ties on doc_id are broken by the smallest text. All rows with a null doc_id are kept.
    """
    duplicates = (
        cluster_near_duplicates(docs, width, similarity)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    repeated_ids = as_table(
        docs.groupBy("doc_id")
        .count()
        .where("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    keyed = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    deduplicated = LookupTable.of(duplicates.union(repeated_ids)).attach(
        keyed, ["doc_id"], "left_anti"
    )
    if not repeated_ids.isEmpty():
        versions = LookupTable.of(repeated_ids.subtract(duplicates)).attach(
            keyed, ["doc_id"], "left_semi"
        )
        deduplicated = deduplicated.union(
            top_n_per_group(versions, ["doc_id"], ["row.text"], 1).drop("place")
        )
    return deduplicated.select("row.*")
