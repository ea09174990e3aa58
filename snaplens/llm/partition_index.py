"""Partition-based candidate generation for a Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Sets are grouped into *bands* by size, and each band hashes all shingles into its own number of *segments*. Suppose a
set allocates 0, 1 or 2 probe units to each segment, for a total of one more than its maximum distance to a match. By
the pigeonhole principle, any match differs from it by less than the allocation in some segment: their subsets there are
equal, or equal after deleting one shingle. The inverted index therefore holds every full subset (`whole`) and its
1-deletion variants (`cuts`). Each set probes the shortest posting lists, which avoids shared boilerplate.

A pair is found in the band of its larger set, so sets near a band's upper bound are also indexed in the next band.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplens.llm.arrays import (
    unpack_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from snaplens.llm.batches import iter_chunks
from snaplens.llm.packed_counts import CountAggregator
from snaplens.llm.shingles import JaccardThreshold, shingle_sets
from snaplens.operators.lookup import LookupTable

_FIRST_BAND_MAX_SIZE = 8
_BAND_GROWTH = 1.5
# Add a few segments beyond the pigeonhole bound, so that a set can skip those it shares with other sets by chance.
_SPARE_SHARE, _SPARE_SEGMENTS = 0.15, 2
# Approximate bytes of prose per full subset, at typical thresholds.
_BYTES_PER_SUBSET = 16


@dataclass(frozen=True)
class Subsets:
    """The subsets of a batch of sets, one per set (`owner`) and segment. Segments are numbered across all bands.

    A subset's `signature` is the sum of its shingles plus a per-segment salt, so deleting a shingle is a subtraction.
    Shingle `member[i]` belongs to subset `member_of[i]`.
    """

    owner: np.ndarray
    visiting: np.ndarray
    segment: np.ndarray
    signature: np.ndarray
    member: np.ndarray
    member_of: np.ndarray

    def with_cuts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (signatures, full-subset mask, subset indices) for all subsets and their 1-deletion variants."""
        subset_index = np.concatenate([np.arange(len(self.owner)), self.member_of])
        deleted_shingles = np.concatenate([np.zeros_like(self.signature), self.member])
        return (
            self.signature[subset_index] - deleted_shingles,
            np.arange(len(subset_index)) < len(self.owner),
            subset_index,
        )


@dataclass(frozen=True)
class SizeBands:
    """The maximum set size (`tops`) and number of segments of each band."""

    threshold: JaccardThreshold
    tops: np.ndarray
    segments: np.ndarray

    @classmethod
    def of(cls, threshold: JaccardThreshold) -> Self:
        """Build bands wide enough that matching sets are at most one band apart."""
        max_sizes = [_FIRST_BAND_MAX_SIZE]
        while max_sizes[-1] < threshold.largest_partner(2**31):
            max_sizes.append(
                max(
                    int(max_sizes[-1] * _BAND_GROWTH),
                    threshold.largest_partner(max_sizes[-1]),
                )
            )
        min_segments = np.array(
            [threshold.max_distance(size, size) + 1 for size in max_sizes]
        )
        return cls(
            threshold,
            np.array(max_sizes),
            np.ceil(min_segments * (1 + _SPARE_SHARE)).astype(np.int64)
            + _SPARE_SEGMENTS,
        )

    def home(self, sizes: np.ndarray) -> np.ndarray:
        """Return the index of the band that contains each set size."""
        return np.searchsorted(self.tops, sizes)

    def units(self, sizes: np.ndarray, in_next_band: bool) -> np.ndarray:
        """Return the probe units each set needs to find all matches in its own or the next band, or 0 if none can exist."""
        band = self.home(sizes)
        max_match_size = self.threshold.largest_partner(sizes)
        if in_next_band:
            return np.where(
                max_match_size > self.tops[band],
                self.threshold.max_distance(sizes, max_match_size) + 1,
                0,
            )
        return self.threshold.max_distance(
            sizes, np.minimum(max_match_size, self.tops[band])
        ) + (sizes > 0)

    def spare_units(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many probe units a set can skip in its own band and still find all matches of equal or smaller size."""
        return (
            2 * self.segments[self.home(sizes)]
            - self.threshold.max_distance(sizes, sizes)
            - 1
        )

    def subsets(self, shingles: np.ndarray, offsets: np.ndarray) -> Subsets:
        """Partition each non-empty set in its own band, and in the next band if it can have a match there."""
        sizes = np.diff(offsets)
        band_offset, set_index = np.nonzero(
            [self.units(sizes, False), self.units(sizes, True)]
        )
        set_size = sizes[set_index]
        band = self.home(set_size) + band_offset
        num_segments = self.segments[band]

        segment = concat_ranges(counts_to_offsets(self.segments)[band], num_segments)
        member = shingles[concat_ranges(offsets[set_index], set_size)]
        local_segment = (member >> 33).view(np.int64) * np.repeat(
            num_segments, set_size
        ) >> 31
        member_of = (
            np.repeat(counts_to_offsets(num_segments)[:-1], set_size) + local_segment
        )
        signature = mix64(segment.view(np.uint64))
        np.add.at(signature, member_of, member)
        return Subsets(
            np.repeat(set_index, num_segments),
            np.repeat(band_offset > 0, num_segments),
            segment,
            signature,
            member,
            member_of,
        )


def find_singleton_documents(
    docs: DataFrame,
    row_count: int,
    text_bytes: int,
    shingle_width: int,
    bands: SizeBands,
) -> DataFrame:
    """Return the doc_id and set `size` of documents that have a zero-cost probe allocation, and therefore no match.

    These documents have enough unique subsets in each of their bands. This covers most of a corpus and needs only full
    subsets, so the far more numerous 1-deletion variants are indexed only for the remaining documents. `row_count` and
    `text_bytes` are used only to size the shuffles.
    """
    subset_aggregator = CountAggregator.sized(1, text_bytes // _BYTES_PER_SUBSET)
    doc_aggregator = CountAggregator.sized(2, row_count)

    def emit_full_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            shingles, offsets = shingle_sets(chunk["text"], shingle_width)
            subsets = bands.subsets(shingles, offsets)
            doc_fields = [
                chunk["doc_id"].to_numpy()[subsets.owner],
                np.diff(offsets)[subsets.owner],
                subsets.visiting,
            ]
            fields = [subsets.signature, np.ones_like(subsets.owner), *doc_fields]
            yield np.array([field.astype(np.uint64) for field in fields])

    def filter_unique_subsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for records in subset_aggregator.sums(batches):
            # When a subset occurs in only one document, the summed fields equal that document's values.
            doc_id, size, in_next_band = records[2:, records[1] == 1]
            if len(doc_id):
                yield np.array([doc_id, size, 1 - in_next_band, in_next_band])

    def filter_singletons(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in doc_aggregator.sums(batches):
            doc_id, size, own_band_count, next_band_count = records.astype(np.int64)
            is_singleton = (own_band_count >= bands.units(size, False)) & (
                next_band_count >= bands.units(size, True)
            )
            yield pa.record_batch(
                {"doc_id": doc_id[is_singleton], "size": size[is_singleton]}
            )

    shuffled_counts = doc_aggregator.shuffle(
        subset_aggregator.shuffle(docs, emit_full_subsets), filter_unique_subsets
    )
    return shuffled_counts.mapInArrow(filter_singletons, "doc_id bigint, size bigint")


def probed_postings(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Index sets (node, shingles) and choose the cheapest probes that find each set's matches of equal or smaller size.

    Returns the postings (node, signature, whole) that can match another, with flags for whether the node probes the
    full subsets (`seeks_whole`) and 1-deletion variants (`seeks_cut`) with that signature. `wholes` counts the former.
    """
    posting_counts = LookupTable.large(_count_shared_postings(sets, bands))
    postings = posting_counts.attach(
        _build_postings(sets, bands), ["signature"], load=F.expr("wholes + cuts")
    )
    return _allocate_probes(postings).selectExpr(
        "node",
        "signature",
        "whole",
        "wholes",
        "if(whole, units > 0 AND wholes > 1, units = 2) AS seeks_whole",
        "whole AND units = 2 AND cuts > 0 AS seeks_cut",
    )


def _count_shared_postings(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Count the full subsets (`wholes`) and 1-deletion variants (`cuts`) of each signature where two postings can match."""
    shingle_count = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    aggregator = CountAggregator.sized(1, 2 * shingle_count)

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            shingles, offsets = unpack_list_array(chunk["shingles"])
            signature, is_full, _ = bands.subsets(
                shingles.view(np.uint64), offsets
            ).with_cuts()
            yield np.array([signature, is_full, ~is_full])

    def filter_shared_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in aggregator.sums(batches):
            _, full_counts, deletion_counts = records = records.astype(np.int64)
            shared_columns = [
                field[(full_counts > 0) & (full_counts + deletion_counts > 1)]
                for field in records
            ]
            yield pa.record_batch(shared_columns, ["signature", "wholes", "cuts"])

    shuffled_counts = aggregator.shuffle(sets.select("shingles"), emit_signatures)
    return shuffled_counts.mapInArrow(
        filter_shared_signatures, "signature bigint, wholes bigint, cuts bigint"
    )


def _build_postings(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Build a posting for each full subset and 1-deletion variant. `spare` is null outside the set's own band."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, offsets = unpack_list_array(chunk["shingles"])
            subsets = bands.subsets(shingles.view(np.uint64), offsets)
            signature, is_full, subset_index = subsets.with_cuts()
            set_index = subsets.owner[subset_index]
            yield pa.record_batch(
                {
                    "signature": signature.view(np.int64),
                    "whole": is_full,
                    "node": chunk["node"].take(set_index),
                    "segment": subsets.segment[subset_index],
                    "spare": pa.array(
                        bands.spare_units(np.diff(offsets))[set_index],
                        mask=subsets.visiting[subset_index],
                    ),
                }
            )

    schema = (
        "signature bigint, whole boolean, node bigint, segment bigint, spare bigint"
    )
    return sets.select("node", "shingles").mapInArrow(emit_postings, schema)


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Return the postings with the probe `units` their node allocates to their segment (0 outside its own band).

    A unit's cost is the number of postings it reads: the first unit reads equal subsets, and the second reads those at
    distance one. Greedily taking the cheapest units is equivalent to dropping the `spare` most expensive ones, with a
    second unit costing at least as much as the first. Every step is keyed by node, so only one shuffle is needed.
    """
    unit_costs = (
        postings.repartition("node")
        .groupBy("node", "spare", "segment")
        .agg(
            F.expr("sum(if(whole, wholes - 1, 0)) AS first"),
            F.expr("sum(if(whole, cuts, wholes)) AS second"),
            F.expr("collect_list(struct(signature, whole, wholes, cuts)) AS entries"),
        )
        .selectExpr(
            "*", "posexplode(array(first, greatest(first, second))) AS (unit, cost)"
        )
    )
    cost_desc_window = Window.partitionBy("node", "spare").orderBy(
        F.desc("cost"), F.desc("unit"), "segment"
    )
    return (
        unit_costs.withColumn(
            "is_spent", F.row_number().over(cost_desc_window) > F.col("spare")
        )
        .withColumn(
            "units", F.count_if("is_spent").over(Window.partitionBy("node", "segment"))
        )
        .where("unit = 0")
        .selectExpr("node", "units", "inline(entries)")
    )
