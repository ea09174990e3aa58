"""Approximate nearest neighbour search by inner product, using multi-probe LSH and exact reranking.

Buckets from all tables are hash-partitioned into *cells*. Each vector is shuffled to its bucket's cell in each table,
and each query to the cells of the buckets it probes. Candidates are scored exactly per cell, and the top results are
merged across tables. A cell with too many vectors or queries, e.g. from a hot bucket, is salted across several tasks.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplens.llm.arrays import (
    to_list_array,
    unpack_list_array,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
    run_slices,
)
from snaplens.llm.multiprobe import NUM_PERTURBATIONS, LshTables
from snaplens.operators.lookup import LookupTable
from snaplens.operators.ordered import top_n_per_group
from snaplens.sources.scratch import Scratch, as_table

logger = logging.getLogger(__name__)

_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_EMPTY_CANDIDATES = pa.record_batch(
    {
        "query_id": np.empty(0, np.int64),
        "vec_id": np.empty(0, np.int64),
        "score": np.empty(0),
    }
)
# Number of queries per probe computation, and number of scores a task holds in memory at once.
_QUERY_BATCH, _SCORE_BATCH = 256, 1 << 19
# Probing one bucket takes about as long as scoring this many vectors.
_PROBE_COST = 30
_MIN_CELLS = 32


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and tuning the LSH index.

    Tuning picks the cheapest projections per table and probes per query that reach `recall` on `tuning_queries` sampled
    queries, with ground truth computed over all rows. Bucket sizes are estimated from `tuning_vectors` sampled rows.
    A task holds about `task_bytes` of vectors and as much again of queries. `buckets_per_table` caps a query's probes.
    If no index within these limits reaches the recall, a warning is logged and a blocked exact search runs instead.
    """

    tables: int = 12
    recall: float = 0.96
    tuning_queries: int = 200
    tuning_vectors: int = 4_000
    task_bytes: int = 8 << 20
    seed: int = 0
    buckets_per_table: int = NUM_PERTURBATIONS


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top k neighbours by inner product: query_id, rank, vec_id and the exact score.

    Both inputs need vec_id and embedding; other columns are ignored. A query never matches its own id, and ties are
    broken by the smaller id. A query with fewer than k candidates is retried on coarser tables, so it gets k results
    unless there are too few rows.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    with Scratch() as scratch:
        # Among identical vectors, a query can only ever need the k + 1 with the smallest ids.
        vectors = as_table(
            top_n_per_group(
                _clean_embeddings(vectors), ["embedding"], ["vec_id"], k + 1
            ).drop("place")
        )
        queries = as_table(_clean_embeddings(queries))
        norm = F.expr(
            "sqrt(aggregate(embedding, 0D, (total, value) -> total + double(value) * value))"
        )
        num_vectors, radius, max_vector_dim = vectors.agg(
            F.count("*"), F.max(norm), F.max(F.size("embedding"))
        ).first()
        max_query_dim = queries.agg(F.max(F.size("embedding"))).first()[0]
        ranked = _merge_top_k(
            vectors.sparkSession.createDataFrame([], _CANDIDATES_SCHEMA), k
        )
        if not num_vectors or not max_query_dim:
            return ranked

        index = _LshIndex(
            vectors,
            num_vectors,
            max(max_vector_dim, max_query_dim),
            radius,
            k,
            settings,
        )
        projections, num_probes = index.tune(queries)
        while True:
            if not projections:
                logger.warning(
                    "No index serves %d queries, which now meet all %d vectors",
                    queries.count(),
                    num_vectors,
                )
            neighbours = as_table(index.search(queries, projections, num_probes))
            if not projections:
                return scratch.keep(ranked.union(neighbours))
            completed_ids = neighbours.where(f"rank = {k:d}").select("query_id")
            ranked = ranked.union(
                neighbours.join(completed_ids, "query_id", "left_semi")
            )
            queries = as_table(
                queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
            if queries.isEmpty():
                return scratch.keep(ranked)
            projections //= 4


def _clean_embeddings(df: DataFrame) -> DataFrame:
    all_finite = (
        "forall(embedding, value -> value IS NOT NULL AND abs(value) < double('inf'))"
    )
    valid_df = df.where(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, value -> value <> 0)"
    )
    return valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top k per query. Spark applies the limit before the shuffle; duplicates share a rank and are dropped."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(f"rank <= {k:d}")
        .distinct()
    )


@dataclass(frozen=True)
class _LshIndex:
    vectors: DataFrame
    count: int
    dimensions: int
    radius: float
    k: int
    settings: SearchSettings

    def tables(self, projections: int) -> LshTables:
        num_tables = self.settings.tables if projections else 1
        seed = self.settings.seed
        num_perturbations = self.settings.buckets_per_table
        return LshTables.draw(
            self.dimensions,
            self.radius,
            num_tables,
            projections,
            seed,
            num_perturbations,
        )

    def tune(self, queries: DataFrame) -> tuple[int, int]:
        """Return the cheapest (projections, probes) that reach the target recall, measured against brute force."""
        query_sample = (
            queries.orderBy(F.xxhash64("vec_id"))
            .limit(self.settings.tuning_queries)
            .toArrow()
            .sort_by("vec_id")
        )
        vector_sample = (
            self.vectors.orderBy(F.xxhash64("vec_id"))
            .limit(self.settings.tuning_vectors)
            .toArrow()
        )
        ground_truth = self._true_neighbours(query_sample)
        query_indices = np.searchsorted(
            query_sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        required_hits = math.ceil(self.settings.recall * len(ground_truth))
        query_matrix, neighbour_matrix, sample_matrix = (
            _to_embedding_matrix(rows, self.dimensions)
            for rows in (query_sample, ground_truth, vector_sample)
        )

        configs = []
        for projections in range(2, 2 * self.count.bit_length(), 2):
            tables = self.tables(projections)
            probes = tables.probes(query_matrix)
            hits = [
                np.isin(probes[query_idx], buckets)
                for query_idx, buckets in zip(
                    query_indices, tables.buckets(neighbour_matrix), strict=True
                )
            ]
            first_hit_ranks = sorted(hit.argmax() + 1 for hit in hits if hit.any())
            if not 0 < required_hits <= len(first_hit_ranks):
                break
            num_probes = int(first_hit_ranks[required_hits - 1])
            sample_buckets = np.sort(tables.buckets(sample_matrix), axis=None)
            bucket_sizes = np.searchsorted(
                sample_buckets, probes[:, :num_probes], "right"
            ) - np.searchsorted(sample_buckets, probes[:, :num_probes])
            candidates_per_query = (
                bucket_sizes.sum() / len(query_matrix) * self.count / len(sample_matrix)
            )
            configs.append(
                (
                    candidates_per_query + _PROBE_COST * num_probes,
                    projections,
                    num_probes,
                )
            )
        return min(configs, default=(0, 0, 1))[1:]

    def _true_neighbours(self, query_sample: pa.Table) -> pa.Table:
        """Return the exact neighbours (query_id and embedding) of a small query sample, from one brute-force scan."""
        dimensions, k = self.dimensions, self.k
        query_rows = query_sample.append_column(
            "buckets", pa.array([[0]] * len(query_sample))
        )

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vector_rows = pa.table(batch).append_column(
                    "bucket", pa.array(np.zeros(len(batch), np.int64))
                )
                yield rerank(query_rows, vector_rows, dimensions, k, _EMPTY_CANDIDATES)

        return (
            _merge_top_k(self.vectors.mapInArrow(scan, _CANDIDATES_SCHEMA), k)
            .hint("broadcast")
            .join(self.vectors, "vec_id")
            .toArrow()
        )

    def search(
        self, queries: DataFrame, projections: int, num_probes: int
    ) -> DataFrame:
        """Return the ranked neighbours found by probing `num_probes` buckets per query."""
        tables = self.tables(projections)
        dimensions = self.dimensions
        k = self.k
        rows_per_task = max(self.settings.task_bytes // (8 * dimensions), 1)
        num_cells = max(
            math.ceil(2 * self.count * len(tables.salts) / rows_per_task), _MIN_CELLS
        )

        def route_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for buckets in tables.buckets(
                    _to_embedding_matrix(batch, dimensions)
                ).T:
                    yield batch.append_column(
                        "cell", _assign_cells(buckets, num_cells)
                    ).append_column("bucket", buckets)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(_QUERY_BATCH):
                    yield _group_probes_by_cell(
                        chunk,
                        tables.probes(_to_embedding_matrix(chunk, dimensions))[
                            :, :num_probes
                        ],
                        num_cells,
                    )

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[tile_slice]
                for batch in batches
                for tile_slice in run_slices(batch["tile"].to_numpy())
            )
            top_k = _EMPTY_CANDIDATES
            for _, tile_chunks in groupby(
                chunks, key=lambda chunk: chunk["tile"][0].as_py()
            ):
                rows = pa.Table.from_batches(tile_chunks)
                join_sides = rows.filter(rows["bucket"].is_null()), rows.filter(
                    rows["bucket"].is_valid()
                )
                if (
                    len(top_k := rerank(*join_sides, dimensions, k, top_k))
                    > _SCORE_BATCH
                ):
                    yield top_k
                    top_k = _EMPTY_CANDIDATES
            yield top_k

        vector_rows = self.vectors.mapInArrow(
            route_vectors, f"{self.vectors.schema.toDDL()}, cell bigint, bucket bigint"
        )
        query_rows = queries.mapInArrow(
            route_queries,
            f"{queries.schema.toDDL()}, cell bigint, buckets array<bigint>",
        )
        vector_parts, query_parts = (
            df.groupBy("cell").agg(F.ceil(F.count("*") / rows_per_task).alias(name))
            for df, name in ((vector_rows, "vector_parts"), (query_rows, "query_parts"))
        )
        salt_counts = LookupTable.of(vector_parts.join(query_parts, "cell"))

        def assign_tiles(df: DataFrame, salt_col: str, replicate_col: str) -> DataFrame:
            joined = salt_counts.attach(
                df, ["cell"], load=F.col(salt_col) * rows_per_task
            )
            return joined.withColumn(salt_col, _salt(salt_col)).withColumn(
                replicate_col, F.explode(F.expr(f"sequence(0, {replicate_col} - 1)"))
            )

        combined = assign_tiles(query_rows, "query_parts", "vector_parts").unionByName(
            assign_tiles(vector_rows, "vector_parts", "query_parts"),
            allowMissingColumns=True,
        )
        tile = F.xxhash64("cell", "vector_parts", "query_parts").alias("tile")
        tiles = combined.select(
            tile, "vec_id", "embedding", "bucket", "buckets"
        ).repartition("tile")
        return _merge_top_k(
            tiles.sortWithinPartitions("tile").mapInArrow(
                search_tiles, _CANDIDATES_SCHEMA
            ),
            k,
        )


def _salt(salt_count_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(salt_count_col))


def _assign_cells(buckets: np.ndarray, num_cells: int) -> np.ndarray:
    return (mix64(buckets.astype(np.uint64)) % num_cells).astype(np.int64)


def _group_probes_by_cell(
    queries: pa.RecordBatch, probes: np.ndarray, num_cells: int
) -> pa.RecordBatch:
    """Return one row per (query, cell), listing the buckets the query probes in that cell."""
    query_idx = np.repeat(np.arange(len(probes)), probes.shape[1])
    buckets = probes.ravel()
    cell_ids = _assign_cells(buckets, num_cells)
    order = np.argsort(query_idx * num_cells + cell_ids)
    group_starts = np.flatnonzero(run_start_mask(query_idx[order], cell_ids[order]))
    query_cells = queries.take(query_idx[order[group_starts]]).append_column(
        "cell", cell_ids[order[group_starts]]
    )
    return query_cells.append_column(
        "buckets", to_list_array(np.append(group_starts, len(order)), buckets[order])
    )


def _to_embedding_matrix(
    rows: pa.Table | pa.RecordBatch, dimensions: int
) -> np.ndarray:
    values, offsets = unpack_list_array(pa.table(rows)["embedding"].combine_chunks())
    matrix = np.zeros((len(rows), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def rerank(
    query_rows: pa.Table,
    vector_rows: pa.Table,
    dimensions: int,
    k: int,
    previous_top_k: pa.RecordBatch,
) -> pa.RecordBatch:
    """Return each query's top k among the `vector_rows` (vec_id, embedding, bucket) in its probed `buckets`.

    Results are merged with `previous_top_k`. Candidates are shortlisted by matrix multiplication, then rescored with a
    fixed summation order so that a pair gets the same score in every task and identical vectors tie.
    """
    queries = _to_embedding_matrix(query_rows, dimensions)
    vectors = _to_embedding_matrix(vector_rows, dimensions)
    query_ids = query_rows["vec_id"].to_numpy()
    vec_ids = vector_rows["vec_id"].to_numpy()
    candidates = [[column.to_numpy() for column in previous_top_k.columns]]
    for query_idx, vector_idx in _iter_candidate_pairs(
        query_rows, vector_rows, queries, vectors, k + 1
    ):
        for start in range(
            0, len(query_idx), batch_size := max(_SCORE_BATCH // dimensions, 1)
        ):
            query_batch = query_idx[start : start + batch_size]
            vector_batch = vector_idx[start : start + batch_size]
            candidates.append(
                (
                    query_ids[query_batch],
                    vec_ids[vector_batch],
                    np.cumsum(queries[query_batch] * vectors[vector_batch], axis=1)[
                        :, -1
                    ]
                    + 0,
                )
            )
        candidates = [
            _select_top_k(*map(np.concatenate, zip(*candidates, strict=True)), k)
        ]
    return pa.record_batch(list(candidates[0]), previous_top_k.column_names)


def _iter_candidate_pairs(
    query_rows: pa.Table,
    vector_rows: pa.Table,
    queries: np.ndarray,
    vectors: np.ndarray,
    top_n: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, vector) row indices that may rank in the top n, allowing for rounding error."""
    probed_buckets, offsets = unpack_list_array(query_rows["buckets"].combine_chunks())
    vectors_by_bucket = _rows_by_bucket(vector_rows["bucket"].to_numpy())
    probes_by_bucket = _rows_by_bucket(probed_buckets)
    probe_to_query = offsets_to_group_ids(offsets)
    thresholds = np.full(len(queries), -np.inf)
    tolerances = (
        1e-12
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max(initial=0)
    )
    pairs, num_buffered = [], 0
    for bucket in sorted(
        vectors_by_bucket.keys() & probes_by_bucket.keys(),
        key=lambda bucket: -len(vectors_by_bucket[bucket]),
    ):
        bucket_vector_idx = vectors_by_bucket[bucket]
        bucket_query_idx = probe_to_query[probes_by_bucket[bucket]]
        candidates = vectors[bucket_vector_idx].T
        for query_batch in np.array_split(
            bucket_query_idx,
            math.ceil(len(bucket_query_idx) * len(bucket_vector_idx) / _SCORE_BATCH),
        ):
            scores = queries[query_batch] @ candidates
            if len(bucket_vector_idx) >= top_n:
                thresholds[query_batch] = np.maximum(
                    thresholds[query_batch],
                    np.partition(scores, -top_n, axis=1)[:, -top_n],
                )
            query_idx, vector_idx = np.nonzero(
                scores >= (thresholds[query_batch] - tolerances[query_batch])[:, None]
            )
            pairs.append(
                np.array([query_batch[query_idx], bucket_vector_idx[vector_idx]])
            )
            if (num_buffered := num_buffered + len(query_idx)) > _SCORE_BATCH:
                yield np.hstack(pairs)
                pairs, num_buffered = [], 0
    if pairs:
        yield np.hstack(pairs)


def _rows_by_bucket(buckets: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(buckets)
    group_starts = np.flatnonzero(run_start_mask(buckets[order]))
    return dict(
        zip(
            buckets[order[group_starts]].tolist(),
            np.split(order, group_starts[1:]),
            strict=False,
        )
    )


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[
        run_start_mask(query_ids[order], vec_ids[order])
        & (query_ids[order] != vec_ids[order])
    ]
    order = order[
        concat_ranges(0, np.unique(query_ids[order], return_counts=True)[1]) < k
    ]
    return query_ids[order], vec_ids[order], scores[order]
