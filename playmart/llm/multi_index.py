"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

The two halves of each vector are quantised separately, and the resulting pair of centroids defines
its cell. A query probes cells in order of summed distance, where distance is the negated inner
product, and the candidates found are reranked on the original vectors (Babenko and Lempitsky,
"The Inverted Multi-Index", 2012).

The number of cells to probe depends on how clustered the vectors are. This depth is calibrated by
running a brute-force search on a sample of the queries and choosing it to meet the target recall.

Rows with a null ID are ignored, as are vectors that are null, zero or contain a null or non-finite
component. Rows are deduplicated. Distinct vectors with the same ID are all candidates, and as
queries they share one result list. Shorter vectors are zero-padded. Empty input produces no rows.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    floor,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from playmart.llm.arrays import (
    from_lists,
    sizes_to_offsets,
    parent_indices,
    slices_by_size,
    concat_ranges,
    run_offsets,
)
from playmart.llm.rows import salted_cogroup
from playmart.llm.sampling import sample_rows
from playmart.operators.ranking import top_per_group
from playmart.scratch import written

# Maximum centroids per vector half. This bounds the size of every table with one row per cell.
MAX_CENTROIDS = 1024
# Approximate size of a reranking task: vector components in its shard, and number of queries.
SHARD_VALUES = 2**20
QUERIES_PER_TASK = 512

_ENTRIES_PER_CELL = 16
_LLOYD_STEPS = 15
_SCORES_PER_BATCH = 2**22
_PROBES_SCHEMA = "address long, vec_id long, vector array<double>, cells array<int>"
_RESULTS_SCHEMA = "query_id long, vec_id long, cell int, score double"


@dataclass(frozen=True)
class Codebooks:
    """The centroids for the `first` and `second` halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimension(self) -> int:
        """The dimension of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell ID, which encodes the nearest centroids of its two halves."""
        first, second = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in order of summed distance to `query`, using a heap."""
        halves = np.split(query, [self.first.shape[1]])
        rows, columns = (
            sorted(zip((-centroids @ half).tolist(), range(len(centroids))))
            for centroids, half in zip((self.first, self.second), halves)
        )
        heap = [(rows[0][0] + columns[0][0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row][1] * len(columns) + columns[column][1]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (rows[row + 1][0] + columns[0][0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """The `codebooks` and indexed `entries` (`vec_id`, `vector` and `cell` of each valid row)."""

    codebooks: Codebooks
    entries: DataFrame


def build_index(vectors: DataFrame, sample_size: int = 20_000) -> MultiIndex:
    """Index all rows of `vec_id` and `embedding`, fitting centroids on `sample_size` of them."""
    valid_df = _filter_valid_vectors(vectors)
    count, max_length = valid_df.agg(F.count("*"), F.max(size("vector"))).first()
    dimension = max(max_length or 0, 2)
    sample_df = sample_rows(valid_df.select("vector"), col("vector"), sample_size)
    points = (
        _to_matrix(sample_df.toArrow()["vector"], dimension)
        if count
        else np.zeros((1, dimension))
    )
    num_centroids = min(math.isqrt(count // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    codebooks = Codebooks(
        *(_fit_k_means(half, num_centroids) for half in np.array_split(points, 2, 1))
    )

    @arrow_udf("int")
    def assign_cell(column: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(column, dimension)), pa.int32())

    return MultiIndex(
        codebooks,
        written(valid_df.distinct().withColumn("cell", assign_cell("vector"))),
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    calibration_size: int = 200,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each query, or all if there are fewer.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact `score`, with ties broken by the
    smaller ID. Entries with the query's own ID are excluded. `cells_visited` is the minimum probe
    depth, and `measured_recall` is the recall at that depth on up to `calibration_size` queries.
    """
    spark = queries.sparkSession
    codebooks = index.codebooks
    valid_queries_df = written(_filter_valid_vectors(queries).distinct())
    # Ties go to the smaller ID, so only the first k + 1 identical vectors can appear in a result.
    entries_df = written(
        top_per_group(index.entries, ["cell", "vector"], ["vec_id"], k + 1).drop(
            "position"
        )
    )
    sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_counts = entries_df.groupBy("cell").count().toArrow()
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    sample_queries = sample_rows(
        valid_queries_df, col("vector"), calibration_size
    ).toArrow()
    depths = _true_neighbour_probe_depths(
        codebooks, sizes, entries_df, sample_queries, k
    )
    depth = int(np.quantile(depths, recall, method="higher"))

    # Entries are laid out in cell order, so a large cell spans several shards.
    shard_rows = max(shard_values // codebooks.dimension, 1)
    layout = cell_counts.append_column(
        "start", [sizes_to_offsets(sizes)[cell_counts["cell"].to_numpy()]]
    )
    position = col("start") + pmod(xxhash64("vec_id", "vector"), col("count"))
    sharded_df = entries_df.join(
        broadcast(spark.createDataFrame(layout)), "cell"
    ).select(floor(position / shard_rows).alias("address"), "vec_id", "vector", "cell")
    route_probes = partial(
        _route_probes,
        codebooks=codebooks,
        sizes=sizes,
        depth=depth,
        k=k,
        shard_rows=shard_rows,
    )
    # Queries are small but expensive to process, so repartition by row count rather than by size.
    repartitioned_df = valid_queries_df.repartition(
        valid_queries_df.count() // QUERIES_PER_TASK + 1, "vec_id", "vector"
    )
    probes_df = written(repartitioned_df.mapInArrow(route_probes, _PROBES_SCHEMA))
    return _top_k_per_query(
        _rerank(probes_df, sharded_df, codebooks.dimension, k), k
    ).select(
        "query_id",
        col("position").alias("rank"),
        "vec_id",
        "score",
        lit(depth).alias("cells_visited"),
        lit(float(np.mean(depths <= depth))).alias("measured_recall"),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    return typed_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates_df, ["query_id"], [desc("score"), "vec_id"], k)


def _true_neighbour_probe_depths(
    codebooks: Codebooks,
    sizes: np.ndarray,
    entries_df: DataFrame,
    sample_queries: pa.Table,
    k: int,
) -> np.ndarray:
    """Count the non-empty cells probed to reach each true neighbour of the sample queries."""
    ids = sample_queries["vec_id"].to_numpy()
    vectors = _to_matrix(sample_queries["vector"], codebooks.dimension)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = _to_matrix(batch["vector"], codebooks.dimension)
            for chunk in slices_by_size(
                np.full(len(ids), len(candidates)), _SCORES_PER_BATCH
            ):
                scores = vectors[chunk] @ candidates.T
                yield _select_top_candidates(
                    scores, ids[chunk], vectors[chunk], batch, candidates, k
                )

    ground_truth_df = _top_k_per_query(
        entries_df.mapInArrow(brute_force_search, _RESULTS_SCHEMA), k
    )
    true_cells = dict(
        ground_truth_df.groupBy("query_id").agg(collect_list("cell")).collect()
    )
    depths = []
    for query_id, vector in zip(ids.tolist(), vectors):
        neighbour_cells = true_cells.get(query_id, [])
        expected_count = len(depths) + len(neighbour_cells)
        for depth, cell in enumerate(
            filter(sizes.__getitem__, codebooks.traverse(vector)), 1
        ):
            depths += [depth] * neighbour_cells.count(cell)
            if len(depths) == expected_count:
                break
    return np.array(depths or [1])


def _route_probes(
    batches: Iterator[pa.RecordBatch],
    codebooks: Codebooks,
    sizes: np.ndarray,
    depth: int,
    k: int,
    shard_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Route each query to the shards that hold its nearest non-empty cells.

    Probes at least `depth` cells, and continues until they contain more than `k` entries.
    """
    offsets = sizes_to_offsets(sizes)
    cell_sizes = sizes.tolist()
    first_shard = offsets[:-1] // shard_rows
    last_shard = (offsets[1:] - 1) // shard_rows

    def generate_probes(query_id: int, vector: np.ndarray) -> Iterator[dict]:
        probed_cells, num_entries = [], 0
        for cell in filter(cell_sizes.__getitem__, codebooks.traverse(vector)):
            probed_cells.append(cell)
            num_entries += cell_sizes[cell]
            if len(probed_cells) >= depth and num_entries > k:
                break
        cells = np.sort(np.array(probed_cells, np.int32))
        shard_counts = last_shard[cells] - first_shard[cells] + 1
        shards = concat_ranges(first_shard[cells], shard_counts)
        cells = np.repeat(cells, shard_counts)
        starts = run_offsets(shards)[:-1]
        for shard, shard_cells in zip(
            shards[starts].tolist(), np.split(cells, starts[1:])
        ):
            yield {
                "address": shard,
                "vec_id": query_id,
                "vector": vector,
                "cells": shard_cells,
            }

    for batch in batches:
        queries = list(
            zip(
                batch["vec_id"].tolist(),
                _to_matrix(batch["vector"], codebooks.dimension),
            )
        )
        for chunk in slices_by_size(
            np.full(len(queries), depth * codebooks.dimension), _SCORES_PER_BATCH
        ):
            if rows := [
                row for query in queries[chunk] for row in generate_probes(*query)
            ]:
                yield pa.RecordBatch.from_pylist(rows)


def _rerank(
    probes_df: DataFrame, entries_df: DataFrame, dimension: int, k: int
) -> DataFrame:
    """Return the top candidates per query and shard, replicating each shard per salt bucket."""
    salt_counts_df = probes_df.groupBy("address").agg(
        ceil(F.count("*") / QUERIES_PER_TASK).alias("lanes")
    )

    def rerank_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("cell")
        candidates = _to_matrix(shard["vector"], dimension)
        cells = shard["cell"].to_numpy()
        chunks = slices_by_size(np.full(len(queries), len(shard)), _SCORES_PER_BATCH)
        results = []
        for batch in [queries[chunk] for chunk in chunks] or [queries]:
            vectors = _to_matrix(batch["vector"], dimension)
            scores = _score_probed_cells(vectors, batch["cells"], candidates, cells)
            results.append(
                _select_top_candidates(
                    scores, batch["vec_id"].to_numpy(), vectors, shard, candidates, k
                )
            )
        return pa.Table.from_batches(results)

    return salted_cogroup(
        probes_df,
        entries_df,
        salt_counts_df,
        xxhash64("vec_id", "vector"),
        rerank_shard,
        _RESULTS_SCHEMA,
    )


def _score_probed_cells(
    queries: np.ndarray,
    probed_cells: pa.ChunkedArray,
    candidates: np.ndarray,
    candidate_cells: np.ndarray,
) -> np.ndarray:
    """Return each query's inner products with candidates in its probed cells, -inf elsewhere."""
    scores = np.full((len(queries), len(candidates)), -np.inf)
    cell_ids, counts = from_lists(probed_cells)
    order = np.argsort(cell_ids, kind="stable")
    cell_ids, query_indices = cell_ids[order], parent_indices(counts)[order]
    starts = run_offsets(cell_ids)[:-1]
    lows, highs = (
        np.searchsorted(candidate_cells, cell_ids[starts], side)
        for side in ("left", "right")
    )
    for query_rows, low, high in zip(np.split(query_indices, starts[1:]), lows, highs):
        scores[query_rows, low:high] = queries[query_rows] @ candidates[low:high].T
    return scores


def _select_top_candidates(
    scores: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    candidates: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Select the top `k` in each row of `scores`, plus any within rounding error of the cutoff.

    The selected scores are recomputed in component order so identical vectors score identically.
    """
    ids = entries["vec_id"].to_numpy()
    scores[query_ids[:, None] == ids] = -np.inf
    cutoff = np.partition(scores, -k)[:, -k, None] if len(ids) > k else -np.inf
    rows, columns = np.nonzero(
        (scores >= cutoff - 1e-9 * np.abs(cutoff)) & (scores > -np.inf)
    )
    exact_scores = np.zeros(len(rows))
    for query_component, candidate_component in zip(queries.T, candidates.T):
        exact_scores += query_component[rows] * candidate_component[columns]
    result_arrays = [
        query_ids[rows],
        ids[columns],
        entries["cell"].to_numpy()[columns],
        exact_scores,
    ]
    return pa.record_batch(result_arrays, names=["query_id", "vec_id", "cell", "score"])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    values, sizes = from_lists(vectors)
    matrix = np.zeros((len(sizes), max(dimension, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dimension]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(
        points, len(points) * len(centroids) // _SCORES_PER_BATCH + 1
    )
    return np.concatenate(
        [(half_sq_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _fit_k_means(points: np.ndarray, count: int) -> np.ndarray:
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:count]
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, component, len(centroids)) for component in points.T],
            axis=1,
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
