"""Test the inverted multi-index against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm.multi_index import Codebooks, build_index, search
from playmart.llm.queries import nearest_embeddings
from tests.compare import collect_sorted
from tests.llm.corpora import with_conflicting_columns

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def create_vectors_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def answers(result) -> list[tuple]:
    return collect_sorted(result, "query_id", "rank", "vec_id", "score")


def check_and_compute_recall(
    results: list[tuple], matrix: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate each query's result count, scores and ordering, and return recall@k."""
    hits = 0
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        neighbours = [row for row in results if row[0] == query_id]
        assert [row[1] for row in neighbours] == list(range(1, k + 1))
        assert [row[3] for row in neighbours] == pytest.approx(
            [scores[row[2]] for row in neighbours], rel=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda row: (-row[3], row[2]))
        hits += len(
            {row[2] for row in neighbours} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    results = answers(nearest_embeddings(spark, f"{data_root}/sf0.1"))
    assert (
        check_and_compute_recall(results, matrix, range(0, len(matrix), 20), 20) >= 0.9
    )


def test_traversal_visits_all_cells_by_descending_summed_score():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    cell_scores = np.add.outer(
        codebooks.first @ query[:3], codebooks.second @ query[3:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(-cell_scores).tolist()


def test_search_probes_few_cells_for_clusters_with_varied_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 16))[np.arange(4500) % 40] + rng.normal(
        0, 0.3, (4500, 16)
    )
    matrix *= rng.uniform(0.7, 1.4, (4500, 1))
    matrix[::3] = matrix[0]
    vectors = create_vectors_df(spark, enumerate(matrix))
    index = build_index(vectors, sample_size=1000)
    assert index.entries.count() == len(matrix)
    result = search(
        index, vectors.filter("vec_id % 50 = 0"), k=10, shard_values=16 * 40
    ).cache()
    assert (
        check_and_compute_recall(answers(result), matrix, range(0, 4500, 50), 10) >= 0.9
    )
    assert (
        result.first()["cells_visited"]
        < index.entries.select("cell").distinct().count() / 3
    )
    result.unpersist()


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 1.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors = with_conflicting_columns(create_vectors_df(spark, rows))
    result = search(
        build_index(vectors), vectors.filter("vec_id NOT BETWEEN 1 AND 3"), k=20
    )
    assert answers(result) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_search_returns_empty_without_candidates_or_queries(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    assert search(build_index(empty_df), single_row_df, k=3).isEmpty()
    index = build_index(single_row_df)
    assert (
        search(index, empty_df, k=3).isEmpty()
        and search(index, single_row_df, k=3).isEmpty()
    )
