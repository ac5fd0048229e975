"""Fixtures for the sample corpus, at a scale small enough for brute-force checks."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def given_documents(corpus_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
