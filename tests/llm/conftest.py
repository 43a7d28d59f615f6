"""Document and data directory fixtures for the corpus tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import CLASHING_NAMES, edge_case_rows, documents_table
from tests.support import data_dir


@pytest.fixture
def documents(spark):
    """Return a factory for documents in up to three partitions, with extra columns that collide with internal names."""

    def build(rows):
        df = spark.createDataFrame(documents_table(rows)).coalesce(3)
        return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))

    return build


def _write_corpus(corpus_dir, rows, vectors) -> str:
    pq.write_table(documents_table(rows), corpus_dir / "documents.parquet")
    ids = pa.array(range(-40, 5 * len(vectors) - 40, 5), pa.int64())
    embeddings = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(embeddings, corpus_dir / "embeddings.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="session", params=["given", "awkward", "empty"])
def corpus(request, tmp_path_factory):
    """Return a data directory, parametrized over the sample, edge-case and empty corpora."""
    if request.param == "given":
        return data_dir("sf0.01")
    if request.param == "empty":
        return _write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])
    rng = random.Random(2)
    vectors = [
        None,
        [0.5, None, 1],
        [float("nan"), 0, 0],
        [0, float("-inf"), 0],
        [0, 0, 0],
        *[[0.5, -0.25, 1]] * 30,
    ]
    vectors += [[rng.uniform(-1, 1) for _ in range(3)] for _ in range(30)]
    return _write_corpus(
        tmp_path_factory.mktemp("awkward_corpus"), edge_case_rows(), vectors
    )


@pytest.fixture
def corpus_rows(corpus):
    """Return the documents in the current corpus as dictionaries."""
    return pq.read_table(f"{corpus}/documents.parquet").to_pylist()
