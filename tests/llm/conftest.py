"""Fixtures for corpus operator tests: small corpora and overrides that exercise large-scale code paths."""

import duckdb
import pytest
from pyspark.sql.functions import lit

from siftwood.llm import blocks, components, excerpts, frames, jaccard_join
from tests.llm.corpora import DOCUMENT_SCHEMA

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "shard row size digest score label draw component_id n_words kept contamination salt dropped_id".split()


@pytest.fixture
def table(frame):
    """Return a factory for three-partition DataFrames with extra columns that expose name collisions."""
    extra_cols = dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra"))
    return (
        lambda rows, schema=DOCUMENT_SCHEMA: frame(rows, schema)
        .withColumns(extra_cols)
        .repartition(3)
    )


@pytest.fixture(params=["as shipped", "tiny limits"])
def limits(request, monkeypatch):
    """Run a test with default limits, then with low ones that force many blocks, shards and large-table fallbacks."""
    if request.param == "tiny limits":
        for module, name, value in [
            (blocks, "BLOCK_BYTES", 4000),
            (blocks, "KEYS_PER_SHARD", 2000),
            (excerpts, "CROWDED", 3),
            (excerpts, "BUCKET_BYTES", 20_000),
            (excerpts, "PENDING_EXCERPTS", 50),
            (components, "LINKS_PER_TASK", 40),
            (jaccard_join, "TILE_SHINGLES", 3000),
            (frames, "BROADCAST_ROWS", -1),
        ]:
            monkeypatch.setattr(module, name, value)
        request.getfixturevalue("configure")(
            "spark.sql.execution.arrow.maxRecordsPerBatch", "40"
        )


@pytest.fixture(scope="session")
def corpus_duck(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


@pytest.fixture(scope="session")
def sample_documents(corpus_duck):
    return corpus_duck.execute("SELECT doc_id, text FROM documents").fetchall()
