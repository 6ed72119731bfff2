"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from starmart.frames import SHUFFLE_PARTITIONS


@pytest.fixture(scope="package")
def spark(spark):
    """Yield the shared session with fewer shuffle partitions, as each adds Python call overhead."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, 3)
    yield spark
    spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the texts of the smallest sample dataset, keyed by document id."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
