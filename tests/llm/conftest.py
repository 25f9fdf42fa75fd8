"""Shared corpus fixtures for the LLM tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(fleet) -> str:
    """Path to a dataset with 1,000 documents."""
    return fleet


@pytest.fixture(scope="session")
def large_corpus(large_fleet) -> str:
    """Path to a dataset with 10,000 documents, large enough for model evaluation."""
    return large_fleet


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    """Document texts from `corpus`, keyed by doc_id."""
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
