"""Fixture for the generated corpus."""

import pytest


@pytest.fixture(scope="session")
def corpus(data_dir: str) -> str:
    """Return the directory of 1,000 generated documents with their labels, pages and embeddings."""
    return f"{data_dir}/sf0.01"
