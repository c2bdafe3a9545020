"""Shared data fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import odd_rows, write_tables


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write edge-case documents with null, duplicate, conflicting and orphaned labels, and return their folder."""
    labels = [
        (0, 1),
        (1, 0),
        (7, None),
        (None, 1),
        (8, 0),
        (8, 1),
        (900, 0),
        (900, 0),
        (12345, 1),
    ]
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows(), labels)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write empty tables and return their folder."""
    return write_tables(tmp_path_factory.mktemp("empty"))
