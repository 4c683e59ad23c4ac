"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for document DataFrames with extra columns that collide with operator column names."""
    return lambda rows=(): with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows))


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(EDGE_CASE_ROWS)
