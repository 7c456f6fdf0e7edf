"""Corpus fixtures shared by the corpus operator tests."""

import pytest

from barloom.sources.folders import materialize
from tests.llm.support import make_edge_case_documents, table, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents with extra columns whose names collide with operator columns."""
    return materialize(
        with_conflicting_columns(table(spark, "documents", make_edge_case_documents()))
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(table(spark, "documents", []))
