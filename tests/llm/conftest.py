"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def documents(spark):
    """Return a function that builds a documents DataFrame from texts, with IDs starting at 0."""

    def create_documents_df(texts, source="web"):
        rows = [
            (doc_id, text, "en", source, text and len(text) or 0)
            for doc_id, text in enumerate(texts)
        ]
        return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)

    return create_documents_df
