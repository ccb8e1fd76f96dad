"""Helpers for tests on small made-up rows."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, with ids from 0 and a column that operators must ignore."""
    return lambda texts: spark.createDataFrame(
        [(i, t, "row") for i, t in enumerate(texts)], "doc_id long, text string, component string"
    )
