"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a documents frame from (doc_id, text, source) rows that a test has made up, with a column no operator knows."""

    def make(*rows):
        rows = [(i, text, source, "kept") for i, text, source in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string, words string")

    return make
