"""Fixtures that load the sample corpus as dicts for the brute-force reference implementations."""

import pytest

from tests.helpers import table_rows


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in table_rows(sample, "documents")}


@pytest.fixture(scope="session")
def sample_labels(sample) -> dict[int, int]:
    return {row["doc_id"]: row["quality"] for row in table_rows(sample, "labels")}
