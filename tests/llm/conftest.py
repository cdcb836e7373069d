"""Shared fixtures for the corpus operator tests."""

import os

import pytest


@pytest.fixture(autouse=True)
def several_small_batches(configure):
    """Split each task's input into multiple Arrow batches to simulate a large table."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.shuffle.partitions": "4",
        }
    )


@pytest.fixture(params=["small", "large"])
def either_plan(request, monkeypatch):
    """Parametrize over the small-table plan and the large-table plan, which disables size-based broadcasts."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("rollbook.llm.frames.BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
