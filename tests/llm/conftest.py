"""Shared fixtures for the corpus operator tests."""

import pytest

from shipgauge.llm import exchange, tasks


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def corpus_is_huge(monkeypatch, nothing_is_small):
    """Force every join and shuffle onto the code path used for very large corpora."""
    monkeypatch.setattr(tasks, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(tasks, "_MOST_TASKS", 2)
    monkeypatch.setattr(exchange, "FANOUT", 2)
