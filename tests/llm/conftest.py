"""Fixtures for the text operator tests."""

import pytest

from shelfcast.llm import scratch


@pytest.fixture(scope="session")
def corpus(medium_shop) -> str:
    """Return the sample data directory, which also contains 1,000 labelled documents."""
    return medium_shop


@pytest.fixture
def nothing_broadcast(monkeypatch, configure):
    """Disable broadcast joins so that every join runs as it would on a large corpus."""
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
