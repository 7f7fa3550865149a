"""Shared fixtures for the text operator tests."""

import pytest

from pixlex.operators import bounds


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run a test with both broadcast and shuffle joins, since lookups on a real corpus are too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", -1)
