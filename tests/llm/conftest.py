"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from bondsieve.storage.scratch import BROADCAST_ROWS_KEY, DEFAULT_BROADCAST_ROWS
from tests.support import settings


@pytest.fixture(params=[DEFAULT_BROADCAST_ROWS, -1], ids=["broadcast", "lanes"])
def either_join(spark, request):
    """Run a test with the default broadcast threshold, then with lookup broadcasts disabled."""
    with settings(spark, {BROADCAST_ROWS_KEY: request.param}):
        yield
