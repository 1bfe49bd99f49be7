"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest

from tests.support import LARGE_INPUT_SETTINGS, settings


@pytest.fixture(params=["small", "as if huge"])
def either_size(request, spark) -> Iterator[None]:
    """Run a test twice: with defaults, then with broadcasts disabled and large groups split."""
    with settings(spark, LARGE_INPUT_SETTINGS if request.param == "as if huge" else {}):
        yield
