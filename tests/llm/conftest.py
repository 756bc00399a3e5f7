from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(request: pytest.FixtureRequest, test_data: Path) -> str:
    """Return the data directory used to compare end-to-end queries with their reference implementations."""
    return str(test_data / (request.config.getoption("--tables", None) or "sf0.01"))
