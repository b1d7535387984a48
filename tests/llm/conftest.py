import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the path to the 1,000-document sample dataset."""
    return str(data_root / "sf0.01")
