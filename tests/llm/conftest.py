import pytest


@pytest.fixture(scope="session")
def data_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")
