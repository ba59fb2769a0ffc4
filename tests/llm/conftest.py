from pathlib import Path

import pyarrow as pa
import pytest


@pytest.fixture(scope="session", autouse=True)
def warm_arrow() -> None:
    """Trigger PyArrow's lazy pandas import early so property tests don't exceed their deadline."""
    pa.array([""])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.01"
