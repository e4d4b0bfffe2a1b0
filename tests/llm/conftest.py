import os
from pathlib import Path

import pytest

from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
