"""Fixtures for the sample corpus and the tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(typical_dir) -> list[dict]:
    return pq.read_table(f"{typical_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])
