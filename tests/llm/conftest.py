"""Shared fixtures for the sample corpus and the tokenizer."""

import os

import pyarrow.parquet as pq
import pytest

from bookwright.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """The directory of a small sample corpus."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample(sample_dir) -> list[dict]:
    """The documents in the sample corpus."""
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    """The path to the production tokenizer vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture
def as_folder(tmp_path):
    """A function that writes DataFrames as corpus tables and returns their directory."""

    def write_tables(**tables) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
