"""Fixtures for the externally provided corpus tables and tokenizer vocabulary."""

import os
from pathlib import Path

import duckdb
import pytest

from candlewick.llm.corpus import SCHEMAS
from candlewick.llm.queries import VOCABULARY_FILE


def _folder(env_var: str) -> Path:
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var]).absolute()


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(_folder("TEST_DATA_DIR") / "sf0.001")


@pytest.fixture(scope="session")
def sql(corpus_dir):
    """Return a function that runs DuckDB SQL against the tables in ``corpus_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{corpus_dir}/{table_name}.parquet'"
        )
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="session")
def corpus(sql) -> dict[int, str]:
    return dict(sql("SELECT doc_id, text FROM documents"))


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    return str(_folder("TOKENIZER_DIR") / VOCABULARY_FILE)
