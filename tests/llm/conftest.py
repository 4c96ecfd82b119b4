from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from panelcast.llm.tokenizer import DEFAULT_FILE, ByteTokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, prose

# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = (
    "fields kept Score leaks contaminated n_words kinds toxic_score key piece length offset other "
    "group place document component_id sequence_id"
).split()


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: frame("doc_id long, text string", list(enumerate(texts)))


@pytest.fixture(scope="session")
def rough_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, an ID collision and null IDs."""
    random = Random(0)
    first, second, third, fourth = (prose(random, 80) for _ in range(4))
    extra_rows = [
        (20, first),
        (20, first),
        (21, second),
        (21, third),
        (None, fourth),
        (None, None),
    ]
    return [*enumerate([*EDGE_CASE_TEXTS, prose(random, 60_000)]), *extra_rows]


@pytest.fixture(scope="session")
def rough(frame, rough_rows):
    """Return `rough_rows` as a DataFrame, plus columns whose names collide with operator ones."""
    df = frame("doc_id long, text string", rough_rows)
    return df.select("*", *(lit("mine").alias(name) for name in _CONFLICTING_COLUMNS))


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"TOKENIZER_DIR must name the folder that holds {DEFAULT_FILE}")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_file) -> ByteTokenizer:
    return ByteTokenizer(spark, tokenizer_file)


@pytest.fixture(scope="session")
def plain_encoding(tokenizer_file):
    """Return a reference encoder that calls the `tokenizers` library directly."""
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: reference_tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="session")
def stated():
    """Return a function that runs a `panelcast.llm` SQL file in DuckDB on a documents DataFrame."""

    def run_query(name: str, df) -> pa.Table:
        with duckdb.connect() as conn:
            conn.register("documents", df.toArrow())
            return pa.table(
                conn.sql((files("panelcast.llm") / f"{name}.sql").read_text())
            )

    return run_query
