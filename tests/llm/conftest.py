"""Fixtures for the tokenizer and the sample corpus extended with edge-case rows."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill.llm.reports import TOKENIZER
from tallymill.llm.tokenizer import load_tokenizer
from tests.llm.samples import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet")
        )
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def documents(corpus_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark, TOKENIZER)
