"""Corpus fixture for the LLM tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus(data_root, tmp_path_factory) -> str:
    """Return a directory containing the `documents` table with edge-case rows appended."""
    documents = pq.read_table(data_root / "sf0.01" / "documents.parquet")
    edge_case_rows = [
        {"doc_id": (1 << 50) + i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    output_dir = tmp_path_factory.mktemp("corpus")
    combined = pa.concat_tables(
        [documents, pa.Table.from_pylist(edge_case_rows, documents.schema)]
    )
    pq.write_table(combined, output_dir / "documents.parquet")
    return str(output_dir)
