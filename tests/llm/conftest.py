import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_tables):
    """Return the generated documents' texts as a list indexed by ``doc_id``."""
    table = pq.read_table(f"{sample_tables}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()
