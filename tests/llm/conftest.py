import duckdb
import pytest


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="session")
def texts(data_dir):
    """Text by document id, in ascending order."""
    return dict(duckdb.sql(f"select doc_id, text from '{data_dir}/documents.parquet' order by doc_id").fetchall())
