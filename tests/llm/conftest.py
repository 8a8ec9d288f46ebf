import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Edge cases: nulls in every column, empty and long texts, duplicate rows and IDs, and conflicting column names."""
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_docs(small_export) -> list[tuple]:
    """The documents in `small_export`, as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{small_export}/documents.parquet").to_pylist()
    ]
