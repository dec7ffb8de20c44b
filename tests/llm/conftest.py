import pytest

from tests.llm.texts import (
    TextGenerator,
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
)
from tests.support import options


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate a large corpus."""
    for module in ("corpus", "passages"):
        monkeypatch.setattr(f"hazeline.llm.{module}.MOST_BROADCAST_ROWS", -1)
    with options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def writer():
    return TextGenerator(1)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Provide edge-case documents with extra columns whose names collide with those the operators use."""
    parquet_path = str(tmp_path_factory.mktemp("awkward") / "documents.parquet")
    with_conflicting_columns(documents(spark, make_edge_case_rows())).write.parquet(
        parquet_path
    )
    return spark.read.parquet(parquet_path)


@pytest.fixture(scope="session")
def nothing(spark):
    return documents(spark, [])
