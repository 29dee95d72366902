"""Shared data and configuration fixtures for the corpus tests."""

import pytest

from loadloom.llm.blocks import BLOCK_BYTES_SETTING
from tests.llm import corpora


@pytest.fixture(autouse=True)
def small_blocks(spark):
    """Split small test inputs into many blocks and disable automatic broadcast joins."""
    settings = {
        BLOCK_BYTES_SETTING: "20000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="package")
def odd_rows() -> list[corpora.Document]:
    return corpora.make_edge_case_documents()


@pytest.fixture(scope="package")
def odd_docs(spark, odd_rows):
    return corpora.with_conflicting_columns(corpora.make_documents_df(spark, odd_rows))
