"""Corpus fixtures shared by the operator tests."""

import pytest

from inkmill.llm.recipe import read_corpus
from tests.llm.support import (
    require_external_corpus,
    make_edge_case_documents,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=make_edge_case_documents()
    )


@pytest.fixture(params=["odd", "sf0.001"])
def corpus(request, odd_corpus):
    """Parametrize a test over the edge-case corpus and the smallest external corpus."""
    return (
        odd_corpus if request.param == "odd" else require_external_corpus(request.param)
    )


@pytest.fixture
def frame(spark, tmp_path_factory):
    """Provide a factory for Parquet-backed DataFrames with conflicting extra columns."""

    def make_df(rows, name="documents"):
        return read_corpus(
            spark, write_corpus(tmp_path_factory.mktemp("rows"), **{name: rows}), name
        )

    return make_df
