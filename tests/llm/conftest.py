"""Shared document and tokenizer fixtures for the corpus tests."""

import pytest

from farebook.llm.encoding import read_tokenizer
from farebook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def byte_tokenizer():
    return read_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return read_tokenizer(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "no_broadcast"])
def with_and_without_broadcasts(request, configure):
    """Run a test with auto-broadcast on and off, to cover tables too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": request.param})
