"""Fixtures for the corpus tests. Set ``TOKENIZER_DIR`` to the directory containing the BPE rank files."""

import pytest
import tiktoken
from pyspark.sql import SparkSession

from funnelworks.llm.vocabulary import Vocabulary
from tests.llm.corpus import reference_encoding


@pytest.fixture(params=["spark", "without_broadcast"])
def either_session(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test once with broadcast joins and once with the shuffle joins used for large tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def encoding() -> tiktoken.Encoding:
    return reference_encoding()
