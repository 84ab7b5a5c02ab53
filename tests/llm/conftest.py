"""Small corpus fixtures shared by the text operator tests."""

from __future__ import annotations

import pytest

from tests.llm.support import odd_corpus, write_corpus


@pytest.fixture
def corpus_of(tmp_path_factory):
    """Provide a factory that writes a corpus and returns its path. Omitted tables are empty."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def odd_corpus_source(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_source(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
