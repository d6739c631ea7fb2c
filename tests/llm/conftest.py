"""Shared dataset fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write edge-case documents with null, duplicate and conflicting labels."""
    labels = [(n, int(n > 12), int(n % 7 == 0)) for n in range(30)]
    labels += [labels[1], (2, 1, 1), (3, None, None), (None, 1, 1), (999, 1, 0)]
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), edge_case_rows(), labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Write empty corpus tables."""
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["small", "odd_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the sample and edge-case corpora."""
    return request.getfixturevalue(request.param)
