"""Shared fixtures for the test corpus directories."""

import pytest

from tests.llm import made_up_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    return made_up_corpus.write(
        corpus_dir,
        made_up_corpus.CONFLICTING_COLUMN_NAMES,
        **made_up_corpus.make_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return made_up_corpus.write(tmp_path_factory.mktemp("empty_corpus"))
