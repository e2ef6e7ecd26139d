"""Fixtures that provide directories of synthetic corpus tables."""

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd_corpus"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("no_corpus"), {})
