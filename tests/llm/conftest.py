import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), list(enumerate(EDGE_CASE_TEXTS))
    )
