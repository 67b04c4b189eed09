import pytest

from tests.llm.corpora import generate_edge_case_texts, write_corpus_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus_tables(
        tmp_path_factory.mktemp("odd_corpus"), generate_edge_case_texts()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus_tables(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(
    params=["shop_dir", "odd_corpus", "empty_corpus"], ids=["sample", "odd", "empty"]
)
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)
