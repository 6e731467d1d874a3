from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Directory of corpus tables with nulls, duplicates and edge-case texts."""
    documents = corpora.make_edge_case_documents()
    labels = [(row[0], int(len(row[1] or "") > 300), 0) for row in documents[::2]]
    labels += [(-20, 1, 0), (-14, 0, 0), (-17, None, None), (10**9, 1, 0)]
    return corpora.write(
        tmp_path_factory.mktemp("odd"),
        documents=documents,
        benchmark=corpora.BENCHMARK_ITEMS,
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Directory of empty corpus tables."""
    return corpora.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_corpus", "sample_dir", "empty_corpus"])
def corpus(request) -> str:
    """Corpus directory, parametrized over the edge-case, generated and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def result_of(spark, odd_corpus, sample_dir, empty_corpus):
    """Cached lookup of a query's rows by corpus. All three corpora run concurrently, as one leaves most cores idle."""

    def collect(query, corpus_dir):
        return query(spark.newSession(), corpus_dir).collect()

    @cache
    def run_on_all_corpora(query):
        with ThreadPoolExecutor() as pool:
            return {
                path: pool.submit(collect, query, path)
                for path in (odd_corpus, sample_dir, empty_corpus)
            }

    return lambda query, corpus_dir: run_on_all_corpora(query)[corpus_dir].result()
