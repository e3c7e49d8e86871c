import os

import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def corpus():
    """Return the directory of the medium-sized dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus():
    """Return the directory of a dataset with enough labels to evaluate a classifier."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return ``samples.EDGE_CASE_ROWS`` with extra columns whose names collide with those the operators use."""
    return samples.with_conflicting_columns(
        samples.create_documents_df(spark, samples.EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return samples.create_documents_df(spark, [])
