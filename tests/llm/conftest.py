import random

import pytest

from tallyloom.llm.documents import read_documents


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    return dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
