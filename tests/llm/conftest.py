import os

import pytest


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Reduce shuffle partitions: the test corpora are tiny, so more tasks would only add overhead."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")("spark.sql.shuffle.partitions", "3")


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
