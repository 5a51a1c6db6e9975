import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Rows of (doc_id, text) as a table with extra columns whose names operators use themselves."""
    def make(rows):
        rows = [(i, t, "en", "a", 0, "x", "y", 1) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                           "text_key string, row string, copy int").repartition(3)
    return make
