import pytest


@pytest.fixture
def texts(spark):
    """Documents of (id, text), with extra columns that share names with results. All texts are made up for the tests."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", True) for i, t in rows], "doc_id long, text string, score string, n_words boolean")
    return make
