import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with a column whose name clashes with results."""

    def build(rows):
        return spark.createDataFrame([(i, text, "en", "src1", None, "x") for i, text in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, score string")

    return build
