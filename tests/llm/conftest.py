import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, class_id long, bucket string"


@pytest.fixture
def documents(spark):
    """Builds a documents table with extra columns whose names the operators use too."""
    def build(rows):
        rows = [(*row, *[None] * (4 - len(row))) for row in rows]
        return spark.createDataFrame([(*row, 1, 0.5, 7, "x") for row in rows], SCHEMA)
    return build
