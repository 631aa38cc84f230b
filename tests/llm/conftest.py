import pytest

LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(6000))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts: null and repeated ids, null, empty and long texts, near copies, a column with a taken name."""
    words = [f"word{i}" for i in range(120)]
    near = words.copy()
    near[60] = "other"
    rows = [
        (1, " ".join(words), 0.5), (2, " ".join(near), 0.5), (3, " ".join(words), None), (3, " ".join(words), None), (None, " ".join(words), 1.0),
        (4, None, 1.0), (5, "", 1.0), (6, "  \n\t ", 1.0), (7, "One two", 1.0), (8, "one TWO", 1.0), (9, LONG, 1.0), (10, LONG + " end", 1.0),
        (11, "é ß 日本 " * 200, 1.0), (12, "ab " * 400, 1.0), (None, None, None),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, quality_score double").repartition(3)
