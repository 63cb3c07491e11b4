import pytest


SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, candidates string, score double"
PARAGRAPH = " ".join(f"word{k} and{k % 7} then{k % 11}" for k in range(120))


def odd_rows():
    """Made-up rows: nulls, empty, blank and very long texts, repeated rows and near copies."""
    texts = [None, "", " \t\n", "one", "two words", PARAGRAPH, PARAGRAPH, PARAGRAPH + " more", "Intro. " + PARAGRAPH,
             "x" * 30_000, "ab " * 20_000, "äöü ß 😀 " * 300, PARAGRAPH.upper(), "same line\n" * 40]
    rows = [(k, t, None if k % 5 == 0 else f"s{k % 3}", None, None, "clash", 7.0) for k, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
