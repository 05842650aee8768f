import os

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session", autouse=True)
def library_on_workers(spark):
    spark.sparkContext.environment["PYTHONPATH"] = REPO
    spark.conf.set("spark.sql.shuffle.partitions", "4")


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents with odd rows around the given texts: null and
    empty ones, a repeated row, and columns named like the operators' own."""

    def make(texts, odd=True):
        rows = [(i, t, "a" if i % 3 else None) for i, t in enumerate(texts)]
        if odd:
            rows += [(900, None, "b"), (901, "", None), (902, " \n ", "b"), (903, "lone words", "b"), (903, "lone words", "b")]
        df = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return df.selectExpr("*", "1 as row", "'x' as id", "2L as node", "3 as n", "4 as size")

    return make


@pytest.fixture(scope="session")
def prose():
    """Invented texts: a vocabulary of 400 made-up words drawn at random."""
    import random

    rng = random.Random(5)
    words = ["".join(rng.choices("abdeéiknorstu", k=rng.randint(2, 8))) for _ in range(400)]
    return lambda n: " ".join(rng.choices(words, k=n))
