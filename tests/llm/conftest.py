import os

import duckdb
import pandas as pd
import pytest

#: Made-up documents with nulls, empty and repeated texts, repeated rows, ties and extra columns.
ODD = [
    (1, "the quick brown fox jumps over the lazy dog near the old stone bridge at noon", "b"),
    (2, "The quick brown fox jumps over the lazy dog near the old stone bridge at noon", "b"),
    (3, None, None), (4, "", "a"), (5, " \n\t ", "a"), (6, "one", "a"), (7, "one", None), (7, "one", None),
    (8, "x" * 30_000, "c"), (9, "Ünï code  words\r\nand <|endoftext|> 🙂", "c"), (10, "two words", "b"),
    (11, "\n".join(f"line {i} holds some words of its own" for i in range(400)), "b"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, source, "own", "own", 1) for i, text, source in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string, key string, size int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def root():
    return os.environ["TEST_DATA_DIR"] + "/sf0.001"


@pytest.fixture(scope="session")
def documents(root) -> pd.DataFrame:
    docs = duckdb.sql(f"select * from '{root}/documents.parquet' order by doc_id").df()
    return docs.assign(text=docs.text.where(docs.text.notna(), None))


def words(text):
    return (text or "").encode().lower().split()
