import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


def sentence(rng: random.Random, words: int) -> str:
    """Made-up words, so that texts share nothing by chance."""
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words))


ODD_SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars int, kept string, component_id string, "
              "hub string, first string, found string, n_dropped string, label string")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty and very long texts, repeated rows and clashing column names."""
    rng = random.Random(5)
    long = sentence(rng, 20_000)
    shared = sentence(rng, 60)
    texts = [(1, "A " + shared), (2, "Another text. " + shared + " And more."), (3, None), (4, ""), (5, " \n\t "), (6, long), (7, long),
             (8, "dup row"), (8, "dup row"), (9, "Ünïcödé 語 \U0001f600 text"), (None, "no id " + shared), (10, "12 34 !!"), (11, None), (12, long[:50])]
    rows = [(i, t, None if k % 4 == 0 else "en", None if k % 5 == 0 else "site", None, "x", "y", None, "z", "f", "d", "l") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, ODD_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
