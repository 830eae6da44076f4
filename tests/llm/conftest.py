"""Small document tables for the corpus operators.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, row string"


def _words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, repeats and columns whose names operators use themselves."""
    passage = _words(1, 40)
    texts = [
        None, "", " \n ", "one", passage, passage, _words(2, 90) + " " + passage, _words(3, 90) + " " + passage + ".",
        _words(4, 300), _words(4, 300) + " more", _words(5, 9000), "ab" * 4000, "é ü\n" * 200,
        "write to jo.doe@mail.example.org or +1 (555) 010-0199 from 10.0.0.1",
    ]
    rows = [(k, t, "xx" if k % 2 else None, "s", None if t is None else len(t), "f", "r") for k, t in enumerate(texts)]
    rows += [rows[4], (None, "no id", None, None, 5, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def many_docs(spark):
    """Texts put together from a few strings, so that passages of many lengths repeat."""
    draw = random.Random(3)
    pool = ["".join(draw.choice("ab cdé") for _ in range(n)) for n in (40, 70, 99, 100, 101, 130, 260)]
    texts = ["".join(draw.choice([*pool, "x", "ab" * 90, "\0" * 50]) for _ in range(draw.randint(0, 9))) for _ in range(200)]
    return spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4)
