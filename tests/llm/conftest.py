import datetime

import pytest

# Invented rows for the tests: odd texts that every operator must take.
LONG = "alpha beta gamma delta " * 20_000
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "a b"), (6, "x" * 200_000), (7, LONG),
    (8, "same text here, all of it"), (9, "same text here, all of it"), (10, "\n\n\n"),
    (11, "été \xa0 中文 ٣ \U0001f600 <|endoftext|> é"), (12, "A  double  space \n end "),
    (None, "a row without an id"), (None, None), (13, "twice"), (13, "twice"), (13, "other"),
]


@pytest.fixture()
def documents(spark):
    """A function that makes a documents table with columns the operators do not expect."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, 0.5, "x", datetime.date(2020, 1, 1), None) for i, t in rows],
            "doc_id long, text string, score double, label string, version date, words long")

    return make
