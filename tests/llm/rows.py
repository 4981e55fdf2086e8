"""Small tables of documents with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = "the of and river stone light under seven birds walked over old bridge toward quiet town where nobody spoke".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(100)) * (rng.random() < 0.2) for _ in range(n))


PASSAGE = prose(99, 70)

TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "one two",
    prose(1, 60),
    prose(1, 60),
    prose(1, 60).upper(),
    prose(1, 60) + " end",
    prose(2, 40) + " " + PASSAGE + " " + prose(3, 40),
    PASSAGE,
    "ä" * 150 + PASSAGE + "ß",
    "ab" * 400,
    prose(4, 9_000),
    "\n".join(["same line here"] * 30),
]
ROWS = [(None if i % 7 == 3 else i, text) for i, text in enumerate(TEXTS)]
ROWS += [ROWS[5], ROWS[5], (5, prose(6, 30)), (None, None)]


def documents(spark, rows=None):
    """The rows as documents, with further columns that clash with results' names."""
    rows = ROWS if rows is None else rows
    schema = "doc_id long, text string, spans string, print long, row string, n_words string"
    return spark.createDataFrame([(i, t, "x", 1, None, "y") for i, t in rows], schema)
