import re

import pytest

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with NULLs, empty, repeated and long texts, and columns named like working columns."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, base, "en", "a"), (1, base, "en", "a"), (2, base, "en", "b"), (3, base + " more", "en", None),
        (4, "", "en", "a"), (5, None, "de", "a"), (None, None, None, None), (None, "ein Satz ohne Nummer", "de", "b"),
        (6, "one two", None, "b"), (7, "x" * 3000, "en", "a"), (8, "same words here " * 3000, "en", "c"),
        (9, " \n\t ", "de", "c"), (10, "12 34   56", "de", "c"), (11, "das ist ein kleiner Text und noch mehr Worte dazu ja", "de", "b"),
    ]
    rows = [(*r, 1, 2.0, "s") for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, score double, doc string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
