"""Small documents for tests, odd ones included, and tables made of them."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed):
    pick = random.Random(seed)
    return [pick.choice("river stone cloud lamp garden paper window copper".split()) + str(pick.randrange(60)) for _ in range(n)]


def documents(spark, texts):
    """One document per text, numbered from 0."""
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# Null, empty, blank, one word, repeated rows, a long text, and letters beyond ASCII.
ODD_TEXTS = [None, "", " \n\t ", "Word", "same text here twice", "same text here twice", "été Ünï 日本 " * 3,
             " ".join(words(30_000, 1))]
