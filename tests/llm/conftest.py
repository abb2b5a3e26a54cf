import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, group_size int"


@pytest.fixture(scope="session")
def documents():
    """Invented rows: copies, near copies, shared passages, and odd ones.

    The last two columns have names that operators use inside.
    """
    r = random.Random(4)
    words = ["".join(r.choice("aeiourstn") for _ in range(r.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(r.choice(words) for _ in range(n))
    lines = lambda n: "\n".join(prose(8) for _ in range(n))
    base, passage = lines(20), lines(4)
    near = base.split(" ")
    near[10] = near[60] = "changed"
    texts = [base, base, base.replace(" ", "  \t"), base.upper(), " ".join(near), passage, lines(6) + "\n" + passage + "\n" + lines(5),
             passage + "\n" + lines(3), prose(3), prose(3), "one two three four", "one two three four", None, "", "   \n", "é" * 5000,
             lines(400), "ab" * 600, "<|endoftext|> x", "\x00́  \U0001F600 it's 12"]
    rows = [(i * 3 + 1, t, "en", "s", len(t or ""), "x", -1) for i, t in enumerate(texts)]
    return rows + [(rows[0][0], *rows[0][1:]), (None, base, None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, documents):
    return spark.createDataFrame(documents, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
