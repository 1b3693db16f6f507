import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size string, row string, id string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) rows; its extra columns have names that operators use themselves."""

    def make(rows):
        full = [(i, t, "en", None if i is None or i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), "k", "s", "r", "i") for i, t in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def corpus():
    """Invented rows: plain texts, copies, near copies, shared passages, and odd ones."""
    rng = random.Random(4)
    words = [f"w{n}é" if n % 9 == 0 else f"word{n}" for n in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(rng.randrange(1, 200))) for i in range(1, 60)]
    passage = text(70)
    for i in range(60, 75):
        rows.append((i, f"{text(rng.randrange(0, 30))} {passage}\n{text(rng.randrange(0, 30))}"))
    for i in range(75, 100):
        source = rng.choice(rows[:75])[1].split(" ")
        for _ in range(rng.randrange(0, 3)):
            source[rng.randrange(len(source))] = rng.choice(words)
        rows.append((i, " ".join(source)))
    rows += [(100, None), (101, ""), (102, " \n\t "), (103, "one"), (104, "one"), (105, text(30_000)), (106, "a b " * 40)]
    return [*rows, rows[3], rows[3], (None, "no id at all"), (None, None)]
