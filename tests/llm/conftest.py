import random

import pytest

WORDS = "the of and stone slab order ship día über naïve 石 cut polish edge crate truck yard Saw saw".split()


def made_up_text(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and blank texts, exact and near
    copies, a very long text, and columns whose names the operators use."""
    base = made_up_text(1, 120)
    shared = "This line stands in many documents, word for word."
    texts = [
        None, "", " \t\n ", "one", "one", base, base, base.replace("the", "THE", 1), base + " more words here",
        made_up_text(2, 30000), made_up_text(3, 60) + "\n" + shared, "\n\n", "1234 5678 !!", "a\x00b c",
        *[f"{made_up_text(10 + i, 20)}\n  {shared.upper()} \n{made_up_text(30 + i, 55)}" for i in range(7)],
        *[made_up_text(50 + i, 10) + " " + made_up_text(99, 70) + " " + made_up_text(60 + i, 10) for i in range(5)],
    ]
    rows = [(i * 7 % 64, t, [None, "a", "b"][i % 3], ["en", None, "de"][i % 3], i, "x", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, component int, word string, size int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
