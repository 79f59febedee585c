import random

import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up texts: near copies, exact copies, shared passages, a periodic
    text, odd characters, null and empty texts, repeated and null ids, and
    columns named like those that operators use inside or add."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    base = [rng.choice(words) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 200))) for _ in range(30)]
    for i in range(12):
        near = list(base)
        near[rng.randrange(300)] = f"edit{i}"
        texts.append(" ".join(near))
    texts += [texts[0], texts[30], texts[30], "  " + "one two " * 60, " ".join(base[100:150] + words[:40]), None, "", " \n\t ", "日本 \x00🎉\n\n x"]
    rows = [(i, t, f"site{i % 12}", 0, "k", 1) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[5], None, 0, "k", 1), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, k1 int, node string, n_words int")


@pytest.fixture(scope="session")
def texts(corpus):
    return [(r.doc_id, r.text) for r in corpus.collect()]
