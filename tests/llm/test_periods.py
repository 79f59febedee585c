"""Runs of repeated words against a search through all periods and places."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from velotide.llm import periods


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(24, 3 * q):
                found.setdefault((start, i - start + q), q)  # the smallest period of the stretch
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def random_words(rng):
    letters = [f"w{i}" for i in range(rng.choice([1, 2, 3, 40]))]
    words = []
    while len(words) < 150:
        root = [rng.choice(letters) for _ in range(rng.randint(1, 12))]
        words += root * rng.choice([1, 1, 2, 3, 5, 20]) + root[:rng.randrange(len(root))]
    return words


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(300):
        ranks = np.unique([rng.randrange(3) for _ in range(rng.randint(1, 30))], return_inverse=True)[1].tolist()
        group, size = periods.lyndon_groups(ranks)
        longest = [max(k for k in range(1, len(ranks) - i + 1) if all(ranks[i:i + k] < ranks[j:i + k] for j in range(i + 1, i + k)))
                   for i in range(len(ranks))]
        assert size.tolist() == longest
        words = [tuple(ranks[i:i + k]) for i, k in enumerate(longest)]
        assert len({*zip(group.tolist(), words)}) == len({*words}) == len({*group.tolist()})


def test_runs(spark):
    rng = random.Random(2)
    texts = [random_words(rng) for _ in range(150)]
    rows = [(i, " \n".join(ws), 7) for i, ws in enumerate(texts)]
    long = (["a", "b", "é"] * 9000 + [f"x{i % 991}" for i in range(9000)])
    rows += [rows[0], (None, " ".join(long), 7), (900, None, None), (901, "", 7), (902, " \t\n", 7), (903, "a " * 23, 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    expected = Counter()
    for key, text, _ in rows:
        words = (text or "").split()
        runs = brute_runs(words) if key is not None else [(0, 27000, 3), (27000, 9000, 991)]
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        expected[key, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    found = periods.find_runs(df)
    assert Counter((r.doc_id, tuple(map(tuple, r["runs"])), r.collapsed) for r in found.collect()) == expected
    assert periods.find_runs(df.where(F.lit(False))).count() == 0
    described = {r.doc_id: r for r in periods.describe_runs(found, "doc_id").collect()}
    for key, runs, _ in expected:
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        r = described[key]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
