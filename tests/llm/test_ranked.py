"""Ranked search against scores of every document."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from velotide.llm import ranked


def terms(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def brute_search(docs, items, k=20):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    n_docs, n_words = sum(map(bool, (c for _, c in counts))), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for key, count in counts:
            m = 75 + 25 * count.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * count[t] // (1000 * count[t] + 12 * m))
                        for t in terms(text))
            if score > 0:
                scores.append((-score, key))
        for rank, (score, key) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, key, -score


def made_up(rng, n):
    words = [f"{'ÄéXy'[i % 4]}{i}" for i in range(300)]
    return " ".join(words[min(299, int(rng.expovariate(0.02)))] + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))


def test_search(spark, monkeypatch):
    rng = random.Random(4)
    texts = [made_up(rng, rng.randint(1, 120)) for _ in range(900)]
    texts += [texts[0]] * 60 + [made_up(rng, 30000), None, "", "?! \x00", " " + texts[1]]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    items = [(i, made_up(rng, rng.randint(1, 60)) if i % 5 else texts[i]) for i in range(25)]
    expected = set(brute_search(docs, items))
    df = spark.createDataFrame([(7, *d, "x") for d in docs], "shard int, doc_id long, text string, term string")
    rows = [*items, items[3], (90, None), (91, "..."), (92, "unknown")]
    for shard_bytes, block in ((ranked.SHARD_BYTES, ranked.BLOCK), (20000, 4)):
        monkeypatch.setattr(ranked, "SHARD_BYTES", shard_bytes)
        monkeypatch.setattr(ranked, "BLOCK", block)
        got = ranked.search(ranked.build_index(df), spark.createDataFrame(rows, "item_id int, text string")).collect()
        assert len(got) == len(expected) and {(r.item_id, r["rank"], r.doc_id, r.score) for r in got} == expected


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a"), (1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "b A"), (None, "a")], "item_id string, text string")
    none = F.lit(False)
    index = ranked.build_index(docs)
    assert [r.doc_id for r in ranked.search(index, items.where("item_id = 'x'")).orderBy("rank").collect()] == [1, 1, None]
    assert ranked.search(index, items).where("item_id is null").count() == 3
    assert ranked.search(index, items.where(none)).count() == 0
    assert ranked.search(ranked.build_index(docs.where(none)), items).count() == 0
