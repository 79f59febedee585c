"""URL rules and shards."""

import fnmatch
import random
from collections import defaultdict

import numpy as np

from velotide.llm.shards import assign_shards, minimax_cuts
from velotide.llm.urls import SITE_RULES, SPAM_GLOBS, GlobAutomaton, filter_urls


def test_globs_match_as_one_by_one():
    rng = random.Random(3)
    globs = ["".join(rng.choice(["a", "b", "?", "**", "ab"]) for _ in range(rng.randint(0, 9))) for _ in range(60)]
    texts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 12))) for _ in range(500)]
    expected = [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]
    assert (GlobAutomaton(globs).match([t.encode() for t in texts]) == np.array(expected)).all()
    stars = GlobAutomaton(["*.org/**", "**/x", "a?c"]).match([b".a.org/", b".a/b.org/", b"/x", b"a/c", b"abc"])
    assert stars.tolist() == [[True, False, False], [False] * 3, [False, True, False], [False] * 3, [False, False, True]]


def test_url_verdicts(spark):
    cases = {  # address: host, path, rule, verdict
        "http://A.Example.ORG/es/1?x=/en/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com?u=http://y.org/": ("x.com", "", None, "allow"),
        "http://spam-farm.net/a.org/": ("spam-farm.net", "/a.org/", None, "block"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    df = spark.createDataFrame([(u, "old") for u in cases], "url string, matched string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(df, SITE_RULES, SPAM_GLOBS).collect()}
    assert got == cases


def test_cuts_are_minimax():
    rng = random.Random(1)
    for _ in range(200):
        sizes, shards = [rng.randint(0, 9) for _ in range(rng.randint(1, 9))], rng.randint(1, 4)
        best = {0: 0}
        least = [[float("inf")] * (len(sizes) + 1) for _ in range(shards + 1)]
        least[0][0] = 0
        for k in range(1, shards + 1):
            for end in range(len(sizes) + 1):
                least[k][end] = min(max(least[k - 1][start], sum(sizes[start:end])) for start in range(end + 1))
        cuts = minimax_cuts(np.array(sizes), shards)
        assert len(cuts) <= shards and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:] + [len(sizes)])) == least[shards][-1]


def test_shards(corpus):
    rows = assign_shards(corpus, 5).collect()
    slots, places = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        places[r.text or ""].add(r.shard)
        assert r["size"] == len((r.text or "").encode()) + 16
    assert len(rows) == corpus.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values()) and set(slots) <= set(range(5))
    assert assign_shards(corpus.where("false"), 5).count() == 0
