"""Operators over whole texts against brute-force versions."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from velotide.llm import decontaminate, licence_texts, licences, lines, quality, repeats, similar


def words_of(text):
    return (text or "").encode().split()


def test_repeats(corpus, texts):
    window, starts = 35, Counter()
    for _, text in texts:
        w = words_of(text)
        starts.update(tuple(w[i:i + window]) for i in range(len(w) - window + 1))
    expected = Counter()
    for key, text in texts:
        w = words_of(text)
        cut = {j for i in range(len(w) - window + 1) if starts[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        expected[key, len(w), len(cut), b" ".join(x for i, x in enumerate(w) if i not in cut).decode()] += 1
    got = repeats.remove_repeats(corpus)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()) == expected
    assert set(got.columns) == {*corpus.columns, "n_removed"}
    assert repeats.remove_repeats(corpus.where(F.lit(False))).count() == 0


def similar_pairs(texts):
    sets = []
    for _, text in texts:
        w = words_of(text)
        n = min(5, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    return [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b) - 1e-9] for i, a in enumerate(sets)]


def test_similar_documents(corpus, texts, monkeypatch):
    links = similar_pairs(texts)
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in near)]) for i, near in enumerate(links)]
    least = defaultdict(list)
    for g, (key, _) in zip(group, texts):
        least[g] += [key] if key is not None else []
    expected = Counter((key, text, min(least[g], default=None), len(near))
                       for g, (key, text), near in zip(group, texts, links))
    for block in (similar.BLOCK, 3):  # in one block, and in pairs of small ones
        monkeypatch.setattr(similar, "BLOCK", block)
        got = similar.join_similar(corpus).collect()
        assert Counter((r.doc_id, r.text, r.class_id, r.n_links) for r in got) == expected
    kept = similar.one_of_each(corpus).collect()
    assert len({r.doc_id for r in kept}) == len(kept)
    assert {r.doc_id for r in kept if r.text and r.text.split()} == {min(v) for g, v in least.items() if words_of(texts[g][1])}
    assert similar.join_similar(corpus.where(F.lit(False))).count() == 0


def test_bands_reach_the_recall():
    bands, rows = similar.choose_bands(0.8, 0.9995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9995 and bands * rows <= similar.MOST_HASHES


def test_python_gets_few_megabytes_at_a_time(spark):
    from velotide.session import bound_python_batches

    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    bound_python_batches(spark)
    rows = spark.range(0, 20, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    assert max(r.n for r in rows.mapInArrow(count, "n long").collect()) < 10


def test_benchmark_passages(corpus, texts, spark, monkeypatch):
    source = next(t for k, t in texts if k == 30).split()
    items = [(1, " ".join(source[50:80]).upper().replace("É", "é")), (2, "日本"), (3, None), (4, "..."), (None, " ".join(source[:13])),
             (5, " ".join(source[70:95])), (5, " ".join(source[70:95]))]
    bench = spark.createDataFrame(items, "item_id int, text string")
    patterns = defaultdict(set)
    for name, text in items:
        w = decontaminate.folded_words((text or "").encode())
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            patterns[tuple(w[i:i + n])] |= {str(name)} if name is not None else set()
    expected = Counter()
    for key, text in texts:
        w = decontaminate.folded_words((text or "").encode())
        hit, names = set(), set()
        for n in {len(p) for p in patterns}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in patterns:
                    hit |= {*range(i, i + n)}
                    names |= patterns[tuple(w[i:i + n])]
        expected[key, len(w), len(hit), tuple(sorted(names)), len(hit) > 0 and 20 * len(hit) >= len(w)] += 1
    for size in (decontaminate.INDEX_BYTES, 100):  # one search index, and several
        monkeypatch.setattr(decontaminate, "INDEX_BYTES", size)
        got = decontaminate.find_benchmark(corpus, bench).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in got) == expected
    assert not decontaminate.find_benchmark(corpus, bench.where(F.lit(False))).where("contaminated or n_hit > 0").count()


def test_quality_counts(corpus, texts, spark):
    trusted = spark.createDataFrame([(i,) for i in (1, 2, 2, None, 999)], "doc_id long")
    expected = Counter()
    for key, text in texts:
        w, text = [x.decode() for x in words_of(text)], text or ""
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for j in range(i, i + 3)}
        full = [x for x in text.split("\n") if x.encode().split()]
        expected[key, len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(full) - len(set(full)),
                 len(repeated), len(w) < 50 or 2 * len(repeated) > len(w)] += 1
    got = quality.judge_quality(corpus, trusted)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in got.collect()) == expected
    assert got.where("kept and base_failed or kept is null").count() == 0


def test_quality_tells_held_out_documents_apart(spark):
    # Made-up text: plain words in good documents, decorated words in bad ones.
    plain = " ".join(f"word{i % 97} of the" for i in range(0, 7000, 7))
    rows = [(i, " ".join(plain.split()[i:i + 90])) for i in range(200)]
    rows += [(1000 + i, " ".join(w + "!!" for w in plain.split()[i * 7:i * 7 + 90])) for i in range(60)]
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), spark.range(0, 200, 2).toDF("doc_id"))
    scores = {r.doc_id: r.score for r in got.collect()}
    assert min(v for k, v in scores.items() if k < 1000 and k % 2) > max(v for k, v in scores.items() if k >= 1000)


def test_quality_keeps_good_texts_with_many_unlabelled_copies(spark):
    # Made-up text: all documents are drawn from the same words, so all are as good.
    rng = random.Random(3)
    words = [f"word{i}" for i in range(3000)]
    docs = [[" ".join(rng.choice(words) for _ in range(12)) for _ in range(10)] for _ in range(302)]
    exact, near = docs[300], docs[301]
    docs += [exact] * 100 + [[*near, f"Shared by reader {i}"] for i in range(100)]
    got = quality.judge_quality(spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(docs)], "doc_id long, text string"),
                                spark.range(0, 300, 2).toDF("doc_id"))
    assert got.where("doc_id >= 300 and not kept").count() == 0


def test_boilerplate_lines(spark):
    body = "A long enough line that only document {} has, so that it outweighs the rest of its text by far."
    rows = [(i, f"site{i}", f" Share this page \n\n{body.format(i)}\nOn eight sites" if i < 8 else f"Share this page\n\n{body.format(i)}") for i in range(12)]
    rows += [(20, "site1", "Share this page"), (21, None, None), (22, None, ""), (None, None, "Share this page\n" + body.format("x"))]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in lines.remove_boilerplate(
        spark.createDataFrame(rows, "doc_id int, source string, text string")).collect()}
    assert got[3] == (f"\n{body.format(3)}\nOn eight sites", 1) and got[9] == (f"\n{body.format(9)}", 1)
    assert got[20] == ("", 1) and got[21] == (None, 0) and got[22] == ("", 0) and got[None] == (body.format("x"), 1)


def brute_boilerplate(rows, limit=10):
    """Rows of site and text without the lines on so many sites; copies of a text count for one."""
    site_of, sites = {}, defaultdict(set)
    for site, text in rows:
        if site is not None and text is not None:
            site_of[text] = min(site, site_of.get(text, site))
    for text, site in site_of.items():
        for line in text.split("\n"):
            sites[line.strip(" ")].add(site)
    gone = lambda line: line.encode().split() and len(sites[line.strip(" ")]) >= limit
    return Counter((site, text if text is None else "\n".join(x for x in text.split("\n") if not gone(x))) for site, text in rows)


def test_boilerplate_equals_a_count_of_all_lines(spark, corpus):
    rng = random.Random(6)
    pool = [f"Line {i}" for i in range(60)]
    rows = [(f"site{rng.randrange(25):02d}", "\n".join([f"Own {i}"] * (i % 3 > 0) + [pool[min(59, int(rng.expovariate(0.1)))] for _ in range(rng.randint(1, 6))]))
            for i in range(500)]
    rows += [(f"site{i:02d}", "\n".join(f"Line {j} of a copied article" for j in range(12))) for i in range(20)]
    rows += [(f"stub{i}", f"Page {i}\n We use cookies ") for i in range(60)]  # pages that are mostly notice
    rows += [(None, "Page\nWe use cookies"), ("site01", None), ("site02", ""), ("site03", "\n \t\n")]
    got = lines.remove_boilerplate(spark.createDataFrame(rows, "source string, text string"))
    assert Counter((r.source, r.text) for r in got.collect()) == brute_boilerplate(rows)
    assert got.where("source like 'stub%' and text like '%cookies%'").count() == 0
    got = lines.remove_boilerplate(corpus)
    assert Counter((r.source, r.text) for r in got.collect()) == brute_boilerplate([(r.source, r.text) for r in corpus.collect()])
    assert got.columns == [*corpus.columns, "n_removed_lines"]


def test_tables_without_rows_or_words(spark, corpus):
    trusted = spark.range(5).toDF("doc_id")
    blank = spark.createDataFrame([(1, "", "x"), (2, None, None), (2, " \n", "x")], "doc_id long, text string, source string")
    for docs, n in ((corpus.where(F.lit(False)), 0), (blank, 3)):
        judged = quality.judge_quality(docs, trusted)
        assert judged.count() == n and judged.where("kept or not base_failed").count() == 0
        assert lines.remove_boilerplate(docs).where("n_removed_lines = 0").count() == n
        assert licences.scan_licences(docs).where("licence is null").count() == n


def test_licences(spark):
    mit = licences.LICENCE_TEXTS[0][1]
    rows = [(1, "Copyright (c) 2020 A. Person. All rights reserved.\n\n" + mit.replace("sublicense", "sub-licence").upper()),
            (2, "Some text.\nReleased under the M.I.T. licence!\nlicensed under cc by-nc 4.0"), (3, mit + " And more."), (4, None), (5, "")]
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(
        spark.createDataFrame(rows + rows[:1], "doc_id int, text string")).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["CC-BY-NC-4.0"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_whole_licences_and_standard_headers(spark):
    known = {name: body for name, body in reversed(licence_texts.LICENCE_TEXTS) if len(body) > 500}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0", "BSD-3-Clause"} <= set(known)
    apart = {name: re.sub(r"(?m)^(.*Copyright \(C\).*)$", r"\n\1\n", known[name]) for name in ("Apache-2.0", "GPL-3.0-only", "MPL-2.0")}
    rewrapped = {name: "\n\n".join(" ".join(x.split()) for x in re.split(r"\n\s*\n", body)) for name, body in apart.items()}
    bsd = known["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor")
    rows = [(name, body) for name, body in [*known.items(), *rewrapped.items()]]
    rows += [("BSD-3-Clause", re.sub(r"(?m)^\d\.", mark, bsd)) for mark in "*-"]
    got = licences.scan_licences(spark.createDataFrame(rows, "name string, text string")).collect()
    assert [r.name for r in got if r.licence != r.name] == []
    headers = [("Apache-2.0", '# Copyright 2020 A. Person\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'),
               ("GPL-3.0-or-later", " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as"
                " published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n *\n * More.")]
    got = licences.scan_licences(spark.createDataFrame(headers, "name string, text string")).collect()
    assert all(r.notices == [r.name] and r.licence is None for r in got)
