"""Finds passages that repeat themselves: the same words three times in a row
or more, as loops of a generator, menus or filler text have them.

The longest Lyndon words that start at each place of a text, under an order of
the words and under its reverse, hold the period of every run.  The grouping
phase of Baier's suffix sorter finds them: groups are taken from the highest to
the lowest, and each member joins the piece before it.  Equal Lyndon words side
by side are a run's root, which is then extended both ways.

Only stretches in which every few words return in the same text can hold a
run, so all others are passed over; this changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from .common import add_from_text, hash_ngrams, mix, raw_texts

#: A run has at least so many words, and its period at least so many times.
LEAST, TIMES = 24, 3
#: Every GRAM words within a run return a period earlier or later in it.
GRAM = 8
#: Slots in which returning words are looked for; a shared slot costs time only.
SLOTS = 1 << 22

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_groups(ranks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place, a group that places with the same longest Lyndon word
    share, and the length of that word.  ranks: from 0, without gaps."""
    n, group = len(ranks), list(ranks)
    size = [1] * (max(ranks) + 1)
    members: list[list[int]] = [[] for _ in size]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above = list(range(-1, len(size) - 1)), list(range(1, len(size) + 1))
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    current = len(size) - 1
    while current >= 0:
        joined: dict[tuple[int, int], list[int]] = {}
        for i in members[current]:
            if group[i] != current:
                continue  # has joined others meanwhile
            j = before[i]
            if j >= 0 and group[j] == current:
                continue  # goes with the first of its row
            times, end = 0, i
            while end < n and group[end] == current:
                times, end = times + 1, after[end]
            if end < n:
                before[end] = j
            if j >= 0:
                after[j] = end
                joined.setdefault((group[j], times), []).append(j)
        # The more often the current word follows, the higher the new group.
        for (old, times), places in sorted(joined.items(), reverse=True) if len(joined) > 1 else joined.items():
            new = len(size)
            size.append(size[old] + times * size[current])
            members.append(places)
            for j in places:
                group[j] = new
            up = above[old]
            below.append(old)
            above.append(up)
            above[old], below[up] = new, new
        current = below[current]
    final = np.array(group, np.int64)
    return final, np.array(size, np.int64)[final]


def agreement(words: np.ndarray, a: int, b: int) -> int:
    """How many words agree from the places a and b > a on."""
    done, step = 0, 16
    while (left := len(words) - b - done) > 0:
        step = min(step, left)
        differ = words[a + done:a + done + step] != words[b + done:b + done + step]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = done + step, step * 2
    return done


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a text of word numbers."""
    ranks = np.unique(words, return_inverse=True)[1]
    n, back, found = len(words), words[::-1], set()
    at = np.arange(n)
    for order in (ranks, ranks.max() - ranks):
        group, size = lyndon_groups(order.tolist())
        same = group == np.append(group, -1)[np.minimum(at + size, n)]
        earlier = (at >= size) & (group[at - size] == group)
        for i, period in zip(at[same & ~earlier].tolist(), size[same & ~earlier].tolist()):
            start = i - agreement(back, n - i - period, n - i)
            length = i + period + agreement(words, i, i + period) - start
            if length >= max(LEAST, TIMES * period):
                found.add((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def returning(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
    """The stretches, within one text each, that can hold a run.

    words and text: the number of each word, and of the text that has it.
    """
    if len(words) < LEAST:
        return
    slot = mix(hash_ngrams(words.astype(np.uint64) + np.uint64(1), GRAM) + text[:len(words) - GRAM + 1].astype(np.uint64))
    slot = (slot % np.uint64(SLOTS)).astype(np.int64)
    again = (np.bincount(slot, minlength=SLOTS)[slot] > 1) & (text[:len(slot)] == text[GRAM - 1:])
    edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0, append=0))
    for start, end in edges.reshape(-1, 2).tolist():
        if end + GRAM - 1 - start >= LEAST:
            yield start, end + GRAM - 1


def find_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """df with `runs` and `collapsed`.

    A run is a longest stretch of words with one period that has at least LEAST
    words and TIMES periods; `runs` lists start (word number), length and period
    by start and period.  `collapsed` is the text with each run cut down to its
    first period, its words joined by single spaces.  Null and empty texts have
    no runs and collapse to the empty text.  Rows are judged one by one, so
    repeated rows and ids get equal results.  Columns of df with these names are
    replaced.
    """
    def start():
        def work(rows: pa.RecordBatch) -> list[pa.Array]:
            split = [raw.split() for raw in raw_texts(rows.column(text))]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            begins = np.cumsum(sizes) - sizes
            flat = pa.array(chain.from_iterable(split), pa.large_binary(), size=int(sizes.sum()))
            words = flat.dictionary_encode().indices.to_numpy()
            runs: dict[int, list[tuple[int, int, int]]] = {}
            owner = np.repeat(np.arange(len(split)), sizes)
            for a, b in returning(words, owner):
                doc = int(owner[a])
                found = runs_of(words[a:b])
                runs.setdefault(doc, []).extend((s + a - int(begins[doc]), n, p) for s, n, p in found)
            for doc, found in runs.items():
                stays = np.ones(len(split[doc]), bool)
                for s, n, p in found:
                    stays[s + p:s + n] = False
                split[doc] = [split[doc][i] for i in np.flatnonzero(stays).tolist()]
            listed = [[dict(zip(("start", "length", "period"), run)) for run in runs.get(i, [])] for i in range(len(split))]
            return [pa.array(listed, pa.list_(RUN)), pa.array([b" ".join(ws).decode() for ws in split], pa.string())]
        return work

    run = T.StructType([T.StructField(f.name, T.LongType()) for f in RUN])
    return add_from_text(df, text, [T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())], start)


def describe_runs(found: DataFrame, key: str) -> DataFrame:
    """One row per row of find_runs: how many runs it has, the one with the most
    periods (of equal ones the first, then the one with the shortest period), and
    digests of all runs and of the collapsed text."""
    runs = F.col("runs")
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    line = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = found.select("*", F.when(F.size(runs) > 0, F.aggregate(runs, runs[0], more)).alias("best_run"))
    return best.select(
        key, F.size(runs).cast("long").alias("n_runs"), "best_run.start", "best_run.length", "best_run.period",
        F.expr("1000 * best_run.length div best_run.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
