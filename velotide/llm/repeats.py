"""Removes passages that stand in a corpus more than once.

Seeds: of every WINDOW consecutive words the run of ANCHOR words with the
least hash, the leftmost if there are several, is the anchor.  Equal windows
have equal anchors, so a window can only repeat where its anchor does, and
anchors are few.  Extension: the windows in a row that share one anchor form a
stretch.  Equal stretches repeat as a whole; where stretches of one anchor
differ, their windows are compared one by one, which finds exactly how far
each match goes.  Windows that touch join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..session import materialize
from .common import add_from_text, fresh, hash_words, mix, raw_texts, read_table, slices, text_hashes

WINDOW = 35
ANCHOR = 8
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class RunHashes:
    """Hashes of any runs of words, from one pass over the words."""

    def __init__(self, words: np.ndarray):
        self.before = np.append(np.uint64(0), np.cumsum(words * powers(BASE, len(words)), dtype=np.uint64))
        self.shift = powers(INVERSE, len(words) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.before[end] - self.before[start]) * self.shift[start]
        return mix(value + (end - start).astype(np.uint64)).view(np.int64)


def stretches(words: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and content hash of every stretch.

    words: hashes of the words of several texts in a row; ends: where each ends.
    """
    n = len(words) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    hashes, at = RunHashes(words), np.arange(len(words) - ANCHOR + 1)
    least, width, wanted = hashes.of(at, at + ANCHOR), 1, window - ANCHOR + 1
    while width < wanted:  # the leftmost least hash of ever wider runs, and its place
        step = min(width, wanted - width)
        left = least[:-step] <= least[step:]
        least, at = (np.where(left, x[:-step], x[step:]) for x in (least, at))
        width += step
    text = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
    whole = text[:n] == text[window - 1:]  # windows within one text
    new = np.append(True, (at[1:] != at[:-1]) | (text[1:n] != text[:n - 1]))
    start = np.flatnonzero(new & whole)
    stop = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + 1
    return start, stop - start, least[start], hashes.of(start, stop + window - 1)


STRETCH = "k1 long, k2 int, start int, n int, anchor long, content long"


def find_stretches(texts: DataFrame, window: int) -> DataFrame:
    """All stretches of texts with the columns k1, k2 and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                split = [t.split() for t in raw_texts(part.column("text"))]
                ends = np.cumsum([len(ws) for ws in split], dtype=np.int64)
                start, n, anchor, content = stretches(hash_words([w for ws in split for w in ws]), ends, window)
                doc = np.searchsorted(ends, start, "right")
                yield pa.RecordBatch.from_arrays([
                    part.column("k1").take(pa.array(doc)), part.column("k2").take(pa.array(doc)),
                    pa.array((start - np.append(0, ends)[doc]).astype(np.int32)), pa.array(n.astype(np.int32)),
                    pa.array(anchor), pa.array(content)], ["k1", "k2", "start", "n", "anchor", "content"])

    return texts.mapInArrow(run, STRETCH)


def list_windows(texts: DataFrame, window: int) -> DataFrame:
    """The single windows of some stretches: rows of k1, k2, start, anchor,
    copies and the hash of the window.  texts: text and its `parts`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for k1, k2, text, parts in zip(part.column("k1"), part.column("k2"), raw_texts(part.column("text")),
                                               part.column("parts").to_pylist()):
                    hashes = RunHashes(hash_words(text.split()))
                    start, n, anchor, copies = (np.array([p[f] for p in parts]) for f in ("start", "n", "anchor", "copies"))
                    at = np.repeat(start - np.append(0, np.cumsum(n))[:-1], n) + np.arange(n.sum())
                    yield pa.RecordBatch.from_arrays([
                        pa.repeat(k1, len(at)), pa.repeat(k2, len(at)), pa.array(at.astype(np.int32)),
                        pa.array(np.repeat(anchor, n)), pa.array(np.repeat(copies, n)),
                        pa.array(hashes.of(at, at + window))], ["k1", "k2", "start", "anchor", "copies", "content"])

    return texts.mapInArrow(run, "k1 long, k2 int, start int, anchor long, copies long, content long")


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """For each text (by k1, k2) that has any, the spans of words covered by
    windows that also start elsewhere."""
    found = materialize(find_stretches(texts, window), "stretches")
    seeds = found.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1").select("anchor")
    seeded = materialize(found.join(seeds, "anchor", "left_semi"), "seeded-stretches")

    contents = seeded.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("k1", "k2", "start", "n")).alias("first"))
    contents = materialize(contents, "stretch-contents")
    whole = (seeded.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
             .select("k1", "k2", "start", (F.col("start") + F.col("n") + window - 1).alias("end")))

    differing = contents.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1").select("anchor")
    parts = (contents.join(differing, "anchor", "left_semi")
             .groupBy("first.k1", "first.k2")
             .agg(F.collect_list(F.struct("first.start", "first.n", "anchor", "copies")).alias("parts")))
    windows = materialize(list_windows(texts.join(parts, ["k1", "k2"]), window), "windows")
    again = (windows.groupBy("anchor", "content").agg(F.sum("copies").alias("c")).where("c > 1")
             .select("anchor", "content"))
    single = (windows.where("copies = 1").join(again, ["anchor", "content"], "left_semi")
              .select("k1", "k2", "start", (F.col("start") + window).alias("end")))
    return whole.union(single).groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(df: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """df with every passage removed that repeats in the corpus: each word in a
    run of `window` words whose sequence also starts anywhere else.

    The text becomes its kept words joined by single spaces; `n_words` and
    `n_removed` count the words before and the removed ones.  Null and empty
    texts, and texts shorter than the window, lose nothing; null becomes the
    empty text.  Columns of df named n_words or n_removed are replaced.
    """
    k1, k2, spans = (fresh(df, c) for c in ("k1", "k2", "spans"))
    first, second = text_hashes(F.col(f"`{text}`"))
    keyed = df.withColumns({k1: first, k2: second})
    texts = keyed.select(F.col(k1).alias("k1"), F.col(k2).alias("k2"), F.col(f"`{text}`").alias("text"))
    found = repeated_spans(texts, window).toDF(k1, k2, spans)
    joined = keyed.join(found, [k1, k2], "left").select(*df.columns, spans)

    def start():
        def work(rows: pa.RecordBatch) -> list[pa.Array]:
            kept, n_words, n_removed = [], [], []
            for raw, cut in zip(raw_texts(rows.column(text)), rows.column(spans).to_pylist()):
                words = raw.split()
                edge = np.zeros(len(words) + 1, np.int32)
                if cut:
                    np.add.at(edge, [c["start"] for c in cut], 1)
                    np.add.at(edge, [c["end"] for c in cut], -1)
                    stays = np.cumsum(edge[:-1]) == 0
                    left = [words[i] for i in np.flatnonzero(stays).tolist()]
                else:
                    left = words
                kept.append(b" ".join(left).decode())
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
            return [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
        return work

    fields = [T.StructField(text, T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    return add_from_text(joined, text, fields, start).drop(spans)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    left = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
