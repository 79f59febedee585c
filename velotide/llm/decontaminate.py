"""Benchmark passages in documents, by a Wu-Manber search over words.

Every run of WINDOW consecutive words of a benchmark item is a pattern; an
item with fewer words is one pattern.  A table of shifts, indexed by the last
two words under the search position, skips places where no pattern can end;
where the shift is zero, the patterns that end in these two words are
compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from .common import add_from_text, fresh, raw_texts, read_table

WINDOW = 13
#: A document is contaminated from one hit word in so many.
HIT_SHARE = 20
#: Item text that one search index holds; larger benchmarks take several passes.
INDEX_BYTES = 32 << 20
#: Words that one search position covers.
LANE = 512

#: Lower-cases A to Z and turns every ASCII character but letters and digits into a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def folded_words(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class PatternSet:
    """Patterns of one length with their shift table."""

    def __init__(self, patterns: dict[tuple[int, ...], list[int]], n_words: int):
        self.rows = np.array(sorted(patterns, key=lambda p: p[-2:]), np.int32)
        self.owners = [patterns[tuple(r)] for r in self.rows.tolist()]
        self.length, self.n_words = self.rows.shape[1], n_words
        self.block = min(2, self.length)
        reach = self.length - self.block + 1
        blocks = np.stack([self.key(self.rows, j) for j in range(self.block - 1, self.length)])
        self.keys = np.unique(blocks)
        self.shifts = np.full(len(self.keys) + 1, reach, np.int32)
        for j, column in enumerate(blocks):
            np.minimum.at(self.shifts, np.searchsorted(self.keys, column), reach - 1 - j)
        suffix = blocks[-1]  # rows are in its order
        self.first, self.last = (np.searchsorted(suffix, self.keys, side) for side in ("left", "right"))

    def key(self, words: np.ndarray, at) -> np.ndarray:
        """The block that ends at a position: its last words as one number."""
        last = words[..., at].astype(np.int64)
        return last if self.block == 1 else words[..., at - 1].astype(np.int64) * self.n_words + last

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """End position and pattern of every occurrence."""
        at = np.arange(self.length - 1, len(words), LANE)
        limit = np.minimum(at + LANE, len(words))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(at):
            key = self.key(words, at)
            slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            slot[self.keys[slot] != key] = len(self.keys)
            shift = self.shifts[slot]
            if (end := at[shift == 0]).size:
                entry = slot[shift == 0]
                pattern, stop = self.first[entry], self.last[entry]
                while len(end):
                    same = (words[end[:, None] + np.arange(1 - self.length, 1)] == self.rows[pattern]).all(1)
                    found.append((end[same], pattern[same]))
                    more = pattern + 1 < stop
                    end, pattern, stop = end[more], pattern[more] + 1, stop[more]
            at = at + np.maximum(shift, 1)
            at, limit = at[at < limit], limit[at < limit]
        return tuple(np.concatenate(x) for x in zip(*found))


class ItemIndex:
    """Search tables for a bounded set of benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        by_length: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for i, (_, text) in enumerate(items):
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in folded_words(text)]
            size = min(WINDOW, len(words))
            for k in range(len(words) - size + 1 if size else 0):
                owners = by_length.setdefault(size, {}).setdefault(tuple(words[k:k + size]), [])
                if owners[-1:] != [i]:
                    owners.append(i)
        self.sets = [PatternSet(p, len(self.vocabulary) + 1) for p in by_length.values()]

    def search(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, set[str]]]:
        """For each text, which words are hit, and the names of the items found."""
        split = [folded_words(t) for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        known = self.vocabulary.get
        # A 0, which no pattern has, stands for other words and between texts.
        words = np.fromiter((known(w, 0) for ws in split for w in (*ws, b"")), np.int32, sizes.sum() + len(split))
        ends = np.cumsum(sizes + 1)
        edge = np.zeros(len(words) + 1, np.int32)
        names: dict[int, set[str]] = {}
        for patterns in self.sets:
            end, pattern = patterns.find(words)
            np.add.at(edge, end - patterns.length + 1, 1)
            np.add.at(edge, end + 1, -1)
            for doc, p in zip(np.searchsorted(ends, end, "right").tolist(), pattern.tolist()):
                names.setdefault(doc, set()).update(self.names[i] for i in patterns.owners[p] if self.names[i] is not None)
        hit = np.cumsum(edge[:-1]) > 0
        for i, (size, end) in enumerate(zip(sizes.tolist(), ends.tolist())):
            yield hit[end - size - 1:end - 1], names.get(i, set())


def item_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark in blocks of at most INDEX_BYTES of text (or one item)."""
    block, size = [], 0
    for name, value in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        raw = (value or "").encode()
        if block and size + len(raw) > INDEX_BYTES:
            yield block
            block, size = [], 0
        block.append((name, raw))
        size += len(raw)
    yield block


def find_benchmark(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text") -> DataFrame:
    """df with `n_words`, `n_hit` (words inside a benchmark passage), `items`
    (ids found, as sorted strings) and `contaminated`.

    A null or empty text has no words and is clean.  Items without words are
    never found; items with a null id count as hits but are not listed.
    Columns of df with these names are replaced.
    """
    spark, hits = df.sparkSession, fresh(df, "hits")
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
              T.StructField("items", T.ArrayType(T.StringType())), T.StructField(hits, T.BinaryType())]
    for nth, block in enumerate(item_blocks(benchmark, item, item_text)):
        index = spark.sparkContext.broadcast(ItemIndex(block))

        def start(index=index, earlier=nth > 0):
            def work(rows: pa.RecordBatch) -> list[pa.Array]:
                before = zip(rows.column(hits).to_pylist(), rows.column("items").to_pylist()) if earlier else repeat((b"", []))
                n_words, n_hit, names, bits = [], [], [], []
                for (hit, items), (old, old_items) in zip(index.value.search(raw_texts(rows.column(text))), before):
                    if old:
                        hit = hit | np.unpackbits(np.frombuffer(old, np.uint8), count=len(hit)).astype(bool)
                    n_words.append(len(hit))
                    n_hit.append(int(hit.sum()))
                    names.append(sorted({*items, *old_items}))
                    bits.append(np.packbits(hit).tobytes() if n_hit[-1] else b"")
                return [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                        pa.array(names, pa.list_(pa.string())), pa.array(bits, pa.binary())]
            return work

        df = add_from_text(df, text, fields, start)
    return df.drop(hits).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
