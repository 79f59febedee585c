"""Joins documents whose sets of word n-grams are similar.

MinHash banding proposes: documents that agree in all rows of a band share a
bucket, and the numbers of bands and rows follow from the similarity and
recall asked for.  Full n-gram sets decide: documents linked by buckets are
compared in blocks of bounded size, each pair of documents once.  What leaves
a block are counts and one edge for each document, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import materialize
from .common import fresh, hash_ngrams, hash_words, mix, raw_texts, read_table, slices, text_hashes
from .components import components

WORDS = 5
SIMILARITY = 0.8
#: Share of pairs just at the similarity that banding must propose.
RECALL = 0.9995
#: MinHash values for each document.
MOST_HASHES = 128
#: Documents of a component that one block holds.
BLOCK = 1000
#: N-grams compared at a time.
COLUMNS = 8192


def choose_bands(similarity: float, recall: float, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows a band: as many rows as the recall allows, since each
    row more means fewer dissimilar pairs to verify."""
    for rows in range(most, 0, -1):
        bands = most // rows
        if 1 - (1 - similarity ** rows) ** bands >= recall:
            while bands > 1 and 1 - (1 - similarity ** rows) ** (bands - 1) >= recall:
                bands -= 1
            return bands, rows
    raise ValueError(f"recall {recall} needs more than {most} hashes")


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; a shorter text is one n-gram."""
    words = hash_words(text.split())
    return np.unique(hash_ngrams(words, min(n, len(words)))) if len(words) else words


def signatures(texts: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """For each text with words: `node`, a digest of its n-gram set, and the
    bucket of each band."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [ngram_set(t, n) for t in raw_texts(part.column("text"))]
                some = [i for i, s in enumerate(sets) if len(s)]
                if not some:
                    continue
                buckets = np.empty((len(some), bands), np.int64)
                for k in range(0, len(some), 200):  # a few documents at a time stay in cache
                    group = [sets[i] for i in some[k:k + 200]]
                    grams, starts = np.concatenate(group), np.append(0, np.cumsum([len(s) for s in group]))[:-1]
                    least = np.stack([np.minimum.reduceat((grams ^ s) * np.uint64(0x9E3779B97F4A7C15), starts) for s in seeds])
                    for b in range(bands):
                        buckets[k:k + 200, b] = hash_ngrams(least[b * rows:(b + 1) * rows], rows)[0].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("k1").take(pa.array(some)), part.column("k2").take(pa.array(some)),
                    pa.array([xxhash.xxh3_128_digest(sets[i].tobytes()) for i in some], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * bands, pa.int32()), pa.array(buckets.ravel())),
                ], ["k1", "k2", "node", "buckets"])

    return texts.mapInArrow(run, "k1 long, k2 int, node binary, buckets array<long>")


def with_ngrams(texts: DataFrame, n: int) -> DataFrame:
    """The n-gram set of each text as `grams`, in place of the text."""
    keep = [c for c in texts.columns if c != "text"]
    schema = texts.select(*keep, F.lit(b"").alias("grams")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams = pa.array([ngram_set(t, n).tobytes() for t in raw_texts(part.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + [grams], schema.names)

    return texts.mapInArrow(run, schema)


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets have at least the Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    grams, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), (count > 1)[column]
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has @ has.T
    common = common.astype(np.float64)
    links = common >= similarity * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(links, False)
    return links


def compare_blocks(members: DataFrame, similarity: float) -> DataFrame:
    """For each member of a block pair (root, low, high): how many documents
    it links to, and the least member it is connected with."""
    def compare(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        links = linked([np.frombuffer(r["grams"], np.uint64) for r in rows], similarity)
        if rows[0]["low"] != rows[0]["high"]:  # pairs within one block are compared elsewhere
            block = np.array([r["block"] for r in rows])
            links &= block[:, None] != block
        least = np.arange(len(rows))
        while True:
            near = np.minimum(least, np.where(links, least, len(rows)).min(1))
            near = near[near]
            if (near == least).all():
                return links @ np.array([r["copies"] for r in rows]), least
            least = near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        for _, group in groupby(rows, key=lambda r: (r["root"], r["low"], r["high"])):
            group = sorted(group, key=lambda r: r["node"])
            links, least = compare(group)
            yield pa.RecordBatch.from_arrays([
                pa.array([r["node"] for r in group], pa.binary()), pa.array(links.astype(np.int64)),
                pa.array([group[i]["node"] for i in least.tolist()], pa.binary())], ["node", "links", "least"])

    keys = ["root", "low", "high"]
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "node binary, links long, least binary")


def similar_sets(texts: DataFrame, n: int, similarity: float, recall: float) -> DataFrame:
    """For each text (by k1, k2) with words: its class and its links."""
    signed = materialize(signatures(texts, n, *choose_bands(similarity, recall)), "signatures")
    nodes = materialize(signed.groupBy("node").agg(
        F.count("*").alias("copies"), F.min(F.struct("k1", "k2")).alias("text"), F.min("buckets").alias("buckets")), "ngram-sets")

    # Documents of a bucket hang on its least member; that keeps them in one component.
    placed = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    hubs = placed.groupBy("band", "bucket").agg(F.min("node").alias("hub"), F.count("*").alias("c")).where("c > 1").drop("c")
    proposed = components(placed.join(hubs, ["band", "bucket"]).select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())
    proposed = materialize(proposed, "proposed")

    blocks = proposed.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (proposed.join(blocks, "root").join(nodes, "node")
               .select("root", "node", "copies", "blocks", "text.k1", "text.k2",
                       F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")))
    single = texts.dropDuplicates(["k1", "k2"])
    members = with_ngrams(single.join(members, ["k1", "k2"]).drop("k1", "k2"), n)
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("root", "node", "copies", "block", "grams",
                             F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    compared = materialize(compare_blocks(members, similarity), "compared")

    classes = components(compared.select(F.col("node").alias("a"), F.col("least").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = (nodes.select("node", "copies").join(links, "node", "left").join(classes, "node", "left")
             .select("node", F.coalesce("root", "node").alias("class"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return signed.select("k1", "k2", "node").distinct().join(found, "node").drop("node")


def join_similar(df: DataFrame, text: str = "text", key: str = "doc_id", n: int = WORDS,
                 similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """df with `class_id` and `n_links`.

    Documents that links connect share a class, named by its least key;
    n_links counts the other documents whose n-gram sets have at least the
    similarity, exact copies included.  A text of fewer than n words is one
    n-gram.  Null and empty texts link to nothing and name a class of their
    own by their key.  Columns of df with these names are replaced.
    """
    k1, k2, group, least = (fresh(df, c) for c in ("k1", "k2", "class", "least"))
    first, second = text_hashes(F.col(f"`{text}`"))
    columns = [c for c in df.columns if c.lower() not in ("class_id", "n_links")]
    keyed = df.select(*columns, first.alias(k1), second.alias(k2))
    texts = keyed.select(F.col(k1).alias("k1"), F.col(k2).alias("k2"), F.col(f"`{text}`").alias("text"))
    found = materialize(similar_sets(texts, n, similarity, recall), "similar").toDF(k1, k2, group, "n_links")
    names = (keyed.select(k1, k2, F.col(f"`{key}`").alias(least)).join(found, [k1, k2])
             .groupBy(group).agg(F.min(least).alias("class_id")))
    named = found.join(names, group).drop(group)
    return keyed.join(named, [k1, k2], "left").select(
        *columns, F.coalesce("class_id", F.col(f"`{key}`")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The document with the least key of every class of similar documents.

    Of rows that share this key, one stays; rows with a null key stay only if
    their class has no other.
    """
    joined = join_similar(df, text, key)
    nth = fresh(joined, "nth")
    first = joined.where(F.col(f"`{key}`").eqNullSafe(F.col("class_id")))
    alone = Window.partitionBy("class_id", F.when(F.col("class_id").isNull(), F.xxhash64(text))).orderBy(F.xxhash64(text))
    return first.withColumn(nth, F.row_number().over(alone)).where(F.col(nth) == 1).select(*df.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of near copies of every document."""
    return join_similar(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
