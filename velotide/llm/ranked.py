"""Ranked search for the documents that share the most telling words with a query.

The index is cut into shards of documents.  For each term a shard has a list of
the documents that hold it, packed in blocks, and for each block the most that
it can add to a score.  A search takes a shard's lists from the highest bound
down (Block-Max MaxScore): once the lists that are left cannot lift a document
among the best by themselves, only documents found so far are looked up in
them, and only in blocks whose bound can still make a difference; all other
blocks stay packed.  The best of all shards are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ..session import materialize
from .common import read_table, slices
from .decontaminate import FOLD, folded_words, item_blocks

BEST = 20
#: Text of a shard in bytes, and documents in a block of a term's list.
SHARD_BYTES, BLOCK = 16 << 20, 128

BLOCK_FIELDS = "last int, size int, width int, tf int, length int"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """How many terms each text has, and all terms in a row."""
    raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = raw.buffers()
    folded = pa.py_buffer((data.to_pybytes() if data else b"").translate(FOLD))
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(raw), [None, offsets, folded], offset=raw.offset))
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    ends = split.offsets.to_numpy()
    return np.diff(before[ends - ends[0]]), words.filter(real)


def pack(gaps: np.ndarray, counts: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of numbers in as few bytes each as their largest needs: the
    width of each block, where it begins in the packed bytes, and these."""
    size = np.diff(np.append(begins, len(gaps)))
    most = np.maximum(np.maximum.reduceat(gaps, begins), np.maximum.reduceat(counts, begins))
    width = np.where(most < 1 << 8, 1, np.where(most < 1 << 16, 2, 4))
    offset = np.append(0, np.cumsum(2 * size * width))
    packed = np.zeros(offset[-1], np.uint8)
    block = np.repeat(np.arange(len(begins)), size)
    for w in (1, 2, 4):
        mine = np.flatnonzero(width[block] == w)
        b = block[mine]
        at = offset[b] + (mine - begins[b]) * w
        for values, place in ((gaps, at), (counts, at + size[b] * w)):
            packed[place[:, None] + np.arange(w)] = values[mine].astype(f"<u{w}").view(np.uint8).reshape(-1, w)
    return width, offset, packed


def listed(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def index_shard(shard: int, ids: pa.Array, texts: pa.Array, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A row with the documents of the shard, and one for each of its terms."""
    order = pc.sort_indices(ids)
    ids, texts = ids.take(order), texts.take(order)
    lengths, words = terms_of(texts)

    def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.repeat(pa.scalar(shard, pa.int64()), n) if f.name == "shard" else
            columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    yield rows(1, ids=listed(ids, [0, len(ids)]), lengths=listed(pa.array(lengths), [0, len(ids)]))
    if not len(words):
        return
    coded, n = words.dictionary_encode(), len(ids)
    pairs, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * n + np.repeat(np.arange(n), lengths), return_counts=True)
    term, doc = pairs // n, pairs % n
    firsts = np.flatnonzero(np.diff(term, prepend=-1))
    n_docs = np.diff(np.append(firsts, len(term)))
    place = np.arange(len(term)) - np.repeat(firsts, n_docs)
    begins = np.flatnonzero(place % BLOCK == 0)
    gaps = np.where(place == 0, doc + 1, np.diff(doc, prepend=0))
    width, offset, packed = pack(gaps, counts, begins)
    size = np.diff(np.append(begins, len(term)))
    blocks = pa.StructArray.from_arrays(
        [pa.array(x.astype(np.int32)) for x in (doc[begins + size - 1], size, width, np.maximum.reduceat(counts, begins),
                                                np.minimum.reduceat(lengths[doc], begins))],
        ["last", "size", "width", "tf", "length"])
    of_term = np.append(np.searchsorted(begins, firsts), len(begins))
    postings = pa.Array.from_buffers(pa.large_binary(), len(firsts), [None, pa.py_buffer(offset[of_term].astype(np.int64)), pa.py_buffer(packed)])
    yield rows(len(firsts), term=coded.dictionary, n_docs=pa.array(n_docs), blocks=listed(blocks, of_term), postings=postings)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of every document, written once and searched often.

    One row for each shard (`ids` and `lengths` of its documents), and one for
    each term of a shard (`term`, `n_docs`, `blocks`, `postings`).
    """
    kind = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("term", T.StringType()), T.StructField("n_docs", T.IntegerType()),
        T.StructField("blocks", T.ArrayType(T.StructType.fromDDL(BLOCK_FIELDS))), T.StructField("postings", T.BinaryType()),
        T.StructField("ids", T.ArrayType(kind)), T.StructField("lengths", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        shard, arrow = TaskContext.get().partitionId() << 32, to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                yield from index_shard(shard, part.column("id"), part.column("text"), arrow)
                shard += 1

    return materialize(docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text")).mapInArrow(run, schema), "search-index")


class Shard:
    """The lists of one shard that a set of queries needs.

    norm: maps the lengths of documents to what long ones are held back by.
    """

    def __init__(self, rows: pa.Table, n_terms: int, norm):
        def column(name: str) -> pa.Array:
            return pa.concat_arrays(rows.column(name).chunks)

        number = column("number")
        whole = pc.index(pc.is_null(number), True).as_py()
        self.ids = column("ids")[whole].values
        self.norm = norm(column("lengths")[whole].values.to_numpy().astype(np.int64))
        self.row = np.full(n_terms, -1)
        known = np.flatnonzero(number.is_valid().to_numpy(zero_copy_only=False))
        self.row[number.drop_null().to_numpy()] = known
        blocks, self.postings = column("blocks"), column("postings")
        self.begins = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(blocks), 0).to_numpy()))
        fields = blocks.flatten()
        self.last, self.size, self.width, tf, length = (fields.field(i).to_numpy().astype(np.int64) for i in range(5))
        self.peak = shares(tf, norm(length))
        begins = self.begins[:-1][known]
        self.top = np.zeros(len(number), np.int64)
        if len(known):
            self.top[known] = np.maximum.reduceat(self.peak, begins)
        size = 2 * self.size * self.width
        self.offset = np.cumsum(size) - size
        self.offset -= np.repeat(self.offset[begins], np.diff(self.begins)[known])
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, row: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and what its term adds to each."""
        if b not in self.unpacked:
            n, w = int(self.size[b]), int(self.width[b])
            values = np.frombuffer(self.postings[row].as_buffer(), f"<u{w}", 2 * n, int(self.offset[b])).astype(np.int64)
            docs = np.cumsum(values[:n]) + (self.last[b - 1] if b > self.begins[row] else -1)
            self.unpacked[b] = docs, shares(values[n:], self.norm[docs])
        return self.unpacked[b]

    def blocks(self, row: int, wanted) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.block(row, b) for b in wanted]
        return parts[0] if len(parts) == 1 else tuple(np.concatenate(x) for x in zip(*parts))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents and their scores, equal ones in order of ids."""
        rows = self.row[terms]
        bounds = np.where(rows >= 0, weights * self.top[rows], 0)
        order = np.argsort(-bounds, kind="stable")[:np.count_nonzero(bounds)]
        rows, weights, bounds = rows[order], weights[order], bounds[order]
        rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        score, least, i = np.zeros(len(self.ids), np.int64), 1, 0
        while rest[i] >= least:  # essential lists: they can bring new documents among the best
            docs, share = self.blocks(rows[i], range(self.begins[rows[i]], self.begins[rows[i] + 1]))
            score[docs] += weights[i] * share
            i += 1
            if rest[i] < rest[0] - rest[i]:
                least = kth(score, k)
        docs = np.flatnonzero(score + rest[i] >= least)
        docs = docs[score[docs] > 0]
        for j in range(i, len(rows)):
            begin, end = self.begins[rows[j]], self.begins[rows[j] + 1]
            block = begin + np.searchsorted(self.last[begin:end], docs)
            most = np.where(block < end, weights[j] * self.peak[np.minimum(block, end - 1)], 0)
            stays = score[docs] + most + rest[j + 1] >= least
            docs, block = docs[stays], block[stays]
            if (wanted := np.unique(block[block < end])).size:
                there, share = self.blocks(rows[j], wanted.tolist())
                at = np.minimum(np.searchsorted(there, docs), len(there) - 1)
                score[docs] += np.where(there[at] == docs, weights[j] * share[at], 0)
            least = max(least, kth(score[docs], k))
        best = docs[np.lexsort((docs, -score[docs]))[:k]]
        return best, score[best]


def kth(score: np.ndarray, k: int) -> int:
    """The k-th highest score, at least 1."""
    return max(1, int(np.partition(score, len(score) - k)[len(score) - k])) if len(score) > k else 1


def shares(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term that stands tf times in a document adds for each unit of weight."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * norm)


def searcher(queries, norm, key: str, k: int):
    """The function that searches one shard for all queries of a block.

    queries: broadcast list of item, term numbers and weights, and how many
    terms there are.
    """
    def best_of_shard(rows):
        asked, n_terms = queries.value
        shard = Shard(rows, n_terms, norm)
        best = [(name, *shard.search(at, weights, k)) for name, at, weights in asked]
        docs = np.concatenate([d for _, d, _ in best])
        return pa.table({"item": pa.array([name for name, d, _ in best for _ in d], pa.string()),
                         key: shard.ids.take(pa.array(docs)), "score": np.concatenate([s for *_, s in best])})

    return best_of_shard


def search(index: DataFrame, queries: DataFrame, item: str = "item_id", text: str = "text", key: str = "doc_id", k: int = BEST) -> DataFrame:
    """The k best documents for each item: item, `rank`, key and `score`.

    A term counts more the fewer documents hold it, the more often it stands in
    a document and the shorter that is; repeated terms of an item count each
    time.  Equal scores rank by key, nulls last.  Different texts under one item
    id are one query together, repeated ones count once.  Items and documents
    without terms find nothing and are never found.  Queries are taken in blocks
    of bounded size.
    """
    spark = index.sparkSession
    n_docs, n_words = index.where("term is null").select(F.explode("lengths").alias("n")).agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def norm(length: np.ndarray) -> np.ndarray:
        return 75 + 25 * length * n_docs // max(n_words, 1)

    found_schema = T.StructType([T.StructField("item", T.StringType()), T.StructField(key, index.schema["ids"].dataType.elementType),
                                 T.StructField("score", T.LongType())])
    whole = queries.groupBy(item).agg(F.array_join(F.sort_array(F.collect_set(text)), " ").alias("text"))
    found = spark.createDataFrame([], found_schema)
    for block in item_blocks(whole, item, "text"):
        counts = [(name, Counter(folded_words(raw))) for name, raw in block]
        numbers = {t: i for i, t in enumerate(sorted({t for _, c in counts for t in c}))}
        if not numbers:
            continue
        terms = spark.createDataFrame([(t.decode(), i) for t, i in numbers.items()], "term string, number int")
        lists = index.join(F.broadcast(terms), "term", "left").where("number is not null or term is null")
        weight = np.zeros(len(numbers), np.int64)
        for number, df in lists.groupBy("number").agg(F.sum("n_docs")).where("number is not null").collect():
            weight[number] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        asked = []
        for name, count in counts:
            at = np.array([numbers[t] for t in count], np.int64)
            asked.append((name, at, np.array(list(count.values()), np.int64) * weight[at]))
        shared = spark.sparkContext.broadcast((asked, len(numbers)))

        needed = lists.select("shard", "number", "blocks", "postings", "ids", "lengths")
        found = found.union(needed.groupBy("shard").applyInArrow(searcher(shared, norm, key, k), found_schema))
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.col(f"`{key}`").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").cast(queries.schema[item].dataType).alias(item), "rank", f"`{key}`", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    index = build_index(read_table(spark, sf_dir, "documents"))
    return search(index, read_table(spark, sf_dir, "benchmark"))
