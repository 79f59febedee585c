"""Helpers shared by the corpus operators.

Texts are identified by two independent hashes of their content, not by
their ids: equal texts get equal verdicts, and rows with a null or repeated
id need no special case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ..session import bound_python_batches

#: Separates words: space and the control characters tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
#: Bytes of text that one vectorised step works on at a time.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fresh(df: DataFrame, name: str) -> str:
    """A column name like `name` that df does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The columns of df but for those in names, whatever their case."""
    dropped = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in dropped]


def text_hashes(text: Column) -> tuple[Column, Column]:
    """A 64-bit and an independent 32-bit hash; null counts as the empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.xxhash64(text), F.hash(text)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with the value computed once, also where the optimizer moves
    the expression or body uses the value for each element of an array."""
    return F.transform(F.array(value), body)[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about `most` bytes of text each."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(size, dtype=np.int64) - size) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def raw_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; null gives none."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def add_from_text(df: DataFrame, column: str, fields: list[T.StructField],
                  start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
                  most: int = SLICE_BYTES) -> DataFrame:
    """df with columns that Python computes from one text column, slice by slice.

    `start` runs once per task and returns the function for a slice.  Columns
    of df named like a new one are replaced.  Rows never meet, so no shuffle.
    """
    bound_python_batches(df.sparkSession)
    keep = without(df, [f.name for f in fields])
    schema = T.StructType([df.schema[c] for c in keep] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, column, most):
                arrays = [part.column(c) for c in keep] + work(part)
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return df.mapInArrow(run, schema)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of a common hash function)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of n word hashes."""
    total = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for i in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(total)]
    return mix(total)
