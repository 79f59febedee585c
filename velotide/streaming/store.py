"""Batch-versioned tables with commit markers.

Parquet tables cannot be updated in place, so every micro-batch writes its
own folder `<table>/batch=<id>` with overwrite (a retried batch replaces its
partial output), and a commit marker file `_commits/batch=<id>` is renamed
into place last.  Listing `_commits` is one file-system call, so the cost of
finding the committed batches does not grow into Spark jobs per batch.
Readers see only batches that have a marker, so a batch is visible whole or
not at all, and a replayed batch that finds its marker does nothing.

Versions that no reader needs any more are removed after a commit, as long as
the same run wrote them; those of earlier runs stay.

All paths live under one root on shared storage (normally below
spark.checkpoint.dir), so a lost executor or a restarted driver finds the
same committed state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
# Readers may still hold one of so many newest commits.
KEPT_COMMITS = 2


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: set[tuple[str, int]] = set()
        self.needed: dict[str, Callable[[int], Iterable[int]]] = {}

    def path(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if batch_id is None else f"{base}/batch={batch_id}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _batches(self, folder: str) -> list[int]:
        """The numbers of the batches in a folder, ascending: one listing."""
        fs, hpath = self._fs(self.path(folder))
        if not fs.exists(hpath):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(hpath)]
        return sorted(int(n[len("batch="):]) for n in names if n.startswith("batch=") and not n.endswith(".tmp"))

    def committed(self) -> list[int]:
        """Ids of committed batches, ascending."""
        return self._batches(COMMITS)

    def last(self) -> int | None:
        return max(self.committed(), default=None)

    def versions(self, table: str, upto: int | None = None, writing: int | None = None) -> list[int]:
        """The committed batches that wrote `table`, up to a batch if given, and
        the one that is being written."""
        done = {b for b in self.committed() if upto is None or b <= upto} | {writing}
        return [b for b in self._batches(table) if b in done]

    def is_committed(self, batch_id: int) -> bool:
        fs, hpath = self._fs(self.path(COMMITS, batch_id))
        return fs.exists(hpath)

    def write(self, df: DataFrame, table: str, batch_id: int, partition_by=None) -> None:
        self.written.add((table, batch_id))
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(table, batch_id))

    def commit(self, batch_id: int) -> None:
        """Publish the batch: write an empty marker file under a temporary
        name, then rename it into place (a single atomic step)."""
        fs, final = self._fs(self.path(COMMITS, batch_id))
        _, tmp = self._fs(self.path(COMMITS, batch_id) + ".tmp")
        out = fs.create(tmp, True)
        out.close()
        if not fs.rename(tmp, final) and not fs.exists(final):
            raise RuntimeError(f"could not commit batch {batch_id} under {self.root}")
        self._remove_retired()

    def retire(self, table: str, needed: Callable[[int], Iterable[int]] | None = None) -> None:
        """From now on remove versions of `table` that no reader can need.

        needed: gives the versions that make up the table as of a commit; by
        default the newest one alone, as each replaces the one before.
        """
        self.needed[table] = needed or (lambda version: self.versions(table, version)[-1:])

    def _remove_retired(self) -> None:
        recent = self.committed()[-KEPT_COMMITS:]
        for table, needed in self.needed.items():
            mine = {b for t, b in self.written if t == table and b < recent[0]}
            for b in mine.difference(*(needed(version) for version in recent)) if mine else ():
                self.remove(table, b)

    def remove(self, table: str, batch_id: int) -> None:
        """Remove a version that this run wrote."""
        if (table, batch_id) in self.written:
            fs, hpath = self._fs(self.path(table, batch_id))
            fs.delete(hpath, True)
            self.written.discard((table, batch_id))

    def read(self, table: str, schema: T.StructType, batches: list[int] | None = None) -> DataFrame:
        """Rows of `table` from committed batches (or the given ones)."""
        there = set(self._batches(table))
        present = [b for b in (self.committed() if batches is None else batches) if b in there]
        if not present:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(
            *[self.path(table, b) for b in present])
        return df.select(*[F.col(f.name) for f in schema])

    def newest(self, table: str, before: int | None = None) -> int | None:
        """The newest committed batch that wrote `table`."""
        return max((b for b in self.versions(table) if before is None or b < before), default=None)

    def latest(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """The newest committed version of a table rewritten whole per batch."""
        found = self.newest(table, before)
        return self.spark.createDataFrame([], schema) if found is None else self.read(table, schema, [found])
