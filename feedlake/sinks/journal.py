"""A journal of stored files, kept while a run is still going.

A run's receipts become a table only when its last task has ended. The
journal does not wait for that: every task notes the files it has stored
and commits its notes as a small Parquet file every few seconds, and once
more when it ends or fails. A run that is broken off thus leaves a list of
what it stored, and the next run downloads only the rest. At most the last
seconds of each task are repeated, which overwrites objects with the same
bytes.
"""

from __future__ import annotations

import time
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.workspace import path_exists

COMMIT_SECONDS = 10.0
_ENTRY = pa.schema([("root", pa.string()), ("filename", pa.string()), ("n_bytes", pa.int64()), ("md5", pa.string())])


class TaskJournal:
    """One task's notes of the objects it stored under ``root``.

    Used as a context, so that a failing task commits what it has. Without a
    ``folder`` nothing is kept.
    """

    def __init__(self, folder: str | None, root: str, every: float = COMMIT_SECONDS):
        self.folder, self.root, self.every = folder, root, every
        self.notes: list[tuple[str, int, str]] = []
        self.committed_at = time.monotonic()

    def __enter__(self) -> TaskJournal:
        return self

    def __exit__(self, *_) -> None:
        self.commit()

    def stored(self, filename: str, n_bytes: int, md5: str) -> None:
        """Note an object once it is whole in the store."""
        if self.folder is None:
            return
        self.notes.append((filename, n_bytes, md5))
        if time.monotonic() - self.committed_at >= self.every:
            self.commit()

    def commit(self) -> None:
        from feedlake.sinks.objects import open_store, put_object

        if self.notes:
            names, sizes, digests = zip(*self.notes)
            table = pa.table([[self.root] * len(names), names, sizes, digests], schema=_ENTRY)
            buffer = pa.BufferOutputStream()
            pq.write_table(table, buffer)
            fs, base, local = open_store(self.folder)
            put_object(fs, base, local, f"{uuid.uuid4().hex}.parquet", [buffer.getvalue()])
            self.notes = []
        self.committed_at = time.monotonic()


def stored_before(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The files that earlier runs noted as stored under ``root``: filename, n_bytes, md5."""
    schema = "root string, filename string, n_bytes bigint, md5 string"
    notes = spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)
    # A file may have been stored twice, by a task that ran again.
    return notes.where(F.col("root") == root).groupBy("filename").agg(F.max(F.struct("n_bytes", "md5")).alias("_n")).select("filename", "_n.*")
