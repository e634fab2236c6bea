"""File bodies, read where they are used.

A table of served files holds large bodies next to small columns. Joining it
with a list of names would send the bodies through the shuffle once the list
is too long to broadcast. So only names and places (a Parquet file and a row
in it) are joined; the bodies are read afterwards, inside the tasks that use
them. No body is ever shuffled, whatever the sizes of table and list.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from feedlake.sinks.objects import open_store

PLACE = ["_file", "_split", "_row"]
# Bodies that are decoded together, and bytes that one returned batch holds at most, except for a single larger body.
_CHUNK_ROWS = 16
_BATCH_BYTES = 16 * 1024 * 1024
# Bytes of a Parquet file that are read at a time, whatever the size of its row groups.
_READ_BYTES = 1024 * 1024


def placed(files: DataFrame, *columns) -> DataFrame:
    """``columns`` of a Parquet table with each row's place in it; reads no other column."""
    place = F.col("_metadata")
    return files.select(
        *columns, place["file_path"].alias("_file"), place["file_block_start"].alias("_split"), place["row_index"].alias("_row"))


class _Bodies:
    """The bodies of Parquet files, for places asked for in ascending order."""

    def __init__(self, column: str):
        self.column, self.file, self.source = column, None, None

    def at(self, file: str | None, row: int | None) -> bytes | None:
        if file is None:
            return None
        if file != self.file:
            self._open(file)
        group = int(np.searchsorted(self.ends, row, "right"))
        if group != self.group:
            self.group, self.start = group, int(self.ends[group - 1]) if group else 0
            self.chunks = self.table.iter_batches(_CHUNK_ROWS, row_groups=[group], columns=[self.column])
            self.chunk = next(self.chunks).column(0)
        while row >= self.start + len(self.chunk):
            self.start += len(self.chunk)
            self.chunk = next(self.chunks).column(0)
        return self.chunk[row - self.start].as_py()

    def _open(self, file: str) -> None:
        import pyarrow.parquet as pq

        if self.source is not None:
            self.source.close()
        # Spark names places by encoded URIs.
        fs, path, _ = open_store(unquote(file) if file.startswith("file:") else file)
        self.file, self.source = file, fs.open_input_file(path)
        self.table, self.group = pq.ParquetFile(self.source, buffer_size=_READ_BYTES), -1
        self.ends = np.cumsum([self.table.metadata.row_group(i).num_rows for i in range(self.table.num_row_groups)])


def read_bodies(rows: DataFrame, column: str = "content", then: Callable | None = None, then_schema: T.StructType | None = None) -> DataFrame:
    """``rows`` with the body at each row's place (see :func:`placed`) as ``column``.

    A row without a place gets a null body. Rows of one stretch of a file are
    read by one task, in order, a few bodies at a time. ``then``, a function
    for ``mapInArrow`` that returns ``then_schema``, works on the rows in the
    process that reads them, so the bodies need not leave it.
    """
    keep = [c for c in rows.columns if c not in PLACE]
    out = T.StructType([*(rows.schema[c] for c in keep), T.StructField(column, T.BinaryType())])
    schema = to_arrow_schema(out)

    def read(batches):
        bodies = _Bodies(column)
        for batch in batches:
            start, size, found = 0, 0, []

            def piece():
                some = batch.slice(start, len(found))
                return pa.RecordBatch.from_arrays([*(some.column(c).cast(schema.field(c).type) for c in keep), pa.array(found, pa.binary())], schema=schema)

            for file, row in zip(batch.column("_file").to_pylist(), batch.column("_row").to_pylist()):
                found.append(bodies.at(file, row))
                size += len(found[-1] or b"")
                if size >= _BATCH_BYTES:
                    yield piece()
                    start, size, found = start + len(found), 0, []
            if found:
                yield piece()

    # A fixed number of partitions: their rows are small here, but the bodies are not.
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = F.coalesce(F.col("_split"), F.xxhash64(keep[0]))
    dealt = rows.repartition(n, F.col("_file"), stretch).sortWithinPartitions("_file", "_row")
    return dealt.mapInArrow(lambda batches: then(read(batches)), then_schema) if then else dealt.mapInArrow(read, out)
