"""Reading every file of a folder as (path, time, length, bytes) rows.

Spark's ``binaryFile`` source skips zero-byte files and names starting with
``_`` or ``.``, and download folders contain both. So the folder's entries
are listed first, by one task, which writes down names, sizes and times; the
driver holds no list of files. The list is spread over partitions balanced by
size, and each task then reads its files' bytes through ``pyarrow.fs``, a few
megabytes at a time. Content is read where it is used and never shuffled.
"""

from __future__ import annotations

import datetime as _dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from feedlake.sinks.objects import open_store
from feedlake.workspace import materialize, new_run_dir

FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
])
# Bytes a scan partition aims to hold.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# Bytes that one returned batch holds at most, except for a single larger file, and entries of a list that are passed on together.
BATCH_BYTES = 16 * 1024 * 1024
_LISTED_ROWS = 10_000


def _utc(moment: _dt.datetime | None) -> _dt.datetime | None:
    if moment is None:
        return None
    if moment.tzinfo is None:
        return moment.replace(tzinfo=_dt.timezone.utc)
    return moment.astimezone(_dt.timezone.utc)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file directly in ``folder``: path, filename, time, length (lazy; materialize once)."""
    schema = to_arrow_schema(FILE_SCHEMA)

    def entries(batches):
        import pyarrow.fs as pafs

        fs, base, local = open_store(folder)
        prefix = "" if local else folder.split("://", 1)[0] + "://"
        for _ in (row for batch in batches for row in range(batch.num_rows)):
            found = [e for e in fs.get_file_info(pafs.FileSelector(base, recursive=False)) if e.type == pafs.FileType.File]
            for start in range(0, len(found), _LISTED_ROWS):
                rows = [(prefix + e.path, e.base_name, _utc(e.mtime), e.size) for e in found[start:start + _LISTED_ROWS]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.range(0, 1, 1, 1).mapInArrow(entries, FILE_SCHEMA)


def spread_files(listing: DataFrame, parallelism: int | None = None) -> DataFrame:
    """``listing`` dealt over tasks that have about :data:`TARGET_PARTITION_BYTES` of files each."""
    if parallelism is None:
        total = listing.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
        parallelism = max(listing.sparkSession.sparkContext.defaultParallelism, -(-total // TARGET_PARTITION_BYTES))
    return listing.repartition(parallelism, "path")


def read_files(listing: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Add ``content`` (the bytes of each listed path), read on executors.

    The number of read tasks follows the folder's total size (about
    :data:`TARGET_PARTITION_BYTES` each) and files are spread over them by a
    hash of their path.
    """
    spread = spread_files(listing, parallelism)
    out_schema = T.StructType(listing.schema.fields + [T.StructField("content", T.BinaryType())])
    names = out_schema.names

    def read(batches):
        for batch in batches:
            start, size, contents = 0, 0, []

            def piece():
                some = batch.slice(start, len(contents))
                return pa.RecordBatch.from_arrays([*some.columns, pa.array(contents, pa.binary())], names=names)

            for path in batch.column("path").to_pylist():
                fs, file_path, _ = open_store(path)
                with fs.open_input_stream(file_path, compression=None) as src:
                    contents.append(src.read())
                size += len(contents[-1])
                if size >= BATCH_BYTES:
                    yield piece()
                    start, size, contents = start + len(contents), 0, []
            if contents:
                yield piece()

    return spread.mapInArrow(read, out_schema)


def file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in ``folder`` (no recursion, no suffix filter) with its bytes.

    Columns: path, filename, modificationTime, length, content.
    """
    return read_files(materialize(list_folder(spark, folder), new_run_dir(spark, "folder-list")))
