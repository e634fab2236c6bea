"""Incremental decompression of files landing in a folder.

Spark's file stream sources (``binaryFile`` included) skip zero-byte files
and names starting with ``_`` or ``.``, and download folders hold both. So
each run lists the folder, keeps the files not yet recorded in the
processed-files table (an anti-join on the name), decompresses and stores
them, and only then appends their names to that table, which is the job's
checkpoint. A run that dies before that append is simply redone: objects are
rewritten with the same bytes and receipts are de-duplicated by file name
when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.archives import EMPTY, NOT_GZIP, TRUNCATED
from feedlake.functions.names import csv_object_name
from feedlake.sinks.objects import copy_objects
from feedlake.sources.folders import list_folder, spread_files
from feedlake.workspace import materialize, new_run_dir, path_exists


def ingest_new_files(spark: SparkSession, landing: str, out_root: str, state: str) -> int:
    """Decompress and store the files of ``landing`` not processed before.

    Valid gzip files are stored as ``out_root/<name .gz→.csv>``; the others
    are quarantined with their name and verdict. Returns the number of files
    handled by this run.
    """
    processed = f"{state}/processed"
    listing = list_folder(spark, landing)
    if path_exists(spark, processed):
        listing = listing.join(spark.read.parquet(processed).select("filename"), "filename", "left_anti")
    run = new_run_dir(spark, "file-ingest").rsplit("/", 1)[1]
    todo = materialize(listing, f"{state}/runs/{run}/todo")
    n = todo.count()
    if n == 0:
        return 0
    named = spread_files(todo).select("path", F.col("filename").alias("file_name"), csv_object_name("filename").alias("object_name"))
    # Each file is decompressed on its way into the store, so no task holds whole files.
    stored = copy_objects(named, out_root, keep=["file_name", "object_name"], gunzip=True)
    reason = F.when(F.col("error").isin(EMPTY, NOT_GZIP, TRUNCATED), F.col("error"))
    receipts = materialize(stored.withColumn("reason", reason), f"{state}/runs/{run}/receipts")
    receipts.where(F.col("reason").isNotNull()).select("file_name", "reason").write.parquet(
        f"{state}/runs/{run}/quarantine"
    )
    # A file whose write failed is not recorded, so the next run takes it again.
    settled = receipts.where(F.col("ok") | F.col("reason").isNotNull()).select(F.col("file_name").alias("filename"))
    todo.join(settled, "filename", "left_semi").select("filename", "length", "modificationTime").write.mode("append").parquet(processed)
    return n


def read_ingested(spark: SparkSession, state: str) -> DataFrame:
    """One row per stored file: file_name, object_name, n_bytes."""
    receipts = spark.read.parquet(f"{state}/runs/*/receipts")
    stored = receipts.where(F.col("ok"))
    return stored.groupBy("file_name").agg(
        F.max(F.struct("object_name", "n_bytes")).alias("_r")
    ).select("file_name", F.col("_r.object_name").alias("object_name"), F.col("_r.n_bytes").alias("n_bytes"))


def read_quarantined(spark: SparkSession, state: str) -> DataFrame:
    """Names and verdicts of landed files that are not valid gzip streams."""
    return spark.read.parquet(f"{state}/runs/*/quarantine").dropDuplicates(["file_name"])
