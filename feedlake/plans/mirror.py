"""Mirroring and decompressing a feed without announcing it.

These runs keep going past bad files: a download that fails is a row, not a
crash. Each distinct name is downloaded once and written inside the same
task, so content is never shuffled; receipts are materialized once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.archives import gunzip_strict
from feedlake.functions.names import csv_object_name
from feedlake.plans.ingest import answer_outcome
from feedlake.sinks.objects import write_objects
from feedlake.sources.folders import file_scan
from feedlake.sources.listings import day_answers
from feedlake.operators.manifest import explode_names
from feedlake.workspace import materialize


def published_names(listings: DataFrame, flow: str, work_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Distinct names listed on the flow's days that an ingest would publish.

    The day answers are materialized once; each name carries the earliest
    day listing it. Columns: filename, list_date.
    """
    answers = day_answers(listings, flow)
    if first_day is not None:
        answers = answers.where(F.col("list_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        answers = answers.where(F.col("list_date") <= F.lit(last_day).cast("date"))
    ready = answers.where(
        answer_outcome(F.col("listing_id"), F.col("status"), F.col("kind"), F.col("truthy")) == "ready"
    )
    manifest = explode_names(ready, keys=("list_date",))
    return materialize(
        manifest.groupBy("filename").agg(F.min("list_date").alias("list_date")), f"{work_dir}/names"
    )


def feed_mirror(names: DataFrame, portal, root: str, work_dir: str) -> DataFrame:
    """Download every name leniently and store bodies below 400 unchanged.

    Columns: list_date, filename, status, ok, n_bytes; the receipts are
    written as a table in ``work_dir``.
    """
    stream = getattr(portal, "download_to_store", None)
    if stream is not None:
        # A live portal streams bodies into the store; they never become cells.
        receipts = stream(names, root, keep_statuses=tuple(range(100, 400)))
    else:
        got = portal.download(names)
        kept = F.coalesce(F.col("status") < 400, F.lit(False))
        staged = got.withColumn("error", F.when(kept, F.lit(None).cast("string")).otherwise(
            F.coalesce(F.col("error"), F.lit("no response"))))
        receipts = write_objects(staged, root, name_col="filename", keep=["list_date", "filename", "status"],
                                 error_col="error")
    return materialize(receipts, f"{work_dir}/receipts").select("list_date", "filename", "status", "ok", "n_bytes")


def decompress_publish(names: DataFrame, portal, root: str, work_dir: str) -> DataFrame:
    """Download leniently, gunzip exactly and store as ``root/<name .csv>``.

    Names answering 400 or more are skipped and empty bodies stored as they
    are; any other body that is not a valid gzip stream fails the job, naming
    the file. Columns: filename,
    object_name, n_bytes, ok, error.
    """
    stream = getattr(portal, "download_to_store", None)
    if stream is not None:
        # A live portal streams each body through gunzip into the store.
        named = names.withColumn("object_name", csv_object_name("filename"))
        receipts = stream(named, root, keep_statuses=tuple(range(100, 400)), object_col="object_name", gunzip=True)
        kept = receipts.where(F.col("status") < 400).select("filename", "object_name", "n_bytes", "ok", "error")
        return materialize(kept, f"{work_dir}/receipts")
    got = portal.download(names).where(F.col("status") < 400)
    decompressed = got.select(
        "filename",
        csv_object_name("filename").alias("object_name"),
        gunzip_strict(F.col("filename"), F.col("content"), empty_ok=True).alias("content"),
    )
    receipts = write_objects(decompressed, root, name_col="object_name", keep=["filename", "object_name"])
    return materialize(receipts.drop("md5"), f"{work_dir}/receipts")


def decompress_folder_publish(spark: SparkSession, folder: str, root: str, work_dir: str) -> DataFrame:
    """Gunzip every file of ``folder`` and store it under ``root`` as ``.csv``.

    Every file is read, hidden and zero-byte ones included; one that is not
    a valid gzip stream fails the job, naming it. Only this run's objects are
    reported. ``root`` must not be ``folder``, so no source is overwritten.
    Columns: file_name, object_name, n_bytes, sha.
    """
    if root.rstrip("/") == folder.rstrip("/"):
        raise ValueError("the output root must differ from the source folder")
    files = file_scan(spark, folder)
    decompressed = files.select(
        F.col("filename").alias("file_name"),
        csv_object_name("filename").alias("object_name"),
        gunzip_strict(F.col("filename"), F.col("content")).alias("content"),
    ).withColumn("sha", F.sha2("content", 256))
    receipts = materialize(
        write_objects(decompressed, root, name_col="object_name", keep=["file_name", "object_name", "sha"]),
        f"{work_dir}/receipts",
    )
    bad = receipts.where(~F.col("ok")).select("file_name", "error").limit(1).collect()
    if bad:
        raise RuntimeError(f"could not store {bad[0]['file_name']!r}: {bad[0]['error']}")
    return receipts.select("file_name", "object_name", "n_bytes", "sha")
