"""Tables kept up to date by merging batches: the listing archive and the
object catalog.

Plain Parquet has no MERGE, so a merge here is: find the rows of the batch
not seen before (an anti-join on the key), recompute only the partitions
those rows touch from the table's old rows plus the new ones, stage the
result, and replace just those partitions (dynamic partition overwrite).
Re-applying a batch finds nothing new and changes nothing; batch order does
not matter because every partition is recomputed from all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.names import flow_label
from feedlake.sources.listings import LISTING_COLUMNS, listing_reason, usable, with_shape
from feedlake.workspace import materialize, new_run_dir, overwrite_partitions, within_span

ARCHIVE_PARTITIONS = ["flow", "list_date"]
CATALOG_KEY = ["bucket", "object_name"]
# Catalog partitions: bucket, and a hash shard of the object name, so a
# merge rewrites only the shards its keys fall in.
CATALOG_SHARDS = 16


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path.suffix("/_SUCCESS")) or fs.exists(hadoop_path)


def _replace_partitions(spark: SparkSession, rows: DataFrame, table: str, partitions: list[str],
                        staged: bool = False) -> None:
    """Replace the partitions of ``table`` that ``rows`` cover.

    Unless ``rows`` already come from a staged table, they are staged first,
    because a table cannot be overwritten while it is being read; each
    partition is then written by one task, as one file.
    """
    if not staged and _exists(spark, table):
        rows = materialize(rows, new_run_dir(spark, "merge-stage"))
    overwrite_partitions(rows.repartition(*partitions), table, *partitions)


def merge_listings(spark: SparkSession, archive: str, batch: DataFrame) -> int:
    """Merge a batch of listing responses into the archive at ``archive``.

    The archive holds one row per listing_id with the response unchanged
    except ``flow`` (stripped, upper-cased), plus ``usable`` and ``latest``
    (the day's latest usable response). Returns the number of new rows.
    """
    incoming = batch.select(*LISTING_COLUMNS).dropDuplicates(["listing_id"]).withColumn("flow", flow_label("flow"))
    old = spark.read.parquet(archive) if _exists(spark, archive) else None
    if old is not None:
        # A repeated response has the same flow and day: look only there.
        nearby = within_span(old, ARCHIVE_PARTITIONS, incoming)
        incoming = incoming.join(nearby.select("listing_id"), "listing_id", "left_anti")
    fresh = materialize(incoming, new_run_dir(spark, "listing-batch"))
    n_new = fresh.count()
    if n_new == 0:
        return 0
    touched = fresh.select(*ARCHIVE_PARTITIONS).distinct()
    rows = fresh.select(*LISTING_COLUMNS)
    if old is not None:
        near = within_span(old, ARCHIVE_PARTITIONS, touched)
        rows = rows.unionByName(near.join(touched, ARCHIVE_PARTITIONS, "left_semi").select(*LISTING_COLUMNS))
    # Each body is checked once; the staged result is what the partitions
    # are rebuilt from, so the archive is never read while it is replaced.
    flagged = materialize(
        with_shape(rows).select(
            *LISTING_COLUMNS,
            listing_reason(F.col("status"), F.col("body"), F.col("kind"), F.col("members")).isNull().alias("usable"),
            usable(F.col("status"), F.col("kind")).alias("_answers"),
        ),
        new_run_dir(spark, "listing-merge"),
    )
    # The day's latest answer may also say that there are no files.
    latest = flagged.where("_answers").groupBy(*ARCHIVE_PARTITIONS).agg(
        F.max(F.struct("requested_at", "listing_id")).alias("_latest")
    ).select(F.col("_latest.listing_id").alias("listing_id"), F.lit(True).alias("latest"))
    merged = flagged.join(latest, "listing_id", "left").select(
        *LISTING_COLUMNS, "usable", F.coalesce(F.col("latest"), F.lit(False)).alias("latest")
    )
    _replace_partitions(spark, merged, archive, ARCHIVE_PARTITIONS, staged=True)
    return n_new


def merge_receipts(spark: SparkSession, catalog: str, batch: DataFrame) -> int:
    """Merge upload receipts into the catalog at ``catalog``; return new receipts.

    ``catalog/attempts`` keeps each distinct receipt once (the merge's
    memory); ``catalog/current`` keeps one row per (bucket, object_name):
    the latest attempt by (uploaded_at, receipt_id), attempts, failures and
    the latest successful time.
    """
    attempts_path, current_path = f"{catalog}/attempts", f"{catalog}/current"
    shard = F.pmod(F.xxhash64("object_name"), F.lit(CATALOG_SHARDS)).cast("int").alias("shard")
    batch_rows = materialize(
        batch.select("receipt_id", "bucket", "object_name", "ok", "uploaded_at").dropDuplicates(["receipt_id"])
        .select("*", shard),
        new_run_dir(spark, "receipt-batch"),
    )
    seen = spark.read.parquet(attempts_path) if _exists(spark, attempts_path) else None
    fresh = batch_rows
    if seen is not None:
        # A repeated receipt names the same object, so it is in the same shard.
        seen = within_span(seen, ["bucket", "shard"], batch_rows)
        fresh = materialize(batch_rows.join(seen.select("receipt_id"), "receipt_id", "left_anti"),
                            new_run_dir(spark, "receipt-new"))
    n_new = fresh.count()
    if n_new:
        fresh.write.mode("append").partitionBy("bucket", "shard").parquet(attempts_path)
    if not _exists(spark, attempts_path):
        return 0
    # Every partition the batch touches is recomputed, also when nothing is
    # new: a merge interrupted after appending its attempts is completed by
    # applying the batch again.
    every = within_span(spark.read.parquet(attempts_path), ["bucket", "shard"], batch_rows)
    parts = batch_rows.select("bucket", "shard").distinct()
    rows = every.join(parts, ["bucket", "shard"], "left_semi")
    current = rows.groupBy(*CATALOG_KEY, "shard").agg(
        F.max(F.struct("uploaded_at", "receipt_id", "ok")).alias("_last"),
        F.max(F.when(F.col("ok"), F.col("uploaded_at"))).alias("last_ok_at"),
        F.countDistinct("receipt_id").cast("int").alias("attempts"),
        F.countDistinct(F.when(~F.col("ok"), F.col("receipt_id"))).cast("int").alias("failures"),
    ).select(
        *CATALOG_KEY,
        F.col("_last.receipt_id").alias("last_receipt_id"),
        F.col("_last.uploaded_at").alias("last_attempt_at"),
        F.col("_last.ok").alias("last_ok"),
        "last_ok_at", "attempts", "failures", "shard",
    )
    # Built from the attempts log, not from the catalog: no staging needed.
    _replace_partitions(spark, current, current_path, ["bucket", "shard"], staged=True)
    return n_new


def read_catalog(spark: SparkSession, catalog: str, stored_objects: DataFrame) -> DataFrame:
    """The catalog's current rows with ``in_store`` from the bucket inventory."""
    current = spark.read.parquet(f"{catalog}/current")
    paths = stored_objects.select(F.col("path").alias("_path"), F.lit(True).alias("in_store")).distinct()
    keyed = current.withColumn("_path", F.concat(F.lit("store://"), "bucket", F.lit("/"), "object_name"))
    return keyed.join(paths, "_path", "left").select(
        "bucket", "object_name", "last_receipt_id", "last_attempt_at", "last_ok", "last_ok_at",
        "attempts", "failures", F.coalesce(F.col("in_store"), F.lit(False)).alias("in_store"),
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive's rows in the listing layout plus usable and latest."""
    return spark.read.parquet(archive).select(*LISTING_COLUMNS, "usable", "latest")
