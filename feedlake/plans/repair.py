"""Repairing a bucket: find listed files that it lacks or holds damaged, and store them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.plans.ingest import download_and_store, in_store
from feedlake.sources.listings import latest_usable_per_day
from feedlake.workspace import materialize


def damaged_files(listings: DataFrame, digests: DataFrame, objects: DataFrame, checksums: DataFrame, bucket: str) -> DataFrame:
    """Listed names whose object is missing, or differs from the served file in size or content.

    ``digests`` describes the served files (``reports.files.served_digests``).
    Only a file served with status 200 can show that an object is damaged,
    and only a reported checksum that its content is. Columns: filename, damage.
    """
    names = latest_usable_per_day(listings).select(F.explode("names").alias("filename")).distinct()
    served = digests.where("status = 200").select(F.col("file_name").alias("filename"), "n_bytes", "md5")
    reported = checksums.where("md5 IS NOT NULL").select("path", "generation", F.col("md5").alias("stored_md5")).distinct()
    stored = objects.select("path", "generation", "length").join(reported, ["path", "generation"], "left").drop("generation")
    damage = (
        F.when(F.col("length").isNull(), "missing")
        .when(F.col("length") != F.col("n_bytes"), "size")
        .when(F.col("stored_md5") != F.col("md5"), "content")
    )
    held = names.withColumn("path", F.concat(F.lit(f"store://{bucket}/"), "filename")).join(stored, "path", "left")
    return held.join(served, "filename", "left").select("filename", damage.alias("damage")).where("damage IS NOT NULL")


def repair(damaged: DataFrame, portal, root: str, work_dir: str) -> DataFrame:
    """Download the ``damaged`` files again and store them under ``root``.

    Columns: filename, damage, repaired, n_bytes, error, md5. Files that do not
    answer with status 200, and names that no store takes, are not repaired.
    """
    found = materialize(damaged, f"{work_dir}/damaged")
    names = found.select("filename", F.lit(None).cast("bigint").alias("listing_id"))
    receipts = materialize(download_and_store(portal, names, root, strict=False), f"{work_dir}/receipts")
    return found.join(receipts, "filename").select("filename", "damage", in_store().alias("repaired"), "n_bytes", "error", "md5")
