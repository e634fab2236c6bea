"""Monitoring questions about served files and the bucket's objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.names import csv_object_name, name_parts

STORE_PATH = r"(?s)^store://([^/]+)/(.+)\z"
# Relative rank error of the quantile sketch: 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def served_sizes(files: DataFrame) -> DataFrame:
    """The size index of served files: file_name, flow, status, n_bytes.

    Size reports need only this, not the bodies. Built inline it costs one
    pass over the content column; on a large portal, write it once as a
    table when files land and hand that table to the reports, which then
    never touch the bodies again.
    """
    return files.select("file_name", "flow", "status", F.length("content").cast("bigint").alias("n_bytes"))


def served_digests(files: DataFrame) -> DataFrame:
    """Each served file's size and MD5, as object stores report it: file_name, status, n_bytes, md5.

    Bodies are read once, where they lie; only their digests go on.
    """
    digest = F.base64(F.unhex(F.md5("content")))
    return files.select("file_name", "status", F.length("content").cast("bigint").alias("n_bytes"), digest.alias("md5"))


def download_status_summary(sizes: DataFrame) -> DataFrame:
    """Per (flow, status): files, bytes, empty bodies and share of the flow.

    ``sizes`` is the size index of :func:`served_sizes`.
    """
    counts = sizes.groupBy("flow", "status").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.sum(F.when(F.col("n_bytes") == 0, 1).otherwise(0)).cast("bigint").alias("n_empty"),
    )
    # One row per (flow, status): the window spans a handful of rows per flow.
    total = F.sum("n_files").over(Window.partitionBy("flow"))
    return counts.select("flow", "status", "n_files", "n_bytes", "n_empty",
                         (F.col("n_files") / total).cast("double").alias("share"))


def file_size_quantiles_by_flow(sizes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per flow: exact count and sketch-based p50, p90, p99 of 200-status sizes.

    ``percentile_approx`` returns sizes that occur in the data, with a rank
    error of at most n/accuracy, and merges its sketches map-side.
    ``sizes`` is the size index of :func:`served_sizes`.
    """
    served = sizes.where(F.col("status") == 200).select("flow", F.col("n_bytes").alias("size"))
    agg = served.groupBy("flow").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "flow",
        "n_files",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def filename_parts(files: DataFrame) -> DataFrame:
    """Each file name with its parts when it follows the usual pattern."""
    return files.select("file_name", name_parts("file_name").alias("_p")).select(
        "file_name",
        F.col("_p.matches").alias("matches"),
        F.col("_p.flow").alias("flow"),
        F.col("_p.settlement_date").alias("settlement_date"),
        F.col("_p.run_type").alias("run_type"),
        F.col("_p.created_at").alias("created_at"),
    )


def latest_file_per_settlement_day(files: DataFrame) -> DataFrame:
    """Per (flow, settlement_date): the latest created file among 200-status files."""
    parts = filename_parts(files.where(F.col("status") == 200)).where("matches")
    grouped = parts.groupBy("flow", "settlement_date").agg(
        F.max(F.struct("created_at", "file_name", "run_type")).alias("_latest"),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
    )
    return grouped.select(
        "flow",
        "settlement_date",
        F.col("_latest.file_name").alias("file_name"),
        F.col("_latest.run_type").alias("run_type"),
        F.col("_latest.created_at").alias("created_at"),
        "n_versions",
    )


def csv_name_collisions(files: DataFrame) -> DataFrame:
    """Object names that two or more distinct source names decompress to."""
    mapped = files.select(F.col("file_name"), csv_object_name("file_name").alias("object_name")).distinct()
    grouped = mapped.groupBy("object_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_sources"),
        F.array_sort(F.collect_list("file_name")).alias("sources"),
    )
    return grouped.where(F.col("n_sources") >= 2)


def split_store_path(objects: DataFrame) -> DataFrame:
    """Add bucket and object_name parsed from ``store://<bucket>/<name>`` paths."""
    ok = F.col("path").rlike(STORE_PATH)
    return objects.withColumn("bucket", F.when(ok, F.regexp_extract("path", STORE_PATH, 1))).withColumn(
        "object_name", F.when(ok, F.regexp_extract("path", STORE_PATH, 2))
    )


def orphan_objects(objects: DataFrame, receipts: DataFrame) -> DataFrame:
    """Stored objects that no successful upload receipt explains."""
    ok = receipts.where(F.col("ok")).select("bucket", "object_name").distinct()
    split = split_store_path(objects)
    return split.join(ok, ["bucket", "object_name"], "left_anti").select(
        "path", "bucket", "object_name", "length", "modificationTime"
    )


def stored_size_mismatch(objects: DataFrame, sizes: DataFrame) -> DataFrame:
    """Stored objects whose length differs from the served 200-status body.

    ``sizes`` is the size index of :func:`served_sizes`.
    """
    served = sizes.where(F.col("status") == 200).select(
        F.col("file_name").alias("object_name"), F.col("n_bytes").alias("served_length")
    )
    split = split_store_path(objects).where(F.col("object_name").isNotNull())
    joined = split.join(served, "object_name", "inner")
    return joined.where(F.col("length") != F.col("served_length")).select(
        "path", "object_name", F.col("length").alias("stored_length"), "served_length"
    )


def stored_content_check(objects: DataFrame, checksums: DataFrame, digests: DataFrame) -> DataFrame:
    """Stored objects whose reported checksum differs from the served file's.

    ``digests`` comes from :func:`served_digests`. Only the checksum of an
    object's current generation counts. Objects without one, or not served
    with status 200, are left out. ``same_length`` tells whether a check by
    length would have missed the difference.
    """
    served = digests.where("status = 200").select(F.col("file_name").alias("object_name"), "n_bytes", F.col("md5").alias("served_md5"))
    reported = checksums.where("md5 IS NOT NULL").select("path", "generation", F.col("md5").alias("stored_md5")).distinct()
    known = split_store_path(objects).join(reported, ["path", "generation"])
    return known.join(served, "object_name").where("stored_md5 != served_md5").select(
        "path", "object_name", "stored_md5", "served_md5", (F.col("length") == F.col("n_bytes")).alias("same_length"))


# Reference SQL (DuckDB, tables registered as views under their names) for
# the reports above whose result SQL states exactly; tests compare with it.

DOWNLOAD_STATUS_SUMMARY_SQL = """
SELECT flow, status, count(*) AS n_files,
       coalesce(sum(octet_length(content)), 0) AS n_bytes,
       sum(CASE WHEN octet_length(content) = 0 THEN 1 ELSE 0 END) AS n_empty,
       count(*) / sum(count(*)) OVER (PARTITION BY flow) AS share
FROM portal_files GROUP BY flow, status
"""

CSV_NAME_COLLISIONS_SQL = r"""
WITH m AS (
  SELECT DISTINCT file_name,
         replace(regexp_extract(file_name, '([^/\\]*)$', 1), '.gz', '.csv') AS object_name
  FROM portal_files)
SELECT object_name, count(*) AS n_sources, list_sort(list(file_name)) AS sources
FROM m GROUP BY object_name HAVING count(*) >= 2
"""

ORPHAN_OBJECTS_SQL = r"""
WITH s AS (
  SELECT path, length, modificationTime,
         CASE WHEN regexp_matches(path, '(?s)^store://[^/]+/.+$')
              THEN regexp_extract(path, '(?s)^store://([^/]+)/(.+)$', 1) END AS bucket,
         CASE WHEN regexp_matches(path, '(?s)^store://[^/]+/.+$')
              THEN regexp_extract(path, '(?s)^store://([^/]+)/(.+)$', 2) END AS object_name
  FROM stored_objects)
SELECT path, bucket, object_name, length, modificationTime FROM s
WHERE NOT EXISTS (SELECT 1 FROM upload_receipts r
                  WHERE r.ok AND r.bucket = s.bucket AND r.object_name = s.object_name)
"""

STORED_SIZE_MISMATCH_SQL = r"""
WITH s AS (
  SELECT path, length,
         regexp_extract(path, '(?s)^store://([^/]+)/(.+)$', 2) AS object_name
  FROM stored_objects WHERE regexp_matches(path, '(?s)^store://[^/]+/.+$'))
SELECT s.path, s.object_name, s.length AS stored_length, octet_length(f.content) AS served_length
FROM s JOIN portal_files f ON f.file_name = s.object_name AND f.status = 200
WHERE s.length <> octet_length(f.content)
"""

STORED_CONTENT_CHECK_SQL = r"""
WITH s AS (
  SELECT path, generation, length, regexp_extract(path, '(?s)^store://([^/]+)/(.+)$', 2) AS object_name
  FROM stored_objects WHERE regexp_matches(path, '(?s)^store://[^/]+/.+$')),
f AS (SELECT file_name, octet_length(content) AS n, base64(unhex(md5(content))) AS md5 FROM portal_files WHERE status = 200)
SELECT s.path, s.object_name, c.md5 AS stored_md5, f.md5 AS served_md5, s.length = f.n AS same_length
FROM s JOIN (SELECT DISTINCT path, generation, md5 FROM object_checksums) c USING (path, generation)
JOIN f ON f.file_name = s.object_name WHERE c.md5 <> f.md5
"""
