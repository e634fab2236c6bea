"""Monitoring questions about upload receipts.

Receipts are an append-only log; exact repeated rows share their
``receipt_id``, so every count below is a distinct count of receipt ids and
every "latest" is a maximum over (uploaded_at, receipt_id). Both ignore
repeats without a separate de-duplication shuffle, and both aggregate
partially before the shuffle, so an object uploaded very often costs one
partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.names import utc_date

OBJECT_KEY = ["bucket", "object_name"]


def receipt_failure_summary(receipts: DataFrame) -> DataFrame:
    """Failed uploads per (bucket, UTC day, error text)."""
    failed = receipts.where(~F.col("ok")).withColumn("day", utc_date("uploaded_at"))
    return failed.groupBy("bucket", "day", "error").agg(
        F.countDistinct("receipt_id").alias("n_failures"),
        F.countDistinct("object_name").alias("n_objects"),
        F.min("uploaded_at").alias("first_at"),
        F.max("uploaded_at").alias("last_at"),
    )


def retry_failed_uploads(receipts: DataFrame) -> DataFrame:
    """Objects whose latest attempt failed, with failures since the last success."""
    per_key = receipts.groupBy(*OBJECT_KEY).agg(
        F.max(F.struct("uploaded_at", "receipt_id", "ok", "listing_id", "error")).alias("_last"),
        F.max(F.when(F.col("ok"), F.struct("uploaded_at", "receipt_id"))).alias("_last_ok"),
    )
    pending = per_key.where(~F.col("_last.ok"))
    since = (
        receipts.where(~F.col("ok"))
        .select(*OBJECT_KEY, "receipt_id", F.struct("uploaded_at", "receipt_id").alias("_at"))
        .join(pending.select(*OBJECT_KEY, "_last_ok"), OBJECT_KEY, "inner")
        .where(F.col("_last_ok").isNull() | (F.col("_at") > F.col("_last_ok")))
        .groupBy(*OBJECT_KEY)
        .agg(F.countDistinct("receipt_id").cast("int").alias("failed_attempts"))
    )
    return pending.join(since, OBJECT_KEY, "left").select(
        *OBJECT_KEY,
        F.col("_last.listing_id").alias("listing_id"),
        F.col("_last.uploaded_at").alias("last_attempt_at"),
        F.col("_last.error").alias("last_error"),
        F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("int").alias("failed_attempts"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).

RECEIPT_FAILURE_SUMMARY_SQL = """
SELECT bucket, CAST(timezone('UTC', uploaded_at) AS DATE) AS day, error,
       count(DISTINCT receipt_id) AS n_failures, count(DISTINCT object_name) AS n_objects,
       min(uploaded_at) AS first_at, max(uploaded_at) AS last_at
FROM upload_receipts WHERE NOT ok GROUP BY ALL
"""

RETRY_FAILED_UPLOADS_SQL = """
WITH r AS (SELECT DISTINCT * FROM upload_receipts),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, object_name
                               ORDER BY uploaded_at DESC, receipt_id DESC) AS rn
  FROM r),
last_ok AS (
  SELECT bucket, object_name, uploaded_at AS ok_at, receipt_id AS ok_id FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, object_name
                                 ORDER BY uploaded_at DESC, receipt_id DESC) AS rn
    FROM r WHERE ok) WHERE rn = 1)
SELECT o.bucket, o.object_name, o.listing_id, o.uploaded_at AS last_attempt_at, o.error AS last_error,
       (SELECT count(*) FROM r f
        WHERE f.bucket = o.bucket AND f.object_name = o.object_name AND NOT f.ok
          AND (l.ok_at IS NULL OR f.uploaded_at > l.ok_at
               OR (f.uploaded_at = l.ok_at AND f.receipt_id > l.ok_id))) AS failed_attempts
FROM ordered o LEFT JOIN last_ok l USING (bucket, object_name)
WHERE o.rn = 1 AND NOT o.ok
"""
