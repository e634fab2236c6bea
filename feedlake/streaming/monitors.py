"""Streaming jobs over the receipt log, listing responses and announcements.

Each ``*_stream`` function processes what the landing folder holds now and
returns; run it again (or with a processing-time trigger) as data arrives.
Each ``read_*`` function returns the job's current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.names import flow_label, utc_date
from feedlake.sources.announcements import RECORD_KEY, decode_records
from feedlake.sources.listings import LISTING_COLUMNS, distinct_names, listing_reason, with_shape
from feedlake.streaming.common import (
    earlier_batches,
    landing_stream,
    month_of,
    read_table,
    run_available,
    write_batch,
)
from feedlake.workspace import overwrite_partitions, path_exists, within_span

DAY = ["flow", "list_date"]


# Upload receipts: hourly counts per bucket ---------------------------------


def receipt_monitor_stream(spark: SparkSession, landing: str, schema, out: str, checkpoint: str,
                           max_files: int | None = None) -> None:
    """Keep the de-duplicated receipt log that the hourly counts are read from.

    A receipt counts once, even when it arrives again in a later batch, and
    late receipts count whatever their delay, so the counts always equal a
    batch count over the whole log. Distinct object counts are why the state
    is the log itself rather than running sums.
    """
    log = f"{out}/receipts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["receipt_id"]).withColumn("month", month_of(utc_date("uploaded_at")))
        prior = earlier_batches(spark, log, batch_id, by="month", touched=rows)
        if prior is not None:
            rows = rows.join(prior.select("receipt_id"), "receipt_id", "left_anti")
        write_batch(rows.withColumn("window_start", F.window("uploaded_at", "1 hour").start), log, batch_id, by="month")

    run_available(landing_stream(spark, landing, schema, max_files), handle, checkpoint)


def read_hourly_receipts(spark: SparkSession, out: str) -> DataFrame:
    """Per (bucket, UTC hour): successful and failed receipts, distinct objects."""
    log = spark.read.parquet(f"{out}/receipts")
    return log.groupBy("bucket", "window_start").agg(
        F.sum(F.when(F.col("ok"), 1).otherwise(0)).cast("bigint").alias("n_ok"),
        F.sum(F.when(~F.col("ok"), 1).otherwise(0)).cast("bigint").alias("n_failed"),
        F.countDistinct("object_name").alias("n_objects"),
    )


# Listing responses: manifest rows ------------------------------------------


def listing_manifest_stream(spark: SparkSession, landing: str, schema, out: str, checkpoint: str,
                            max_files: int | None = None) -> None:
    """Append manifest rows once per listing; quarantine unusable responses."""
    seen, manifest, quarantine = f"{out}/seen", f"{out}/manifest", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*LISTING_COLUMNS).dropDuplicates(["listing_id"]).withColumn("month", month_of("list_date"))
        prior = earlier_batches(spark, seen, batch_id, by="month", touched=rows)
        if prior is not None:
            rows = rows.join(prior.select("listing_id"), "listing_id", "left_anti")
        shaped = with_shape(rows).withColumn(
            "reason", listing_reason(F.col("status"), F.col("body"), F.col("kind"), F.col("members"))
        )
        staged = f"{out}/staging/batch_id={batch_id}"
        shaped.drop("body").write.mode("overwrite").parquet(staged)
        checked = spark.read.parquet(staged)
        write_batch(
            checked.where(F.col("reason").isNull()).select(
                "listing_id", flow_label("flow").alias("flow"), "list_date", "requested_at",
                F.posexplode(distinct_names(F.col("members"))).alias("pos", "filename"),
            ).withColumn("pos", F.col("pos").cast("int")),
            manifest, batch_id,
        )
        write_batch(checked.where(F.col("reason").isNotNull()).select("listing_id", "reason"), quarantine, batch_id)
        write_batch(checked.select("listing_id", "month"), seen, batch_id, by="month")

    run_available(landing_stream(spark, landing, schema, max_files), handle, checkpoint)


def read_listing_manifest(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/manifest").select(
        "listing_id", "flow", "list_date", "requested_at", "pos", "filename"
    )


# Announcements: announced files per flow and day ---------------------------


def announcement_consumer_stream(spark: SparkSession, landing: str, schema, out: str, checkpoint: str,
                                 max_files: int | None = None) -> None:
    """Keep, per (flow, list_date), the names of its latest usable announcement.

    Usable records go to a record log; each batch recomputes only the months it
    touched from that log and replaces their partitions of the table. A
    partition per flow and day would be a folder for every few names.
    Unusable records are quarantined with topic, partition and offset.
    """
    seen, records = f"{out}/seen", f"{out}/records"
    quarantine, table = f"{out}/quarantine", f"{out}/announced"

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = f"{out}/staging/batch_id={batch_id}"
        decode_records(batch.dropDuplicates(RECORD_KEY)).drop("key", "value").withColumn(
            "month", month_of("list_date")).write.mode("overwrite").parquet(staged)
        decoded = spark.read.parquet(staged)
        # A repeated record is an exact copy, so its key names the same day.
        prior = earlier_batches(spark, seen, batch_id, by="month", touched=decoded)
        if prior is not None:
            fresh = f"{out}/staging-new/batch_id={batch_id}"
            decoded.join(prior.select(*RECORD_KEY), RECORD_KEY, "left_anti").write.mode("overwrite").parquet(fresh)
            decoded = spark.read.parquet(fresh)
        write_batch(decoded.select(*RECORD_KEY, "month"), seen, batch_id, by="month")
        write_batch(decoded.where("usable").select(*RECORD_KEY, "flow", "list_date", "month", "timestamp", "names"),
                    records, batch_id, by="month")
        write_batch(decoded.where(~F.col("usable")).select(*RECORD_KEY, "reason"), quarantine, batch_id)
        touched = decoded.where("usable").select("month").distinct()
        if touched.limit(1).count() == 0:
            return
        every = within_span(spark.read.parquet(records).where(F.col("batch_id") <= batch_id), "month", touched)
        latest = every.join(touched, "month", "left_semi").groupBy(*DAY, "month").agg(
            F.max(F.struct("timestamp", "partition", "offset", "names")).alias("_last"),
            F.countDistinct(*RECORD_KEY).cast("int").alias("n_versions"),
        )
        # A day whose latest record names no files keeps one row without a name, which replaces its older ones.
        exploded = latest.select(
            *DAY, "month", F.posexplode_outer(F.array_distinct("_last.names")).alias("pos", "filename"),
            F.col("_last.timestamp").alias("announced_at"), "n_versions",
        ).withColumn("pos", F.col("pos").cast("int"))
        # The replaced months are computed from the record log, never from the
        # table being overwritten, so they are written straight into it.
        overwrite_partitions(exploded.hint("rebalance", "month"), table, "month")

    run_available(landing_stream(spark, landing, schema, max_files), handle, checkpoint)


def read_announced(spark: SparkSession, out: str) -> DataFrame:
    table = f"{out}/announced"
    if not path_exists(spark, table):
        return read_table(spark, table, schema="flow string, list_date date, pos int, filename string, "
                                               "announced_at timestamp, n_versions int")
    return spark.read.parquet(table).where("pos IS NOT NULL").select("flow", "list_date", "pos", "filename", "announced_at", "n_versions")
