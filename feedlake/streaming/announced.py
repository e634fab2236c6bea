"""Decompress files as the announcement topics name them.

Spark's keyed streaming state holds one row per announced name: the time of
its first announcement. A record that arrives late but was published earlier
corrects that row, and a repeated record changes nothing. A name that is new
to the state is taken from the raw store, decompressed and stored, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.archives import OK, gunzip_lenient
from feedlake.functions.names import csv_object_name
from feedlake.sinks.objects import write_objects
from feedlake.sources.announcements import RECORD_KEY, decode_records
from feedlake.streaming.common import earlier_batches, landing_stream, read_table, run_available, write_batch
from feedlake.workspace import path_exists

FILES = "filename string, outcome string, object_name string, n_bytes bigint"


def _store_decompressed(names: DataFrame, portal, root: str) -> DataFrame:
    """Decompress the names' bodies into ``root``; see FILES for the columns."""
    got = portal.download(names).select(
        "filename", F.coalesce(F.col("status") == 200, F.lit(False)).alias("served"), gunzip_lenient("content").alias("_g"))
    outcome = F.when(~F.col("served"), "missing").when(F.col("_g.verdict") != OK, "bad_archive")
    staged = got.select("filename", csv_object_name("filename").alias("object_name"), F.col("_g.content").alias("content"), outcome.alias("outcome"))
    written = write_objects(staged, root, keep=["filename", "object_name", "outcome"], error_col="outcome")
    # A store that fails must stop the batch, so that it is tried again; a name that cannot be an object never will be.
    unwritable = F.col("error").startswith("rejected name")
    broken = F.col("outcome").isNull() & ~F.col("ok") & ~unwritable
    settled = F.when(broken, F.raise_error(F.concat(F.lit("could not store "), "filename", F.lit(": "), "error")).cast("string")).otherwise(
        F.coalesce("outcome", F.when(F.col("ok"), "decompressed"), F.lit("unwritable")))
    return written.select("filename", settled.alias("outcome"), F.when(F.col("ok"), F.col("object_name")).alias("object_name"), "n_bytes")


def announced_decompress_stream(spark: SparkSession, landing: str, schema, portal, root: str, out: str, checkpoint: str,
                                max_files: int | None = None) -> None:
    """Process the announcement records that ``landing`` holds now, and return.

    ``portal`` is the raw store: anything with a ``download`` of names.
    Decompressed files go to ``root/<name .gz→.csv>``, tables to ``out``. Run
    it again as records arrive; a restart goes on after the last finished
    batch. Files that the store lacks or that are no valid gzip streams are
    settled as such and not tried again. Unusable records are set aside (see
    :func:`read_unusable`).
    """
    files, times = f"{out}/files", f"{out}/times"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The state must be updated once, so its rows are written before they are used.
        staged = f"{out}/staging/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(staged)
        named = spark.read.parquet(staged)
        known = earlier_batches(spark, times, batch_id)
        if known is not None:
            known = known.groupBy("filename").agg(F.min("first_announced_at").alias("known_at"))
            named = named.join(known, "filename", "left").where("known_at IS NULL OR first_announced_at < known_at")
        else:
            named = named.withColumn("known_at", F.lit(None).cast("timestamp"))
        # A batch that stopped after its files were stored does not store them again.
        if not path_exists(spark, f"{files}/batch_id={batch_id}/_SUCCESS"):
            write_batch(_store_decompressed(named.where("known_at IS NULL").select("filename"), portal, root), files, batch_id)
        write_batch(named.select("filename", "first_announced_at"), times, batch_id)

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/unusable", batch_id)

    records = decode_records(landing_stream(spark, landing, schema, max_files))
    names = records.where("usable").select(F.explode("names").alias("filename"), "timestamp")
    run_available(names.groupBy("filename").agg(F.min("timestamp").alias("first_announced_at")), handle, f"{checkpoint}/files", mode="update")
    run_available(records.where("NOT usable").select(*RECORD_KEY, "reason"), set_aside, f"{checkpoint}/unusable")


def read_decompressed(spark: SparkSession, out: str) -> DataFrame:
    """One row per announced name: filename, first_announced_at, outcome, object_name, n_bytes.

    ``outcome`` is decompressed, missing, bad_archive or unwritable (the name
    cannot be an object's); the last two columns are null but for the first.
    """
    times = read_table(spark, f"{out}/times", "filename string, first_announced_at timestamp")
    first = times.groupBy("filename").agg(F.min("first_announced_at").alias("first_announced_at"))
    files = read_table(spark, f"{out}/files", FILES)
    return first.join(files, "filename").select("filename", "first_announced_at", "outcome", "object_name", "n_bytes")


def read_unusable(spark: SparkSession, out: str) -> DataFrame:
    """Topic, partition, offset and reason of each record that announces nothing."""
    return read_table(spark, f"{out}/unusable", "topic string, partition int, offset bigint, reason string").select(*RECORD_KEY, "reason").distinct()
