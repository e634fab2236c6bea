"""Shared pieces of the streaming jobs.

Every job reads an append-only landing folder with Structured Streaming and
handles each micro-batch in ``foreachBatch``. Outputs go to
``<table>/batch_id=<n>`` with overwrite, so replaying a batch after a crash
rewrites exactly the same rows; de-duplication looks only at earlier batches,
so a replay does not see its own rows. The checkpoint (offsets and commits)
lives with the outputs in a shared folder, and a restart resumes after the
last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.workspace import overwrite_partitions, path_exists, within_span


def month_of(day: Column | str) -> Column:
    """First day of a date's month: the partition key of the streaming state."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def earlier_batches(spark: SparkSession, table: str, batch_id: int, by: str | None = None,
                    touched: DataFrame | None = None) -> DataFrame | None:
    """Rows that batches before ``batch_id`` wrote to ``table``, if any.

    With ``by`` and ``touched``, only partitions whose ``by`` value occurs
    in ``touched`` are read: an exact repeat of a row always falls in the
    same partition as the row itself.
    """
    if not path_exists(spark, table):
        return None
    prior = spark.read.parquet(table).where(F.col("batch_id") < batch_id)
    if by is not None and touched is not None:
        prior = within_span(prior, by, touched)
    return prior


def write_batch(df: DataFrame, table: str, batch_id: int, by: str | None = None) -> None:
    """Write one micro-batch's rows to ``table``, replacing a replay of it.

    Rows go to ``table/batch_id=<n>``, or with ``by`` to
    ``table/<by>=<v>/batch_id=<n>`` through a dynamic partition overwrite.
    """
    if by is None:
        df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        return
    overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)), table, by, "batch_id")


def read_table(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
    """All batches of ``table``; an empty frame with ``schema`` if none yet."""
    if path_exists(spark, table):
        return spark.read.parquet(table)
    if schema is None:
        raise FileNotFoundError(table)
    return spark.createDataFrame([], schema)


def landing_stream(spark: SparkSession, landing: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet stream over an append-only landing folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle).outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
