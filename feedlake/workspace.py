"""Run folders in the cluster's shared checkpoint folder, and materialization.

Jobs with side effects (downloads, uploads, messages) must not run their I/O
twice when a later action re-reads a result, and must survive the loss of an
executor. Their results are therefore written once as Parquet into a fresh
folder under ``spark.checkpoint.dir`` (a folder every executor can reach) and
read back, which also cuts the lineage. ``cache()`` is not enough, since
cached blocks can be evicted and recomputed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: feedlake writes run results to a folder "
            "that all executors share; set it to such a folder"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/feedlake/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def materialize(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Run ``df`` once, write it to ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, table: str, *by: str) -> None:
    """Write ``df`` to ``table``, replacing only the partitions that it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(table)


def within_span(df: DataFrame, columns: str | list[str], values: DataFrame) -> DataFrame:
    """``df`` restricted to the span that ``values`` covers in each of ``columns``.

    One row, the least and greatest values, is collected into a range filter
    per column, so a scan skips the partitions and row groups that cannot
    hold a match. Rows in between are kept; callers join anyway.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    span = values.agg(*[F.struct(F.min(c), F.max(c), F.count_if(F.col(c).isNull())) for c in columns]).first()
    for column, (low, high, n_null) in zip(columns, span):
        inside = F.lit(False) if low is None else F.col(column).between(low, high)
        df = df.where(inside | F.col(column).isNull() if n_null else inside)
    return df
