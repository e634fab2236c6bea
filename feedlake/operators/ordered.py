"""The previous row of each group in a given order, safe for very large groups.

A window partitioned by the group key puts a whole group in one task, so
one group holding a large share of the rows stalls the job. Here rows are
range-partitioned and sorted by (group, order) instead, which spreads a large
group over many tasks, and each row gets a consecutive global index:

1. after the range partitioning and sort, ``monotonically_increasing_id``
   increases in sort order (partition id in the high bits, row number in
   the low ones); the rows are written once to pin those ids;
2. the per-partition row counts (one row per partition) give each
   partition's offset;
3. a row's predecessor is the row whose index is one less, found by an
   equi-join on unique, evenly spread indexes; it counts only if it belongs
   to the same group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.workspace import materialize

_ROW_BITS = 33


def _indexed(df: DataFrame, keys: list[str], order: list[str], work_dir: str, partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted, with ``_pid`` and a consecutive ``_idx``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    pinned = materialize(
        sorted_rows.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()),
        f"{work_dir}/ordered",
    )
    # One row per partition: small by construction, so broadcasting it is safe.
    sizes = pinned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return pinned.join(F.broadcast(offsets), "_pid").withColumn("_idx", F.col("_offset") + local)


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], carry: list[str], work_dir: str,
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``prev_<c>`` for each ``c`` of ``carry`` from the preceding row.

    The preceding row is the previous one in (``keys``, ``order``) order with
    the same ``keys``; the ``prev_`` columns are null for a group's first
    row. ``order`` must make the order total within a group.
    """
    indexed = _indexed(df, keys, order, work_dir, partitions)
    before = indexed.select(
        (F.col("_idx") + 1).alias("_idx"),
        *[F.col(k).alias(f"_prev_key_{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"prev_{c}") for c in carry],
    )
    joined = indexed.join(before, "_idx", "left")
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_prev_key_{i}"))
    return joined.select(
        *df.columns,
        *[F.when(same, F.col(f"prev_{c}")).alias(f"prev_{c}") for c in carry],
    )


def last_marked(df: DataFrame, keys: list[str], order: list[str], marked: str, carry: list[str], work_dir: str,
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``last_<c>`` from the latest marked row at or before each row.

    Rows are taken in (``keys``, ``order``) order; a row is marked when the
    boolean column ``marked`` is true. The lookup runs in two balanced steps:
    a running maximum within each range partition (never more than one
    partition's rows per group), then, for rows with no marked row before
    them in their partition, the last marked row of the same group in an
    earlier partition (one row per partition and group). ``keys`` must not be
    null.
    """
    indexed = _indexed(df, keys, order, work_dir, partitions)
    mark = F.when(F.col(marked), F.col("_idx"))
    within = Window.partitionBy("_pid", *keys).orderBy("_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = indexed.withColumn("_local", F.max(mark).over(within))
    ends = indexed.groupBy("_pid", *keys).agg(F.max(mark).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_in", F.max("_end").over(earlier)).select("_pid", *keys, "_in")
    chosen = local.join(carried, ["_pid", *keys], "left").withColumn("_ref", F.coalesce("_local", "_in"))
    marked_rows = indexed.where(F.col(marked)).select(
        F.col("_idx").alias("_ref"), *[F.col(c).alias(f"last_{c}") for c in carry]
    )
    return chosen.join(marked_rows, "_ref", "left").select(*df.columns, *[f"last_{c}" for c in carry])
