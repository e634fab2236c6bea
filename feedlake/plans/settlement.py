"""Settlement records: from gzipped files into one table, and what later runs corrected.

The table is a folder of three Parquet tables that only ever grow: ``records``
(partitioned by settlement date), ``quarantine`` (files that were not loaded,
with the reason) and ``loads`` (which load saw which file). A file counts as its
latest finished load left it, so loading it again replaces its rows without
rewriting others, and a load that broke off is never seen.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from feedlake.functions.records import parse_records
from feedlake.workspace import materialize, new_run_dir, overwrite_partitions, path_exists, within_span

_TEXT = T.StringType()
_PARSED = T.StructType([T.StructField(name, kind) for name, kind in {
    "file_name": _TEXT, "reason": _TEXT, "line_no": T.LongType(), "flow": _TEXT, "settlement_date": T.DateType(), "run_type": _TEXT,
    "created_at": T.TimestampNTZType(), "unit": _TEXT, "period": _TEXT, "value_1": _TEXT, "value_2": _TEXT, "code": _TEXT, "flag": _TEXT,
}.items()])
_SERIES = {
    "flow": "string", "period": "int", "run_type": "string", "created_at": "timestamp_ntz", "file_name": "string", "n_records": "bigint",
    "n_units": "bigint", "total_1": "decimal(22,3)", "total_2": "decimal(22,3)", "settlement_date": "date",
}
# Records that one returned batch holds at most.
_BATCH_ROWS = 50_000


def _parsed(files: DataFrame) -> DataFrame:
    """One row per record, and one per file with its reason and no line number."""
    schema = to_arrow_schema(_PARSED)

    def parse(batches):
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                reason, header, records = parse_records(content.as_py())
                yield pa.RecordBatch.from_pylist([{"file_name": name, "reason": reason}], schema=schema)
                for start in range(0, len(records), _BATCH_ROWS):
                    some = records[start:start + _BATCH_ROWS]
                    number, *fields = zip(*some)
                    columns = [[name] * len(some), [None] * len(some), number, *([h] * len(some) for h in header), *fields]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return files.select("file_name", "content").mapInArrow(parse, _PARSED)


def load_records(files: DataFrame, table: str, work_dir: str) -> None:
    """Load ``files`` (file_name, content) into the table at ``table``.

    Files are parsed once, into ``work_dir``. Damaged and incomplete files go
    to the quarantine. If a name occurs twice, all its files must be equal.
    """
    load = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    spark = files.sparkSession
    # Rows of files and of records lie apart, so that neither reads the other's.
    _parsed(files).withColumn("is_record", F.col("line_no").isNotNull()).write.partitionBy("is_record").parquet(work_dir)
    parsed = spark.read.schema(T.StructType([*_PARSED.fields, T.StructField("is_record", T.BooleanType())])).parquet(work_dir)
    value = T.DecimalType(12, 3)
    records = parsed.where("is_record").select(
        "file_name", "line_no", "flow", "settlement_date", "run_type", "created_at", "unit", F.col("period").cast("int").alias("period"),
        F.col("value_1").cast(value).alias("value_1"), F.col("value_2").cast(value).alias("value_2"), "code", "flag", F.lit(load).alias("load"))
    # Few files per date, and a large date is split over several tasks.
    records.hint("rebalance", "settlement_date").write.mode("append").partitionBy("settlement_date").parquet(f"{table}/records")
    seen = parsed.where("NOT is_record").select("file_name", "reason", F.lit(load).alias("load"))
    seen.where("reason IS NOT NULL").write.mode("append").parquet(f"{table}/quarantine")
    seen.select("file_name", "load").distinct().write.mode("append").parquet(f"{table}/loads")


def _current(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame:
    latest = spark.read.schema("file_name string, load string").parquet(f"{table}/loads").groupBy("file_name").agg(F.max("load").alias("load"))
    return spark.read.schema(schema).parquet(f"{table}/{part}").join(latest, ["file_name", "load"], "left_semi").drop("load")


def settlement_records(spark: SparkSession, table: str) -> DataFrame:
    """The records of all loaded files."""
    rows = _current(spark, table, "records", (
        "file_name string, line_no bigint, flow string, run_type string, created_at timestamp_ntz, unit string, period int, "
        "value_1 decimal(12,3), value_2 decimal(12,3), code string, flag string, load string, settlement_date date"))
    return rows.select("file_name", "line_no", "flow", "settlement_date", "run_type", "created_at", "unit", "period", "value_1", "value_2", "code", "flag")


def quarantined_files(spark: SparkSession, table: str) -> DataFrame:
    """The files that could not be loaded (file_name, reason)."""
    return _current(spark, table, "quarantine", "file_name string, reason string, load string")


def run_revisions(records: DataFrame) -> DataFrame:
    """Totals per settlement day and run, and their change from the run before.

    Of several files of one run, the latest created one counts (then the
    greatest name). Sums are exact. The first run of a day has no change.
    """
    run = ["flow", "settlement_date", "run_type"]
    totals = records.groupBy(*run, "created_at", "file_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("value_1").alias("total_1"), F.sum("value_2").alias("total_2"))
    latest = totals.groupBy(*run).agg(F.max(F.struct("created_at", "file_name", "n_records", "total_1", "total_2")).alias("_f"))
    # A settlement day has a handful of runs.
    before = Window.partitionBy("flow", "settlement_date").orderBy("_f.created_at", "run_type")
    return latest.withColumn("_before", F.lag(F.struct("run_type", "_f")).over(before)).select(
        *run, "_f.created_at", "_f.n_records", "_f.total_1", "_f.total_2", F.col("_before.run_type").alias("previous_run"),
        *[(F.col(f"_f.total_{i}") - F.col(f"_before._f.total_{i}")).alias(f"change_{i}") for i in (1, 2)])


def current_series(spark: SparkSession, series: str) -> DataFrame:
    """The series at ``series``: each settlement day's totals per period, by its newest run."""
    return spark.read.schema(", ".join(map(" ".join, _SERIES.items()))).parquet(series)


def update_current_series(series: str, records: DataFrame) -> None:
    """Bring the series at ``series`` up to date with the ``records`` of some files.

    Per flow and settlement date the file created last counts alone (then the
    greatest name), so files may come in any order, in any batches and again.
    Only settlement dates with a newer file are written.
    """
    spark, day = records.sparkSession, ["flow", "settlement_date"]
    # Totals come before the choice of a file, so that a day's records are never gathered in one task.
    totals = materialize(
        records.groupBy(*day, "created_at", "file_name", "run_type", "period").agg(
            F.count(F.lit(1)).alias("n_records"), F.countDistinct("unit").alias("n_units"),
            F.sum("value_1").cast(_SERIES["total_1"]).alias("total_1"), F.sum("value_2").cast(_SERIES["total_2"]).alias("total_2")),
        new_run_dir(spark, "series-totals"))
    age = F.struct("created_at", "file_name")
    newest = totals.groupBy(*day).agg(F.max(age).alias("_newest"))
    kept = None
    if path_exists(spark, series):
        kept = within_span(current_series(spark, series), "settlement_date", totals)
        held = kept.groupBy(*day).agg(F.max(age).alias("_held"))
        newest = newest.join(held, day, "left").where("_held IS NULL OR _newest > _held").drop("_held")
    newest = materialize(newest, new_run_dir(spark, "series-newest"))
    rows = totals.join(newest, day).where(age == F.col("_newest")).select(*_SERIES)
    if kept is not None:
        # A date is one partition for all flows: those without a newer file stay as they are.
        others = kept.join(newest.select("settlement_date").distinct(), "settlement_date", "left_semi").join(newest, day, "left_anti")
        rows = rows.unionByName(others.select(*_SERIES))
    rows = materialize(rows, new_run_dir(spark, "series-rows"))
    overwrite_partitions(rows.repartition("settlement_date"), series, "settlement_date")
