"""From day answers to manifests, URLs, object names and announcements.

These are pure transforms built from Spark expressions: no I/O, no Python on
the executors except the JSON writer of :func:`manifest_message`, which runs
once per announced day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json_doc import names_json_bytes
from feedlake.functions.names import csv_object_name, download_url
from feedlake.sources.listings import distinct_names

DEFAULT_FLOW = "s0142"
DEFAULT_DOWNLOAD_URL = "https://feed.invalid/download"


def previous_day(as_of: _dt.date | str | Column | None = None) -> Column:
    """The calendar day before ``as_of``; by default before the session's today.

    ``current_date()`` is evaluated once per query, so every row of a run
    sees the same day.
    """
    if as_of is None:
        day = F.current_date()
    elif isinstance(as_of, Column):
        day = as_of
    else:
        day = F.lit(as_of).cast("date")
    return F.date_sub(day, 1)


def previous_day_filter(df: DataFrame, as_of=None, date_col: str = "list_date") -> DataFrame:
    """Rows whose ``date_col`` is the day before ``as_of``, unchanged."""
    return df.where(F.col(date_col) == previous_day(as_of))


def flow_filter(files: DataFrame, flow: str = DEFAULT_FLOW, name_col: str = "file_name") -> DataFrame:
    """Rows whose name contains the flow code, both lower-cased.

    The code is stripped of surrounding blanks; the row's own flow column is
    not consulted, as the portal's filter only sees names.
    """
    code = flow.strip().lower()
    return files.where(F.instr(F.lower(F.col(name_col)), code) > 0)


def has_files(kind: Column, members: Column, status: Column) -> Column:
    """The answer is HTTP 200 with a JSON object naming at least one file."""
    return F.coalesce((status == 200) & (kind == "object") & (F.size(members) > 0), F.lit(False))


def empty_day_gate(answers: DataFrame) -> DataFrame:
    """Per day answer: ``has_files``, which gates downloads and announcements."""
    return answers.select(
        "list_date", has_files(F.col("kind"), F.col("members"), F.col("status")).alias("has_files")
    )


def manifest_explode(answers: DataFrame, keys: tuple[str, ...] = ("list_date",)) -> DataFrame:
    """One row per distinct listed name of each usable answer, in document order.

    ``pos`` numbers names from 0; a repeated name keeps its first position.
    Columns: ``keys``, pos, filename.
    """
    ok = answers.where(
        F.coalesce((F.col("status") == 200) & (F.col("kind") == "object"), F.lit(False))
    )
    return explode_names(ok, keys)


def explode_names(answers: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(keys, pos, filename) for each distinct name of ``members``, in order."""
    return answers.select(
        *keys, F.posexplode(distinct_names(F.col("members"))).alias("pos", "filename")
    ).withColumn("pos", F.col("pos").cast("int"))


def filenames_by_date(manifest: DataFrame, keys: tuple[str, ...] = ("list_date",)) -> DataFrame:
    """Per day: n_files and the names in listing order (by ``pos``).

    A day's names come from one listing body, so each group is bounded by
    the size of one response.
    """
    grouped = manifest.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("pos", "filename"))).alias("_named")
    )
    return grouped.select(
        *keys,
        F.size("_named").cast("int").alias("n_files"),
        F.col("_named.filename").alias("filenames"),
    )


def message_key(list_date: Column) -> Column:
    """``YYYY-MM-DD_filenames`` for a list date."""
    return F.concat(F.date_format(list_date, "yyyy-MM-dd"), F.lit("_filenames"))


def manifest_message(by_date: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One announcement per day with files: msg_key and msg_value.

    ``msg_value`` is the UTF-8 JSON array of the names, two-space indent,
    no trailing newline. Columns: ``keys``, msg_key, msg_value.
    """
    return by_date.where(F.size("filenames") > 0).select(
        *keys,
        message_key(F.col("list_date")).alias("msg_key"),
        names_json_bytes("filenames").alias("msg_value"),
    )


def request_plan(manifest: DataFrame, base_url: str = DEFAULT_DOWNLOAD_URL) -> DataFrame:
    """The download URL of each manifest row; the name is form-encoded."""
    return manifest.select("list_date", "pos", "filename", download_url(base_url, "filename").alias("url"))


def object_names(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Each name with its ``.csv`` object name (base name, every .gz replaced)."""
    return files.select(
        F.col(name_col).alias("filename"), csv_object_name(F.col(name_col)).alias("object_name")
    )


# Reference SQL (DuckDB, tables registered as views under their names).

FLOW_FILTER_SQL = """
SELECT file_name, flow, status, content_type, last_modified FROM portal_files
WHERE contains(lower(file_name), 's0142')
"""

OBJECT_NAMES_SQL = r"""
SELECT file_name AS filename,
       replace(regexp_extract(file_name, '([^/\\]*)$', 1), '.gz', '.csv') AS object_name
FROM portal_files
"""
