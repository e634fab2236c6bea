"""Gzip checks and decompression over tables of (name, content).

All of these are narrow: each file is checked or decompressed where it is
read, with no shuffle of content. Only :func:`content_duplicates` shuffles,
and then only hashes and names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.archives import OK, gunzip_lenient, gunzip_strict, gzip_report, record_counts
from feedlake.functions.names import csv_object_name


def archive_integrity_check(files: DataFrame) -> DataFrame:
    """Each file's gzip verdict, member count, size, CRLF and UTF-8 flags."""
    return files.select("file_name", "status", gzip_report("content").alias("_r")).select(
        "file_name",
        "status",
        F.col("_r.verdict").alias("verdict"),
        F.col("_r.members").alias("members"),
        F.col("_r.n_bytes").alias("n_bytes"),
        F.col("_r.crlf").alias("crlf"),
        F.col("_r.utf8").alias("utf8"),
    )


def trailer_count_check(files: DataFrame) -> DataFrame:
    """Record lines against the trailer's claimed count, for valid gzip files."""
    counted = files.select("file_name", record_counts("content").alias("_c")).where(F.col("_c.verdict") == OK)
    return counted.select(
        "file_name",
        F.col("_c.n_records").alias("n_records"),
        F.col("_c.trailer_count").alias("trailer_count"),
        F.coalesce(F.col("_c.n_records") == F.col("_c.trailer_count"), F.lit(False)).alias("matches"),
    )


def decompress_files(files: DataFrame, name_col: str = "filename") -> DataFrame:
    """Exact decompressed bytes of every file; a bad stream fails the job.

    An empty file stays empty. Columns: filename, object_name, content, n_bytes, sha.
    """
    out = files.select(
        F.col(name_col).alias("filename"),
        csv_object_name(F.col(name_col)).alias("object_name"),
        gunzip_strict(F.col(name_col), F.col("content"), empty_ok=True).alias("content"),
    )
    return out.select(
        "filename",
        "object_name",
        "content",
        F.length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("sha"),
    )


def decompress_or_quarantine(files: DataFrame) -> DataFrame:
    """Decompressed bytes for valid gzip files, the verdict as reason otherwise.

    Columns: file_name, object_name, content, n_bytes, sha, reason.
    """
    out = files.select("file_name", gunzip_lenient("content").alias("_g"))
    ok = F.col("_g.verdict") == OK
    return out.select(
        "file_name",
        F.when(ok, csv_object_name("file_name")).alias("object_name"),
        F.col("_g.content").alias("content"),
        F.when(ok, F.length("_g.content")).cast("bigint").alias("n_bytes"),
        F.when(ok, F.sha2("_g.content", 256)).alias("sha"),
        F.when(~ok, F.col("_g.verdict")).alias("reason"),
    )


def content_duplicates(files: DataFrame) -> DataFrame:
    """Groups of two or more files whose decompressed bytes are identical.

    Files are grouped by the SHA-256 of their decompressed bytes; only the
    hash, length and name travel through the shuffle.
    """
    checked = files.select("file_name", gzip_report("content").alias("_r")).where(F.col("_r.verdict") == OK)
    grouped = checked.groupBy(F.col("_r.sha").alias("sha")).agg(
        F.first(F.col("_r.n_bytes")).alias("n_bytes"),
        F.count(F.lit(1)).cast("int").alias("n_names"),
        F.array_sort(F.collect_list("file_name")).alias("names"),
    )
    return grouped.where(F.col("n_names") >= 2)
