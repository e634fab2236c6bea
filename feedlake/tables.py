"""Reading the feed's tables from a folder of Parquet files.

Every table is one Parquet file or folder named ``<table>.parquet`` under a
common folder. Readers only declare the scan; Catalyst prunes columns and
pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RUN_REQUESTS = "run_requests"
PORTAL_LISTINGS = "portal_listings"
PORTAL_FILES = "portal_files"
UPLOAD_RECEIPTS = "upload_receipts"
ANNOUNCEMENTS = "announcements"
STORED_OBJECTS = "stored_objects"
RUN_LOG = "run_log"
OBJECT_CHECKSUMS = "object_checksums"

TABLES = (RUN_REQUESTS, PORTAL_LISTINGS, PORTAL_FILES, UPLOAD_RECEIPTS, ANNOUNCEMENTS, STORED_OBJECTS, RUN_LOG, OBJECT_CHECKSUMS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one table of the feed from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class FeedTables:
    """The feed's tables in one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
