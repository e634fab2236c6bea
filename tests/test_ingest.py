import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F
from feedlake.sinks.objects import copy_objects, read_object, write_objects

LISTING_SCHEMA = ("listing_id long, request_id long, flow string, list_date date, requested_at timestamp, "
                  "status int, body string, error string")
FILE_SCHEMA = "file_name string, flow string, status int, content_type string, content binary, last_modified timestamp"
DAY = dt.date(2024, 3, 14)
GOLDEN = ["S0142_20240307_II_20240314090000.gz", "S0142_20211115_DF_20240314140804.gz"]


class FailingPortal:
    """A made-up live portal: lists like the tables, and stores every name except one."""

    def __init__(self, tables, name, status, error):
        self.list_days, self.failure = tables.list_days, (name, status, error)

    def download_to_store(self, names, root, keep_statuses):
        name, status, error = self.failure
        bad = F.col("filename") == name
        return names.select(
            "*", F.when(bad, F.lit(status)).otherwise(200).cast("int").alias("status"), F.lit(1).cast("bigint").alias("n_bytes"),
            (~bad).alias("ok"), F.when(bad, F.lit(error)).alias("error"),
            F.lit(None).cast("string").alias("md5"))


def test_writes_reject_escaping_names_and_copies_report_missing_sources(spark, scratch):
    rows = spark.createDataFrame([("ok.gz", bytearray(b"1")), ("../x", bytearray(b"2")), ("/x", bytearray(b"3")),
                                  ("", bytearray(b"4"))], "object_name string, content binary")
    got = {r.object_name: (r.ok, r.n_bytes) for r in write_objects(rows, f"{scratch}/s").collect()}
    assert got == {"ok.gz": (True, 1), "../x": (False, None), "/x": (False, None), "": (False, None)}
    src = f"{scratch}/src"
    os.makedirs(src)
    original = gzip.compress(b"abc")
    with open(f"{src}/f.gz", "wb") as out:
        out.write(original)
    pairs = spark.createDataFrame([(f"{src}/f.gz", "f.gz"), (f"{src}/missing.gz", "m.gz")], "path string, object_name string")
    copied = {r.object_name: (r.ok, r.error is None) for r in copy_objects(pairs, f"{scratch}/s").collect()}
    assert copied == {"f.gz": (True, True), "m.gz": (False, False)}
    assert read_object(f"{scratch}/s", "f.gz") == original
    assert not os.path.exists(f"{scratch}/s/m.gz")


def test_a_failed_write_leaves_no_temporary_file(scratch):
    import pyarrow.fs as pafs

    from feedlake.sinks.objects import put_object

    def broken():
        yield b"part"
        raise OSError("made-up transfer failure")

    for local in (True, False):
        with pytest.raises(OSError):
            put_object(pafs.LocalFileSystem(), scratch, local, "x.gz", broken())
        assert os.listdir(scratch) == []


def test_a_local_folder_has_one_name(scratch):
    from feedlake.sinks.objects import open_store

    assert {open_store(root)[1] for root in (scratch, f"file:{scratch}", f"file://{scratch}")} == {scratch}
