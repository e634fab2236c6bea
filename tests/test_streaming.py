import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from feedlake.plans.catalog import merge_listings, merge_receipts, read_archive, read_catalog
from feedlake.sinks.objects import copy_objects, read_object
from feedlake.sources.listings import latest_usable_per_day
from feedlake.streaming import announced, monitors
from feedlake.streaming.files import ingest_new_files, read_ingested, read_quarantined

RECEIPTS = "receipt_id long, listing_id long, object_name string, bucket string, ok boolean, error string, uploaded_at timestamp"
LISTINGS = ("listing_id long, request_id long, flow string, list_date date, requested_at timestamp, status int, "
            "body string, error string")
RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
T0 = dt.datetime(2024, 5, 1, 10, 0)


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_receipt_monitor_counts_each_receipt_once_across_restarts(spark, scratch):
    # Made-up receipts: a repeat in a later batch and a receipt arriving a week late.
    batch1 = [(1, 7, "a.gz", "b1", True, None, T0), (2, 7, "b.gz", "b1", False, "timeout", T0 + dt.timedelta(minutes=5)),
              (3, 7, "a.gz", "b1", True, None, T0 + dt.timedelta(minutes=70))]
    batch2 = [(1, 7, "a.gz", "b1", True, None, T0), (4, None, "c.gz", "b2", True, None, T0 - dt.timedelta(days=7))]
    landing, out, ck = (f"{scratch}/{n}" for n in ("landing", "out", "ck"))
    for rows in (batch1, batch2, batch2):
        _land(spark, rows, RECEIPTS, landing)
        monitors.receipt_monitor_stream(spark, landing, spark.createDataFrame([], RECEIPTS).schema, out, ck)
    got = sorted(tuple(r) for r in monitors.read_hourly_receipts(spark, out).collect())
    assert got == [("b1", T0, 1, 1, 2), ("b1", T0 + dt.timedelta(hours=1), 1, 0, 1),
                   ("b2", T0 - dt.timedelta(days=7), 1, 0, 1)]


def test_listing_manifest_stream_handles_each_listing_once(spark, scratch):
    rows = [(1, None, " s0142", dt.date(2024, 5, 1), T0, 200, '{"b.gz":1,"a.gz":2,"b.gz":3}', None),
            (2, None, "s0142", dt.date(2024, 5, 2), T0, 200, "[]", None),
            (3, None, "s0142", dt.date(2024, 5, 3), T0, None, None, "reset")]
    landing, out, ck = (f"{scratch}/{n}" for n in ("landing", "out", "ck"))
    schema = spark.createDataFrame([], LISTINGS).schema
    for part in (rows[:1], rows, rows[2:]):
        _land(spark, part, LISTINGS, landing)
        monitors.listing_manifest_stream(spark, landing, schema, out, ck)
    got = sorted((r.listing_id, r.flow, r.pos, r.filename) for r in monitors.read_listing_manifest(spark, out).collect())
    assert got == [(1, "S0142", 0, "b.gz"), (1, "S0142", 1, "a.gz")]
    quarantine = sorted(tuple(r) for r in spark.read.parquet(f"{out}/quarantine").select("listing_id", "reason").collect())
    assert quarantine == [(2, "not_object"), (3, "no_response")]


def test_announcement_consumer_keeps_latest_record_per_day(spark, scratch):
    key = bytearray(b"2024-05-01_filenames")
    rows = [(key, bytearray(b'["a.gz", "b.gz"]'), "feed.s0142.files", 0, 1, T0, 0),
            (key, bytearray(b'["c.gz", "c.gz", "a.gz"]'), "feed.s0142.files", 0, 2, T0 + dt.timedelta(hours=1), 0),
            (None, bytearray(b"x"), "feed.s0142.files", 0, 3, T0, 0),
            (bytearray(b"2024-02-30_filenames"), bytearray(b"[]"), "feed.s0142.files", 1, 1, T0, 0)]
    landing, out, ck = (f"{scratch}/{n}" for n in ("landing", "out", "ck"))
    schema = spark.createDataFrame([], RECORDS).schema
    for part in (rows[1:], rows[:1], rows):
        _land(spark, part, RECORDS, landing)
        monitors.announcement_consumer_stream(spark, landing, schema, out, ck)
    got = sorted((r.flow, str(r.list_date), r.pos, r.filename, r.n_versions) for r in monitors.read_announced(spark, out).collect())
    assert got == [("S0142", "2024-05-01", 0, "c.gz", 2), ("S0142", "2024-05-01", 1, "a.gz", 2)]


def test_merges_do_not_depend_on_batch_order_or_repeats(spark, scratch):
    day = dt.date(2024, 5, 1)
    listing_rows = [(1, None, "s0142", day, T0, 200, '{"a.gz":1}', None),
                    (2, None, " s0142 ", day, T0 + dt.timedelta(hours=1), 200, '{"a.gz":1,"b.gz":2}', None),
                    (3, None, "S0142", day, T0 + dt.timedelta(hours=2), 500, "oops", "500"),
                    (2, None, " s0142 ", day, T0 + dt.timedelta(hours=1), 200, '{"a.gz":1,"b.gz":2}', None)]
    listings = spark.createDataFrame(listing_rows, LISTINGS)
    results = []
    for order, name in (([0, 1, 2], "one"), ([2, 1, 0, 0], "two")):
        archive = f"{scratch}/archive-{name}"
        for i in order:
            merge_listings(spark, archive, listings.where(F.col("listing_id") == i + 1))
        results.append(sorted((r.listing_id, r.flow, r.usable, r.latest) for r in read_archive(spark, archive).collect()))
    assert results[0] == results[1] == [(1, "S0142", True, False), (2, "S0142", True, True), (3, "S0142", False, False)]
    chosen = latest_usable_per_day(listings).collect()[0]
    assert chosen.listing_id == 2

    receipts = spark.createDataFrame([(1, 1, "a.gz", "b", False, "x", T0), (2, 1, "a.gz", "b", True, None, T0 + dt.timedelta(1)),
                                      (3, 1, "a.gz", "b", False, "y", T0 + dt.timedelta(2)), (4, 1, "c.gz", "b", True, None, T0)],
                                     RECEIPTS)
    objects = spark.createDataFrame([("store://b/a.gz", T0, 1, 1)], "path string, modificationTime timestamp, length long, generation long")
    catalogs = []
    for order, name in (([1, 2, 3, 4], "one"), ([4, 3, 3, 1, 2], "two")):
        catalog = f"{scratch}/catalog-{name}"
        for i in order:
            merge_receipts(spark, catalog, receipts.where(F.col("receipt_id") == i))
        catalogs.append(sorted(tuple(r) for r in read_catalog(spark, catalog, objects).collect()))
    assert catalogs[0] == catalogs[1]
    assert [c[:3] + c[4:] for c in catalogs[0]] == [
        ("b", "a.gz", 3, False, T0 + dt.timedelta(1), 3, 2, True), ("b", "c.gz", 4, True, T0, 1, 0, False)]


def test_folder_ingest_processes_each_file_once_across_restarts(spark, scratch):
    landing, out, state = (f"{scratch}/{n}" for n in ("landing", "out", "state"))
    os.makedirs(landing)
    # Made-up landed files: valid, multi-member, underscore-named, zero-byte, truncated.
    files = {"a.gz": gzip.compress(b"BPV|1\r\n"), "_b.gz": gzip.compress(b"x") + gzip.compress(b"\xff"),
             "zero.gz": b"", "cut.gz": gzip.compress(b"y" * 1000)[:20]}
    for i, (name, data) in enumerate(files.items()):
        with open(f"{landing}/{name}", "wb") as out_file:
            out_file.write(data)
        ingest_new_files(spark, landing, out, state)
    assert ingest_new_files(spark, landing, out, state) == 0
    got = sorted(tuple(r) for r in read_ingested(spark, state).collect())
    assert got == [("_b.gz", "_b.csv", 2), ("a.gz", "a.csv", 7)]
    with open(f"{out}/_b.csv", "rb") as stored:
        assert stored.read() == b"x\xff"
    assert sorted(tuple(r) for r in read_quarantined(spark, state).collect()) == [("cut.gz", "truncated"), ("zero.gz", "empty")]


def test_a_file_whose_write_failed_is_taken_again(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    os.makedirs(landing)
    with open(f"{landing}/a.gz", "wb") as out_file:
        out_file.write(gzip.compress(b"kept"))
    with open(f"{scratch}/no-folder", "w") as out_file:
        out_file.write("a store cannot be made here")
    assert ingest_new_files(spark, landing, f"{scratch}/no-folder", state) == 1
    assert read_ingested(spark, state).count() == 0
    assert ingest_new_files(spark, landing, f"{scratch}/store", state) == 1
    assert [tuple(r) for r in read_ingested(spark, state).collect()] == [("a.gz", "a.csv", 4)]
    assert ingest_new_files(spark, landing, f"{scratch}/store", state) == 0


def test_an_empty_announcement_clears_its_day(spark, scratch):
    key, landing, out = bytearray(b"2024-05-01_filenames"), f"{scratch}/landing", f"{scratch}/out"
    for n, value in enumerate([b'["a.gz"]', b"[]"]):
        _land(spark, [(key, bytearray(value), "feed.s0142.files", 0, n, T0 + dt.timedelta(hours=n), 0)], RECORDS, landing)
        monitors.announcement_consumer_stream(spark, landing, spark.createDataFrame([], RECORDS).schema, out, f"{scratch}/ck")
        assert monitors.read_announced(spark, out).count() == 1 - n


def test_the_latest_answer_may_list_no_files(spark, scratch):
    day = dt.date(2024, 5, 1)
    rows = [(1, None, "s0142", day, T0, 200, '{"a.gz":1}', None), (2, None, "s0142", day, T0 + dt.timedelta(hours=1), 200, "{}", None)]
    merge_listings(spark, f"{scratch}/archive", spark.createDataFrame(rows, LISTINGS))
    got = sorted((r.listing_id, r.usable, r.latest) for r in read_archive(spark, f"{scratch}/archive").collect())
    assert got == [(1, True, False), (2, False, True)]


def test_announced_days_of_a_month_share_a_partition(spark, scratch):
    # Made-up announcements of 50 days in two months; one day of the first month is announced again later.
    days = [dt.date(2024, 5, 1) + dt.timedelta(days=i) for i in range(50)]
    rows = [(bytearray(f"{d}_filenames".encode()), bytearray(f'["{d}.gz"]'.encode()), "feed.s0142.files", 0, i, T0, 0) for i, d in enumerate(days)]
    again = [(bytearray(b"2024-05-02_filenames"), bytearray(b'["new.gz"]'), "feed.s0142.files", 0, 99, T0 + dt.timedelta(hours=1), 0)]
    landing, out, ck = (f"{scratch}/{n}" for n in ("landing", "out", "ck"))
    for part in (rows, again):
        _land(spark, part, RECORDS, landing)
        monitors.announcement_consumer_stream(spark, landing, spark.createDataFrame([], RECORDS).schema, out, ck)
    got = {r.list_date: (r.filename, r.n_versions) for r in monitors.read_announced(spark, out).collect()}
    assert got == {d: (f"{d}.gz", 1) for d in days} | {days[1]: ("new.gz", 2)}
    assert len([name for name in os.listdir(f"{out}/announced") if "=" in name]) == 2


def test_files_are_decompressed_on_their_way_into_the_store(spark, scratch):
    good = gzip.compress(b"a\r\n") + gzip.compress(b"\xff" * 100_000)
    # Made-up archives, some of them broken on purpose.
    files = {"good.gz": good, "none.gz": gzip.compress(b""), "cut.gz": good[:-3], "tail.gz": good + b"x", "page.gz": b"<html>", "zero.gz": b""}
    os.makedirs(f"{scratch}/in")
    for name, body in files.items():
        with open(f"{scratch}/in/{name}", "wb") as out:
            out.write(body)
    rows = spark.createDataFrame([(f"{scratch}/in/{n}", n) for n in files] + [(f"{scratch}/in/good.gz", "../up")], "path string, object_name string")
    got = {r.object_name: (r.ok, r.n_bytes, r.error) for r in copy_objects(rows, f"{scratch}/store", gunzip=True).collect()}
    assert got.pop("../up")[0] is False
    assert got == {"good.gz": (True, 100_003, None), "none.gz": (True, 0, None), "cut.gz": (False, None, "truncated"),
                   "tail.gz": (False, None, "truncated"), "page.gz": (False, None, "not_gzip"), "zero.gz": (False, None, "empty")}
    assert read_object(f"{scratch}/store", "good.gz") == b"a\r\n" + b"\xff" * 100_000
    assert sorted(os.listdir(f"{scratch}/store")) == ["good.gz", "none.gz"]
