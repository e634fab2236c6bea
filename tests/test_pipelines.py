"""Ingest, mirror and decompression runs compared with row-by-row versions,
with the stored bytes read back from the store."""

import gzip
import os

import pytest

import brute_force as bf
from feedlake import jobs
from feedlake.sinks.objects import read_object

FOLDERS = os.environ.get("BRUTE_FORCE_FOLDERS", "sf0.01,odd").split(",")


def _rows(rows):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows), key=repr)


@pytest.fixture(params=FOLDERS)
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_backfill_outcomes(spark, tables, scratch):
    got = jobs.backfill_ingest(spark, tables, root=f"{scratch}/store").collect()
    assert _rows(got) == _rows(bf.backfill_ingest(tables))
    for row in got:
        for name in row.filenames:
            assert read_object(f"{scratch}/store", name) == bytes(bf.served_files(tables)[name]["content"])


def test_resume_redoes_open_days_only(spark, tables, scratch):
    got = jobs.ingest_resume(spark, tables, root=f"{scratch}/store").collect()
    assert _rows(got) == _rows(bf.ingest_resume(tables))


def test_mirror_stores_downloadable_files(spark, tables, scratch):
    got = jobs.feed_mirror(spark, tables, root=f"{scratch}/store").collect()
    assert _rows(got) == _rows(bf.feed_mirror(tables))
    served = bf.served_files(tables)
    for row in got:
        if row.ok:
            assert read_object(f"{scratch}/store", row.filename) == bytes(served[row.filename]["content"])


def test_decompress_publish_stores_exact_bytes(spark, tables, scratch):
    expected = bf.decompress_publish(tables)
    if expected == "fails":
        with pytest.raises(Exception, match="not a valid gzip stream"):
            jobs.decompress_publish(spark, tables, root=f"{scratch}/store")
        return
    got = jobs.decompress_publish(spark, tables, root=f"{scratch}/store").collect()
    assert _rows(got) == _rows(expected)
    served = bf.served_files(tables)
    for row in got:
        stored = read_object(f"{scratch}/store", row.object_name)
        assert (bf.gunzip(bytes(served[row.filename]["content"]))[2] or b"") == stored == gzip.decompress(gzip.compress(stored))


def test_decompress_quarantine(spark, tables, scratch):
    got = jobs.decompress_quarantine(spark, tables, root=f"{scratch}/store", quarantine_dir=f"{scratch}/q").collect()
    assert _rows(got) == _rows(bf.decompress_quarantine(tables))
    bad = spark.read.parquet(f"{scratch}/q").collect()
    assert sorted(r.file_name for r in bad) == sorted(r.file_name for r in got if r.reason)


def test_fetch_lenient_and_strict(spark, tables):
    expected = bf.fetch_lenient(tables)
    got = jobs.fetch_lenient(spark, tables).collect()
    assert _rows((r.list_date, r.pos, r.filename, r.status, None if r.content is None else bytes(r.content),
                  r.error is not None) for r in got) == _rows(expected)
    strict = jobs.fetch_strict(spark, tables)
    if any(row[3] != 200 for row in expected):
        with pytest.raises(Exception, match="download failed for"):
            strict.collect()
    else:
        assert len(strict.collect()) == len(expected)
