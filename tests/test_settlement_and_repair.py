"""Settlement records, run revisions, delivery checks and bucket repairs, against plain Python versions."""

import base64
import datetime as dt
import gzip
import hashlib
import os
import pathlib
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import brute_force as bf
from feedlake import jobs
from feedlake.functions.records import parse_records
from feedlake.plans.settlement import current_series, load_records, quarantined_files, settlement_records, update_current_series
from feedlake.sinks.objects import read_object


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _text(*records, header="HDR|S0142|20240105|SF|20240106120000", count=None):
    return gzip.compress("\r\n".join([header, *records, f"FTR|{len(records) if count is None else count}", ""]).encode())


def _records(tables):
    """Rows of all whole files, found without the library's parser."""
    for f in bf.load(tables, "portal_files"):
        if f["status"] != 200:
            continue
        try:
            lines = [x.removesuffix(b"\r") for x in gzip.decompress(f["content"]).split(b"\n")]
            tag, flow, day, run, made = lines[0].decode().split("|")
            head = (flow, dt.datetime.strptime(day, "%Y%m%d").date(), run, dt.datetime.strptime(made, "%Y%m%d%H%M%S"))
            rows = []
            for n, line in enumerate(lines, 1):
                if line[:4] == b"BPV|":
                    _, unit, period, one, two, code, flag = line.decode().split("|")
                    rows.append((f["file_name"], n, *head, unit, int(period), Decimal(one), Decimal(two), code, flag))
            last = [x for x in lines if x][-1]
        except (ValueError, OSError, EOFError, IndexError):
            continue
        if tag == "HDR" and last == b"FTR|%d" % len(rows):
            yield from rows


def test_records_are_those_of_whole_files(spark, tables):
    got = [tuple(r) for r in jobs.settlement_records_load(spark, tables).collect()]
    assert got and sorted(got) == sorted(_records(tables))


def test_revisions_add_up(spark, tables):
    files = defaultdict(list)
    for r in _records(tables):
        files[(r[2], r[3], r[4], r[5], r[0])].append(r)
    runs = {}
    for (flow, day, run, made, name), rows in sorted(files.items()):
        runs[(flow, day, run)] = (made, len(rows), sum(r[8] for r in rows), sum(r[9] for r in rows))
    want, before = [], {}
    for (flow, day, run), f in sorted(runs.items(), key=lambda x: (x[1][0], x[0][2])):
        last = before.get((flow, day))
        change = (last[0], f[2] - last[1][2], f[3] - last[1][3]) if last else (None, None, None)
        want.append((flow, day, run, *f, *change))
        before[(flow, day)] = run, f
    assert sorted(map(tuple, jobs.settlement_run_revisions(spark, tables).collect()), key=repr) == sorted(want, key=repr)


def _current(records):
    """Totals per period of each day's newest file."""
    newest, groups = {}, defaultdict(list)
    for r in records:
        newest[r[2:4]] = max(newest.get(r[2:4], (r[5], r[0])), (r[5], r[0]))
    for r in records:
        if newest[r[2:4]] == (r[5], r[0]):
            groups[(*r[2:4], r[7], *r[4:6])].append(r)
    return sorted((*key, len(g), len({r[6] for r in g}), sum(r[8] for r in g), sum(r[9] for r in g)) for key, g in groups.items())


def test_the_current_series_holds_the_newest_run(spark, tables):
    got = jobs.settlement_current_series(spark, tables).collect()
    assert got and sorted(map(tuple, got)) == _current(list(_records(tables)))


def test_files_may_reach_the_series_in_any_order(spark, scratch):
    def file(name, flow, day, made, periods):
        rows = [(name, n, flow, dt.date(2024, 1, day), "SF", dt.datetime(2024, 2, made), f"U{n % 2}", p, Decimal(n), Decimal("0.5"), "", "")
                for n, p in enumerate(periods, 2)]
        return rows

    files = [file("a", "S1", 5, 1, [1, 1, 2, 3]), file("b", "S1", 5, 2, [1, 2, 2]), file("c", "S2", 5, 1, [1]), file("d", "S1", 6, 1, [4]),
             file("e", "S1", 5, 2, [9]), file("f", "S1", 7, 1, [1])]
    schema = ("file_name string, line_no bigint, flow string, settlement_date date, run_type string, created_at timestamp_ntz, unit string, "
              "period int, value_1 decimal(12,3), value_2 decimal(12,3), code string, flag string")
    want = _current([r for f in files for r in f])
    columns = ["flow", "settlement_date", "period", "run_type", "created_at", "n_records", "n_units", "total_1", "total_2"]
    for n, batches in enumerate([[[0], [1, 2], [3, 4, 5], [0, 1]], [[4, 5], [3, 1], [2], [0]]]):
        series = f"{scratch}/series-{n}"
        for batch in batches:
            update_current_series(series, spark.createDataFrame([r for i in batch for r in files[i]], schema))
        assert sorted(tuple(r) for r in current_series(spark, series).select(columns).collect()) == want
    # An older run, a known one and no records at all leave every file of the table in place.
    before = {p: os.stat(p).st_ino for p in map(str, pathlib.Path(series).rglob("*.parquet"))}
    for rows in (files[0] + files[4], []):
        update_current_series(series, spark.createDataFrame(rows, schema))
    assert before == {p: os.stat(p).st_ino for p in map(str, pathlib.Path(series).rglob("*.parquet"))}
    # A newer run of one day leaves the other days' files in place.
    update_current_series(series, spark.createDataFrame(file("g", "S1", 6, 9, [5]), schema))
    after = set(map(str, pathlib.Path(series).rglob("*.parquet")))
    assert {p.split("settlement_date=")[1][:10] for p in set(before) - after} == {"2024-01-06"}


def test_reasons_of_damaged_files():
    good = "BPV|U1|1|-1.500|2.000||x"
    assert parse_records(_text(good))[2] == [(2, "U1", "1", "-1.500", "2.000", "", "x")]
    reasons = [parse_records(f)[0] for f in (
        None, _text(good)[:-3], _text(good, header="HDR|S0142|20240230|SF|20240106120000"), _text("BPV|U1|1|1.5|2.000||x"),
        _text(good + "|more"), _text(good, count=2), _text())]
    assert reasons == ["bad_archive", "bad_archive", "no_header", "bad_record", "bad_record", "bad_count", None]


def test_loading_a_file_again_replaces_its_rows(spark, scratch):
    def load(n, **files):
        rows = [(name, bytearray(content)) for name, content in files.items()]
        load_records(spark.createDataFrame(rows, "file_name string, content binary"), f"{scratch}/table", f"{scratch}/{n}")
        names = Counter(r.file_name for r in settlement_records(spark, f"{scratch}/table").collect())
        return dict(names), [tuple(r) for r in quarantined_files(spark, f"{scratch}/table").collect()]

    one, two = "BPV|U1|1|1.000|2.000|a|x", "BPV|U2|2|1.000|2.000|a|x"
    assert load(1, a=_text(one, two), b=_text(one)) == ({"a": 2, "b": 1}, [])
    assert load(2, a=_text(one, two)) == ({"a": 2, "b": 1}, [])
    assert load(3, a=_text(one, header="HDR|S0142|20240109|SF|20240110120000"), b=b"") == ({"a": 1}, [("b", "bad_archive")])
    assert load(4, b=_text(one)) == ({"a": 1, "b": 1}, [])


def test_bucket_repair_stores_what_is_missing_or_damaged(spark, tables, scratch):
    def md5(content):
        return base64.b64encode(hashlib.md5(content).digest()).decode()

    served = {f["file_name"]: bytes(f["content"]) for f in bf.load(tables, "portal_files") if f["status"] == 200}
    held = {o["path"]: o for o in bf.load(tables, "stored_objects")}
    sums = {(c["path"], c["generation"]): c["md5"] for c in bf.load(tables, "object_checksums") if c["md5"]}
    names = {r.filename for r in jobs.reconcile_listed_stored_announced(spark, tables).where("listed").collect()}
    want = {}
    for row in jobs.lst.latest_usable_per_day(jobs.FeedTables(spark, tables).portal_listings).collect():
        for name in row.names:
            path, body = f"store://feed-raw-archive/{name}", served.get(name)
            held_object = held.get(path)
            if held_object is None:
                damage = "missing"
            elif body is not None and held_object["length"] != len(body):
                damage = "size"
            elif body is not None and sums.get((path, held_object["generation"]), md5(body)) != md5(body):
                damage = "content"
            else:
                continue
            escapes = name == "" or name[:1] in ("/", "\\") or ".." in name.replace("\\", "/").split("/")
            want[name] = (damage, body is not None and not escapes, len(body) if body is not None and not escapes else None)
    got = jobs.bucket_repair(spark, tables, root=f"{scratch}/store", receipt_log=f"{scratch}/log").collect()
    assert got and set(want) <= names and {r.filename: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    repaired = [r.filename for r in got if r.repaired]
    assert all(read_object(f"{scratch}/store", name) == served[name] for name in repaired)
    assert sorted(r.object_name for r in spark.read.parquet(f"{scratch}/log").collect()) == sorted(repaired)
