import datetime as dt

from pyspark.sql import functions as F

from feedlake.operators.manifest import empty_day_gate, filenames_by_date, manifest_explode, manifest_message
from feedlake.sources.listings import day_answers, latest_usable_per_day, listing_scan, validate_listings

T0 = dt.datetime(2024, 3, 15, 1, 0)
SCHEMA = ("listing_id long, request_id long, flow string, list_date date, requested_at timestamp, "
          "status int, body string, error string")


def listings(spark, rows):
    full = [(i, None, flow, day, T0 + dt.timedelta(hours=h), status, body, err)
            for i, (flow, day, h, status, body, err) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, SCHEMA)


D1, D2, D3, D4 = (dt.date(2024, 3, d) for d in (11, 12, 13, 14))


def sample(spark):
    # Made-up listing responses covering retries, odd bodies and flows.
    return listings(spark, [
        ("s0142", D1, 0, 200, '{"b.gz":1,"a.gz":2,"b.gz":3}', None),
        ("s0142", D1, 1, 500, "Internal Server Error", "500 Server Error"),
        ("S0142 ", D2, 0, 200, '{"old.gz": {}}', None),
        ("s0142", D2, 2, 200, ' {"new.gz": {}, "old.gz": null}\n', None),
        ("s0142", D3, 0, 200, "{}", None),
        ("s0142", D4, 0, 200, "{'x.gz': 1}", None),
        ("x0001", D1, 0, 200, '{"other.gz": 1}', None),
    ])


def test_day_answer_is_the_latest_response_whatever_it_says(spark):
    gate = {r.list_date: r.has_files for r in empty_day_gate(day_answers(sample(spark), "s0142")).collect()}
    assert gate == {D1: False, D2: True, D3: False, D4: False}


def test_manifest_keeps_first_position_of_repeated_names(spark):
    listing = listings(spark, [("s0142", D1, 0, 200, '{"b":1,"a":2,"b":3}', None)])
    rows = manifest_explode(day_answers(listing, " S0142 ")).orderBy("pos").collect()
    assert [(r.pos, r.filename) for r in rows] == [(0, "b"), (1, "a")]


def test_message_of_a_day_keeps_listing_order(spark):
    manifest = manifest_explode(day_answers(sample(spark), "s0142"))
    by_date = filenames_by_date(manifest).collect()
    assert [(r.list_date, r.n_files, r.filenames) for r in by_date] == [(D2, 2, ["new.gz", "old.gz"])]
    msg = manifest_message(filenames_by_date(manifest)).collect()[0]
    assert msg.msg_key == "2024-03-12_filenames"
    assert bytes(msg.msg_value) == b'[\n  "new.gz",\n  "old.gz"\n]'


def test_validation_reasons(spark):
    rows = listings(spark, [
        ("a", D1, 0, None, None, "Connection reset by peer"),
        ("a", D1, 1, 404, "nope", "404"),
        ("a", D1, 2, 200, None, None),
        ("a", D1, 3, 200, '{"a":1} trailing', None),
        ("a", D1, 4, 200, '["a.gz"]', None),
        ("a", D1, 5, 200, "{}", None),
        ("a", D1, 6, 200, '{"x":1,"x":2}', None),
    ])
    got = {r.listing_id: (r.reason, r.n_files, r.repeated_keys) for r in validate_listings(rows.unionByName(rows)).collect()}
    assert got == {1: ("no_response", 0, False), 2: ("http_error", 0, False), 3: ("null_body", 0, False),
                   4: ("not_json", 0, False), 5: ("not_object", 0, False), 6: ("empty", 0, False),
                   7: (None, 1, True)}


def test_latest_usable_skips_failed_retries(spark):
    chosen = latest_usable_per_day(sample(spark)).where(F.col("flow") == "S0142").collect()
    got = {r.list_date: (r.listing_id, r.n_files, r.n_attempts) for r in chosen}
    assert got == {D1: (1, 2, 2), D2: (4, 2, 2), D3: (5, 0, 1)}


def test_listing_scan_replaces_failures_and_hides_keys(spark):
    # A made-up error text carrying an access key.
    rows = listings(spark, [
        ("s0142", D1, 0, None, None, "GET https://portal.invalid/list?APIKey=abc123&date=x failed"),
        ("s0142", D2, 0, 200, "[]", None),
    ])
    got = {r.list_date: r for r in listing_scan(day_answers(rows, "s0142")).collect()}
    assert got[D1].body == "{}" and got[D1].failed and "abc123" not in got[D1].error
    assert got[D2].body == "[]" and not got[D2].failed and got[D2].n_files == 0 and got[D2].error is None
