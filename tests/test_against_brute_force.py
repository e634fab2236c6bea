"""Jobs compared with row-by-row Python versions on the real and odd tables."""

import math
import os

import pytest

import brute_force as bf
from feedlake import jobs


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


FOLDERS = os.environ.get("BRUTE_FORCE_FOLDERS", "sf0.01,odd").split(",")

CASES = {
    "manifest_explode": (lambda f: bf.manifest_explode(f), None),
    "empty_day_gate": (lambda f: bf.empty_day_gate(f), None),
    "filenames_by_date": (lambda f: bf.filenames_by_date(f), None),
    "manifest_message": (lambda f: bf.manifest_message(f), None),
    "listing_scan": (lambda f: bf.listing_scan(f), ["list_date", "status", "body", "failed", "n_files"]),
    "listing_validate": (lambda f: bf.listing_validate(f), None),
    "latest_listing_per_day": (lambda f: [r[:-1] for r in bf.latest_listing_per_day(f)], None),
    "listing_outcomes_by_month": (lambda f: bf.listing_outcomes_by_month(f), None),
    "listing_latency": (lambda f: bf.listing_latency(f), None),
    "listing_gaps": (lambda f: bf.listing_gaps(f), None),
    "listing_snapshot_diff": (lambda f: bf.listing_snapshot_diff(f), None),
    "name_collisions_across_days": (lambda f: bf.name_collisions_across_days(f), None),
    "object_name_safety": (lambda f: bf.object_name_safety(f), None),
    "daily_volume_by_flow": (lambda f: bf.daily_volume_by_flow(f), None),
    "skip_stored_files": (lambda f: bf.skip_stored_files(f), None),
    "announcement_validate": (lambda f: bf.announcement_validate(f), None),
    "announced_files": (lambda f: bf.announced_files(f), None),
    "duplicate_announcements": (lambda f: bf.duplicate_announcements(f), None),
    "announce_latency": (lambda f: bf.announce_latency(f), None),
    "ingest_status_by_day": (lambda f: bf.ingest_status_by_day(f), None),
    "pending_days": (lambda f: bf.pending_days(f), None),
    "reconcile_listed_stored_announced": (lambda f: bf.reconcile_listed_stored_announced(f), None),
    "run_request_validate": (lambda f: bf.run_request_validate(f), None),
    "archive_integrity_check": (lambda f: bf.archive_integrity_check(f), None),
    "trailer_count_check": (lambda f: bf.trailer_count_check(f), None),
    "content_duplicates": (lambda f: bf.content_duplicates(f), None),
    "filename_parts": (lambda f: bf.filename_parts(f), None),
    "latest_file_per_settlement_day": (lambda f: bf.latest_file_per_settlement_day(f), None),
    "flow_freshness": (lambda f: bf.flow_freshness(f), None),
    "reannounce_days": (lambda f: bf.reannounce_days(f), None),
    "listing_retry_effect": (lambda f: bf.listing_retry_effect(f), None),
    "announcement_listing_diff": (lambda f: bf.announcement_listing_diff(f), None),
    "late_files_ingest": (lambda f: bf.late_files_ingest(f), None),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_row_by_row_version(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected, columns = CASES[name]
    df = getattr(jobs, name)(spark, tables)
    if columns:
        df = df.select(*columns)
    assert _rows(df.collect()) == _rows(expected(tables))


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_size_quantiles_are_within_rank_error(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sizes = bf.file_sizes(tables)
    rows = jobs.file_size_quantiles_by_flow(spark, tables).collect()
    assert {r.flow for r in rows} == set(sizes)
    for r in rows:
        assert r.n_files == len(sizes[r.flow])
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert bf.quantile_rank_ok(sizes[r.flow], q, got), (r.flow, q, got)


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_distinct_name_estimates_are_within_error(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = bf.distinct_names_by_month(tables)
    rows = jobs.approx_distinct_files_by_month(spark, tables).collect()
    assert {(r.flow, r.month) for r in rows} == set(exact)
    errors = [abs(r.approx_files - exact[(r.flow, r.month)]) / exact[(r.flow, r.month)] for r in rows]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= math.ceil(0.95 * len(errors))


@pytest.mark.parametrize("folder,flow", [("sf0.01", "h5140"), ("odd", "B1610"), ("sf0.1", " u0097")])
def test_reannounce_days_of_flows_with_missing_announcements(spark, folder, flow):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = jobs.reannounce_days(spark, tables, flow=flow).collect()
    assert got and _rows(got) == _rows(bf.reannounce_days(tables, flow.strip().upper()))
