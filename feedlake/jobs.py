"""One entry point per job, each taking a session and the tables' folder.

Each function reads the feed's tables from ``tables_dir`` (see
:mod:`feedlake.tables`), applies the job's defaults, and returns a
DataFrame. Jobs with side effects run them before returning and return the
materialized result; their outputs (stored objects, messages, quarantine
tables) go to folders passed in, or by default to a fresh run folder under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.names import flow_key
from feedlake.operators import decompress as dec
from feedlake.operators import fetch as fetch_ops
from feedlake.operators import manifest as man
from feedlake.plans import announce as announce_plans
from feedlake.plans import mirror as mirror_plans
from feedlake.plans import repair as repair_plans
from feedlake.plans import settlement
from feedlake.plans.ingest import ingest
from feedlake.plans.late_files import ingest_late_files
from feedlake.plans.release import release_days
from feedlake.reports import announcements as ann_reports
from feedlake.reports import files as file_reports
from feedlake.reports import listings as listing_reports
from feedlake.reports import quality
from feedlake.reports import receipts as receipt_reports
from feedlake.reports import runs as run_reports
from feedlake.sinks.messages import TopicSink, delivered
from feedlake.sinks.objects import write_objects
from feedlake.sinks.outbox import Outbox
from feedlake.sources import announcements as ann
from feedlake.sources import listings as lst
from feedlake.sources.bodies import placed, read_bodies
from feedlake.sources.portal import TablePortal
from feedlake.sources.requests import request_days, requested_ingest_days
from feedlake.tables import FeedTables
from feedlake.workspace import materialize, new_run_dir

DEFAULT_FLOW = man.DEFAULT_FLOW
DEFAULT_BUCKET = ann_reports.DEFAULT_BUCKET


# Listings and manifests -----------------------------------------------------


def previous_day_filter(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Listing rows for the day before ``as_of`` (default: the session's today)."""
    return man.previous_day_filter(FeedTables(spark, tables_dir).portal_listings, as_of)


def flow_filter(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW) -> DataFrame:
    """Served files whose name contains the flow code, without content."""
    files = FeedTables(spark, tables_dir).portal_files
    return man.flow_filter(files, flow).select("file_name", "flow", "status", "content_type", "last_modified")


def manifest_explode(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW) -> DataFrame:
    """(list_date, pos, filename) for each day's answer of ``flow``."""
    answers = lst.day_answers(FeedTables(spark, tables_dir).portal_listings, flow)
    return man.manifest_explode(answers)


def empty_day_gate(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW) -> DataFrame:
    """(list_date, has_files) for each day of ``flow``."""
    answers = lst.day_answers(FeedTables(spark, tables_dir).portal_listings, flow)
    return man.empty_day_gate(answers)


def filenames_by_date(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW) -> DataFrame:
    """(list_date, n_files, filenames) for each day of ``flow`` with files."""
    return man.filenames_by_date(manifest_explode(spark, tables_dir, flow))


def manifest_message(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW) -> DataFrame:
    """(msg_key, msg_value) announcing each day of ``flow`` with files."""
    return man.manifest_message(filenames_by_date(spark, tables_dir, flow))


def request_plan(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW,
                 base_url: str = man.DEFAULT_DOWNLOAD_URL) -> DataFrame:
    """(list_date, pos, filename, url) for each listed file of ``flow``."""
    return man.request_plan(manifest_explode(spark, tables_dir, flow), base_url)


def object_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(filename, object_name) for each served file."""
    return man.object_names(FeedTables(spark, tables_dir).portal_files)


def listing_scan(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW, run_dates=None,
                 out_dir: str | None = None) -> DataFrame:
    """Each run day's listing response, failed answers replaced by ``{}``.

    The snapshot is written once to ``out_dir`` (default: a new run folder)
    and read back, so later steps of a run all see the same answers.
    """
    listings = FeedTables(spark, tables_dir).portal_listings
    if run_dates is None:
        answers = lst.day_answers(listings, flow)
    else:
        days = spark.createDataFrame([(flow, d) for d in _dates(run_dates)], "flow string, list_date date")
        answers = lst.answers_for_days(listings, days)
    scanned = lst.listing_scan(answers)
    return materialize(scanned, out_dir or new_run_dir(spark, "listing-scan"))


def listing_validate(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Usable or quarantined, with a reason, for every distinct listing response.

    Quarantined responses, with reason and original body, are written to
    ``quarantine_dir`` (default: a new run folder).
    """
    checked = materialize(
        lst.validate_listings(FeedTables(spark, tables_dir).portal_listings),
        new_run_dir(spark, "listing-validate"),
    )
    checked.where(~F.col("usable")).write.mode("errorifexists").parquet(
        quarantine_dir or new_run_dir(spark, "listing-quarantine")
    )
    return checked.select("listing_id", "flow", "list_date", "usable", "reason", "n_files", "repeated_keys")


def latest_listing_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (flow, list_date): the latest usable response, its names and attempts."""
    chosen = lst.latest_usable_per_day(FeedTables(spark, tables_dir).portal_listings)
    return chosen.select("flow", "list_date", "listing_id", "requested_at", "n_files", "n_attempts")


def listing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (flow, list_date): when the first usable listing came, and how late."""
    return listing_reports.listing_latency(FeedTables(spark, tables_dir).portal_listings)


def listing_outcomes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing responses per flow, month and outcome."""
    return listing_reports.listing_outcomes_by_month(FeedTables(spark, tables_dir).portal_listings)


def listing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside each flow's span without a usable listing."""
    return listing_reports.listing_gaps(FeedTables(spark, tables_dir).portal_listings)


def listing_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names added or removed between consecutive usable responses of a day."""
    return listing_reports.listing_snapshot_diff(
        FeedTables(spark, tables_dir).portal_listings, new_run_dir(spark, "snapshot-diff")
    )


def name_collisions_across_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names listed on more than one flow and day."""
    return listing_reports.name_collisions_across_days(FeedTables(spark, tables_dir).portal_listings)


def object_name_safety(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed names that are unsafe as object names, paths or URL parts."""
    return listing_reports.object_name_safety(FeedTables(spark, tables_dir).portal_listings)


def approx_distinct_files_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listed names per flow and month."""
    return listing_reports.approx_distinct_files_by_month(FeedTables(spark, tables_dir).portal_listings)


def daily_volume_by_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and compressed bytes published per flow and day."""
    t = FeedTables(spark, tables_dir)
    return listing_reports.daily_volume_by_flow(t.portal_listings, file_reports.served_sizes(t.portal_files))


def skip_stored_files(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW,
                      bucket: str = DEFAULT_BUCKET, first_day=None, last_day=None) -> DataFrame:
    """Listed files of a date range not yet stored in ``bucket``."""
    t = FeedTables(spark, tables_dir)
    return listing_reports.skip_stored_files(t.portal_listings, t.upload_receipts, flow, bucket, first_day, last_day)


# Served files and stored objects --------------------------------------------


def download_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served files and bytes per flow and HTTP status."""
    return file_reports.download_status_summary(file_reports.served_sizes(FeedTables(spark, tables_dir).portal_files))


def file_size_quantiles_by_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of served file sizes per flow."""
    return file_reports.file_size_quantiles_by_flow(
        file_reports.served_sizes(FeedTables(spark, tables_dir).portal_files)
    )


def filename_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow, settlement date, run type and creation time of each file name."""
    return file_reports.filename_parts(FeedTables(spark, tables_dir).portal_files)


def latest_file_per_settlement_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently created file per flow and settlement date."""
    return file_reports.latest_file_per_settlement_day(FeedTables(spark, tables_dir).portal_files)


def csv_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct source names that decompress to the same object name."""
    return file_reports.csv_name_collisions(FeedTables(spark, tables_dir).portal_files)


def orphan_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored objects without a successful upload receipt."""
    t = FeedTables(spark, tables_dir)
    return file_reports.orphan_objects(t.stored_objects, t.upload_receipts)


def stored_size_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored objects whose length differs from the served body."""
    t = FeedTables(spark, tables_dir)
    return file_reports.stored_size_mismatch(t.stored_objects, file_reports.served_sizes(t.portal_files))


def archive_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gzip verdict of every served file."""
    return dec.archive_integrity_check(FeedTables(spark, tables_dir).portal_files)


def trailer_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailer record count against actual records, per valid gzip file."""
    return dec.trailer_count_check(FeedTables(spark, tables_dir).portal_files)


def content_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files served under different names with identical decompressed bytes."""
    files = FeedTables(spark, tables_dir).portal_files.where(F.col("status") == 200)
    return dec.content_duplicates(files)


def decompress_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact gunzip of every 200-status file; fails the job on a bad stream."""
    files = FeedTables(spark, tables_dir).portal_files.where(F.col("status") == 200)
    return dec.decompress_files(files.select(F.col("file_name").alias("filename"), "content"))


# Receipts and announcements -------------------------------------------------


def receipt_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed uploads per bucket, day and error text."""
    return receipt_reports.receipt_failure_summary(FeedTables(spark, tables_dir).upload_receipts)


def retry_failed_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose latest upload attempt failed."""
    return receipt_reports.retry_failed_uploads(FeedTables(spark, tables_dir).upload_receipts)


def announcement_validate(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Usable or quarantined, with a reason, for every announcement record.

    Quarantined records with their reason are written to ``quarantine_dir``
    (default: a new run folder).
    """
    checked = materialize(
        ann.validate_announcements(FeedTables(spark, tables_dir).announcements),
        new_run_dir(spark, "announcement-validate"),
    )
    checked.where(~F.col("usable")).write.mode("errorifexists").parquet(
        quarantine_dir or new_run_dir(spark, "announcement-quarantine")
    )
    return checked.select("topic", "partition", "offset", "usable", "reason", "n_files")


def announced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per announced name per usable record."""
    return ann.announced_files(FeedTables(spark, tables_dir).announcements)


def duplicate_announcements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List dates announced more than once on a topic."""
    return ann_reports.duplicate_announcements(FeedTables(spark, tables_dir).announcements)


def announce_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from first usable listing to first usable announcement."""
    t = FeedTables(spark, tables_dir)
    return ann_reports.announce_latency(t.portal_listings, t.announcements)


def ingest_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far ingestion got per flow and list date."""
    t = FeedTables(spark, tables_dir)
    return ann_reports.ingest_status_by_day(t.portal_listings, t.upload_receipts, t.announcements)


def pending_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested days not announced yet, and why."""
    t = FeedTables(spark, tables_dir)
    return ann_reports.pending_days(t.run_requests, t.portal_listings, t.announcements)


def reconcile_listed_stored_announced(spark: SparkSession, tables_dir: str,
                                      bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Each name's presence in listings, the bucket and announcements."""
    t = FeedTables(spark, tables_dir)
    return ann_reports.reconcile_listed_stored_announced(t.portal_listings, t.stored_objects, t.announcements, bucket)


def run_request_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run days of valid requests, and invalid requests with a reason.

    Run days and quarantined requests are written as two tables under
    ``out_dir`` (default: a new run folder).
    """
    out_dir = out_dir or new_run_dir(spark, "run-requests")
    days = materialize(request_days(FeedTables(spark, tables_dir).run_requests), f"{out_dir}/all")
    days.where(F.col("reason").isNull()).write.parquet(f"{out_dir}/run_days")
    days.where(F.col("reason").isNotNull()).write.parquet(f"{out_dir}/quarantine")
    return days


# Runs with side effects -----------------------------------------------------


def _portal(spark: SparkSession, tables_dir: str):
    t = FeedTables(spark, tables_dir)
    return TablePortal(t.portal_listings, t.portal_files)


def _sink(spark: SparkSession, sink):
    return sink if sink is not None else TopicSink("parquet", new_run_dir(spark, "topic"))


def _resumable(sink, state: str | None) -> tuple:
    """The sink and journal of a run that keeps ``state`` for the next one."""
    return (sink, None) if state is None else (Outbox(sink, f"{state}/outbox"), f"{state}/journal")


def _dates(values) -> list[dt.date]:
    """Dates given as ``datetime.date`` or ISO text."""
    return [v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v)) for v in values]


def _run_dates(spark: SparkSession, flow: str, run_dates, as_of) -> DataFrame:
    if run_dates is None:
        return spark.range(1).select(F.lit(flow).alias("flow"), man.previous_day(as_of).alias("list_date"))
    return spark.createDataFrame([(flow, d) for d in _dates(run_dates)], "flow string, list_date date")


def daily_ingest(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW, run_dates=None, as_of=None,
                 root: str | None = None, topic: str | None = None, sink=None, portal=None) -> DataFrame:
    """List, download, store and announce ``flow`` for the run dates.

    Run dates default to the day before ``as_of`` (default: today). Any
    listed file that does not download with status 200, or is not stored
    whole, fails the job. ``portal`` is a live portal to ask (an
    ``HttpPortal``); by default the captured tables answer.
    Columns: list_date, outcome, filenames.
    """

    code = flow.strip().lower()
    result = ingest(
        spark, _run_dates(spark, code, run_dates, as_of), portal or _portal(spark, tables_dir),
        root or new_run_dir(spark, "store"), _sink(spark, sink), new_run_dir(spark, "daily-ingest"),
        strict=True, topic=topic or f"feed.{code}.files",
    )
    return result.days.select("list_date", "outcome", "filenames")


def _requested(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    requests = FeedTables(spark, tables_dir).run_requests
    request_days(requests).where(F.col("reason").isNotNull()).write.parquet(f"{work_dir}/quarantine")
    return materialize(requested_ingest_days(requests), f"{work_dir}/requested")


def backfill_ingest(spark: SparkSession, tables_dir: str, root: str | None = None, sink=None, portal=None,
                    state: str | None = None) -> DataFrame:
    """Ingest every (flow, day) valid run requests name, isolating failed days.

    With the same ``state`` folder, ``root`` and ``sink``, a run goes on
    where one that was broken off stopped: it downloads only the files not
    stored yet and repeats no message. Columns: flow, list_date, outcome,
    filenames.
    """

    work = new_run_dir(spark, "backfill")
    days = _requested(spark, tables_dir, work)
    topics, journal = _resumable(_sink(spark, sink), state)
    result = ingest(spark, days, portal or _portal(spark, tables_dir), root or new_run_dir(spark, "store"),
                    topics, work, strict=False, journal=journal)
    return result.days.select("flow", "list_date", "outcome", "filenames")


def _log_receipts(receipts: DataFrame, bucket: str, run: str, receipt_log: str) -> None:
    """Append a run's receipts to a log in the layout of the upload receipts, with each object's MD5 besides."""
    receipts.select(
        F.abs(F.xxhash64(F.lit(run), "filename")).alias("receipt_id"),
        "listing_id",
        F.col("filename").alias("object_name"),
        F.lit(bucket).alias("bucket"),
        "ok",
        "error",
        F.current_timestamp().alias("uploaded_at"),
        "md5",
    ).write.mode("append").parquet(receipt_log)


def ingest_resume(spark: SparkSession, tables_dir: str, bucket: str = DEFAULT_BUCKET, root: str | None = None,
                  sink=None, receipt_log: str | None = None, portal=None) -> DataFrame:
    """Redo requested days not yet announced, fetching only unstored files.

    New receipts are appended to ``receipt_log`` in the receipt log's
    layout. Columns: flow, list_date, outcome, filenames, n_fetched,
    n_skipped.
    """

    t = FeedTables(spark, tables_dir)
    work = new_run_dir(spark, "resume")
    requested = _requested(spark, tables_dir, work)
    done = ann.announced_days(t.announcements).select(F.lower("flow").alias("flow"), "list_date")
    open_days = requested.join(done, ["flow", "list_date"], "left_anti")
    result = ingest(spark, open_days, portal or _portal(spark, tables_dir), root or new_run_dir(spark, "store"),
                    _sink(spark, sink), work, strict=False, stored=listing_reports.stored_names(t.upload_receipts, bucket))
    _log_receipts(result.receipts, bucket, work, receipt_log or new_run_dir(spark, "receipt-log"))
    return result.days


def late_files_ingest(spark: SparkSession, tables_dir: str, flow: str | None = None, root: str | None = None, sink=None,
                      receipt_log: str | None = None, portal=None, bucket: str = DEFAULT_BUCKET,
                      state: str | None = None) -> DataFrame:
    """Store the files that joined a day after its announcement, and announce it again.

    With the same ``state`` folder, ``root`` and ``sink``, a further run
    returns only files not stored yet and repeats no message. Each stored
    file gets a receipt in ``receipt_log``. Columns: flow, list_date,
    filename, status, stored.
    """

    t = FeedTables(spark, tables_dir)
    work = new_run_dir(spark, "late-files")
    outbox, journal = _resumable(_sink(spark, sink), state or work)
    late = ingest_late_files(t.portal_listings, t.announcements, portal or _portal(spark, tables_dir),
                             root or new_run_dir(spark, "store"), outbox, journal, work, flow)
    _log_receipts(late.receipts.where("ok"), bucket, work, receipt_log or new_run_dir(spark, "receipt-log"))
    return late.files


def backfill_until_complete(spark: SparkSession, tables_dir: str, bucket: str = DEFAULT_BUCKET,
                            root: str | None = None, sink=None, max_rounds: int = 3, portal=None) -> DataFrame:
    """Retry backfill rounds until each requested day is announced or given up.

    Columns: flow, list_date, outcome, rounds, state, filenames.
    """

    t = FeedTables(spark, tables_dir)
    work = new_run_dir(spark, "backfill-rounds")
    requested = _requested(spark, tables_dir, work)
    return announce_plans.backfill_until_complete(spark, requested, t.announcements, t.upload_receipts, portal or _portal(spark, tables_dir),
                  root or new_run_dir(spark, "store"), _sink(spark, sink), work, bucket, max_rounds)


def reannounce_days(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW, bucket: str = DEFAULT_BUCKET,
                    first_day=None, last_day=None, sink=None) -> DataFrame:
    """Publish the missing announcement of every fully stored day.

    Columns: topic, list_date, msg_key, msg_value.
    """

    t = FeedTables(spark, tables_dir)
    rows = materialize(
        announce_plans.reannounce_days(t.portal_listings, t.upload_receipts, t.announcements, flow, bucket, first_day, last_day),
        new_run_dir(spark, "reannounce"),
    )
    _sink(spark, sink).publish(rows)
    return rows


def feed_mirror(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW, first_day=None, last_day=None,
                root: str | None = None, portal=None) -> DataFrame:
    """Store every listed file of a date range unchanged, failures as rows.

    Columns: list_date, filename, status, ok, n_bytes.
    """

    work = new_run_dir(spark, "mirror")
    names = mirror_plans.published_names(FeedTables(spark, tables_dir).portal_listings, flow, work, first_day, last_day)
    return mirror_plans.feed_mirror(names, portal or _portal(spark, tables_dir), root or new_run_dir(spark, "store"), work)


def decompress_publish(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW, first_day=None,
                       last_day=None, root: str | None = None, portal=None) -> DataFrame:
    """Download listed files leniently, gunzip them and store them as .csv.

    Columns: filename, object_name, n_bytes, ok, error.
    """

    work = new_run_dir(spark, "decompress-publish")
    names = mirror_plans.published_names(FeedTables(spark, tables_dir).portal_listings, flow, work, first_day, last_day)
    return mirror_plans.decompress_publish(names.select("filename"), portal or _portal(spark, tables_dir), root or new_run_dir(spark, "store"), work)


def _manifest(spark: SparkSession, tables_dir: str, flow: str, list_dates, work: str) -> DataFrame:
    answers = lst.day_answers(FeedTables(spark, tables_dir).portal_listings, flow)
    if list_dates is not None:
        answers = answers.where(F.col("list_date").isin(*[F.lit(d).cast("date") for d in list_dates]))
    return materialize(man.manifest_explode(answers), f"{work}/manifest")


def fetch_strict(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW, list_dates=None, portal=None) -> DataFrame:
    """Download every manifest file; any status but 200 fails the job."""

    work = new_run_dir(spark, "fetch")
    return fetch_ops.fetch_strict(_manifest(spark, tables_dir, flow, list_dates, work), portal or _portal(spark, tables_dir))


def fetch_lenient(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW, list_dates=None, portal=None) -> DataFrame:
    """Download every manifest file, keeping failures as rows."""

    work = new_run_dir(spark, "fetch")
    return fetch_ops.fetch_lenient(_manifest(spark, tables_dir, flow, list_dates, work), portal or _portal(spark, tables_dir))


def object_write(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store every 200-status served file under its own name; one receipt each."""

    files = FeedTables(spark, tables_dir).portal_files.where(F.col("status") == 200)
    staged = files.select(F.col("file_name").alias("object_name"), "content")
    receipts = write_objects(staged, root or new_run_dir(spark, "store"))
    return materialize(receipts, new_run_dir(spark, "object-write")).drop("md5")


def message_publish(spark: SparkSession, tables_dir: str, flow: str = DEFAULT_FLOW, topic: str = "files",
                    sink=None) -> DataFrame:
    """Publish each day's announcement of ``flow`` and read the topic back.

    Columns: topic, msg_key, n_files.
    """

    target = _sink(spark, sink)
    messages = manifest_message(spark, tables_dir, flow).withColumn("topic", F.lit(topic))
    target.publish(messages)
    return delivered(target.read_back(spark))


def decompress_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None,
                          quarantine_dir: str | None = None) -> DataFrame:
    """Gunzip and store every valid served file; quarantine the others.

    Input: served files with status below 400. Bad archives are written to
    ``quarantine_dir`` with their original bytes and reason. Columns:
    file_name, object_name, n_bytes, sha, reason.
    """

    files = FeedTables(spark, tables_dir).portal_files.where(F.col("status") < 400)
    checked = dec.decompress_or_quarantine(files)
    receipts = materialize(
        write_objects(checked, root or new_run_dir(spark, "store"), name_col="object_name",
                      keep=["file_name", "object_name", "sha", "reason"], error_col="reason"),
        new_run_dir(spark, "decompress-quarantine"),
    )
    lost = receipts.where(F.col("reason").isNull() & ~F.col("ok")).select("file_name", "error").limit(1).collect()
    if lost:
        raise RuntimeError(f"could not store {lost[0]['file_name']}: {lost[0]['error']}")
    bad = receipts.where(F.col("reason").isNotNull()).select("file_name", "reason")
    described = placed(files, *[c for c in files.columns if c != "content"])
    read_bodies(described.join(bad, "file_name")).write.parquet(
        quarantine_dir or new_run_dir(spark, "archive-quarantine")
    )
    return receipts.select(
        "file_name", "object_name",
        F.when(F.col("reason").isNull(), F.col("n_bytes")).alias("n_bytes"), "sha", "reason",
    )


# Cross-checks -----------------------------------------------------------------


def flow_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flow: latest listed, fully stored and announced list dates."""

    t = FeedTables(spark, tables_dir)
    return quality.flow_freshness(t.portal_listings, t.upload_receipts, t.announcements)


def announcement_listing_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable announcement: names missing or extra against the listing it reflects."""

    t = FeedTables(spark, tables_dir)
    return quality.announcement_listing_diff(t.portal_listings, t.announcements, new_run_dir(spark, "announcement-diff"))


def listing_retry_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flow and month: retried days, and days a retry made usable."""
    return quality.listing_retry_effect(FeedTables(spark, tables_dir).portal_listings)


def stored_content_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored objects whose bytes differ from the served file, by checksum."""
    t = FeedTables(spark, tables_dir)
    return file_reports.stored_content_check(t.stored_objects, t.object_checksums, file_reports.served_digests(t.portal_files))


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: days listed, fetched, stored, announced and failed."""
    return run_reports.ingest_run_summary(FeedTables(spark, tables_dir).run_log)


def announcement_delivery_check(spark: SparkSession, tables_dir: str, topics: TopicSink | None = None) -> DataFrame:
    """Per announced day: messages sent, arrived and lost.

    ``topics`` is a live broker to read back; by default the stored copy of
    the topics answers.
    """
    t = FeedTables(spark, tables_dir)
    records = topics.read_back(spark, r"feed\..*\.files") if topics else t.announcements
    return run_reports.announcement_delivery_check(t.run_log, records)


# Settlement records and repairs ---------------------------------------------


def settlement_records_load(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load every served file's records into the table at ``table`` (default: a new one); the table's rows."""
    files = FeedTables(spark, tables_dir).portal_files.where("status = 200")
    table = table or new_run_dir(spark, "settlement-records")
    settlement.load_records(files, table, new_run_dir(spark, "settlement-load"))
    return settlement.settlement_records(spark, table)


def settlement_run_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each settlement day's totals per run, and their change from run to run."""
    return settlement.run_revisions(settlement_records_load(spark, tables_dir))


def settlement_current_series(spark: SparkSession, tables_dir: str, series: str | None = None) -> DataFrame:
    """Each settlement day's totals per period by its newest run, kept as a table at ``series`` (default: a new one)."""
    series = series or new_run_dir(spark, "settlement-series")
    settlement.update_current_series(series, settlement_records_load(spark, tables_dir))
    return settlement.current_series(spark, series).select(
        "flow", "settlement_date", "period", "run_type", "created_at", "n_records", "n_units", "total_1", "total_2")


def bucket_repair(spark: SparkSession, tables_dir: str, flow: str | None = None, bucket: str = DEFAULT_BUCKET, root: str | None = None,
                  receipt_log: str | None = None, portal=None) -> DataFrame:
    """Store again the listed files that ``bucket`` lacks or holds damaged.

    ``flow`` restricts the listings (default: all flows); ``root`` is where
    the bucket's objects are written. Each stored file gets a receipt in
    ``receipt_log``. Columns: filename, damage, repaired, n_bytes.
    """
    t = FeedTables(spark, tables_dir)
    work = new_run_dir(spark, "bucket-repair")
    listings = t.portal_listings if flow is None else t.portal_listings.where(flow_key("flow") == flow.strip().lower())
    damaged = repair_plans.damaged_files(listings, file_reports.served_digests(t.portal_files), t.stored_objects, t.object_checksums, bucket)
    result = repair_plans.repair(damaged, portal or _portal(spark, tables_dir), root or new_run_dir(spark, "store"), work)
    _log_receipts(result.where("repaired").withColumnRenamed("repaired", "ok").withColumn("listing_id", F.lit(None).cast("bigint")),
                  bucket, work, receipt_log or new_run_dir(spark, "receipt-log"))
    return result.select("filename", "damage", "repaired", "n_bytes")


def audited_release(spark: SparkSession, tables_dir: str, flow: str | None = None, root: str | None = None, sink=None,
                    quarantine: str | None = None, portal=None) -> DataFrame:
    """Release the days of ``flow`` (default: every flow) to ``root`` whose files are all served, intact and complete.

    Each released day is announced on its flow's topic; faulty files are
    listed in the table at ``quarantine``. Columns: flow, list_date, outcome
    (released, held or no_data), n_files, n_faulty, faults.
    """
    t = FeedTables(spark, tables_dir)
    listings = t.portal_listings if flow is None else t.portal_listings.where(flow_key("flow") == flow.strip().lower())
    return release_days(lst.latest_usable_per_day(listings), portal or _portal(spark, tables_dir), root or new_run_dir(spark, "store"),
                        _sink(spark, sink), quarantine or new_run_dir(spark, "quarantine"), new_run_dir(spark, "audited-release"))


# Against a live portal ------------------------------------------------------


def listing_http_scan(spark: SparkSession, days: DataFrame, portal) -> DataFrame:
    """Each run day's listing from a live portal, failed answers replaced by ``{}``.

    ``days`` has flow and list_date, ``portal`` is an ``HttpPortal``.
    Columns: list_date, n_requests, status, body, error, failed, n_files.
    """
    answers = materialize(portal.list_days(days), new_run_dir(spark, "http-listings"))
    scanned = lst.listing_scan(answers, keep=["n_requests"])
    return scanned.select("list_date", "n_requests", "status", "body", "error", "failed", "n_files")


def live_portal_ingest(spark: SparkSession, days: DataFrame, portal, root: str | None = None, topic: str | None = None, sink=None,
                       bucket: str = DEFAULT_BUCKET, receipt_log: str | None = None, state: str | None = None) -> DataFrame:
    """Ingest ``days`` (flow, list_date) from a live portal, isolating failed days.

    With a ``state`` folder, a run that was broken off can be continued, as
    in :func:`backfill_ingest`.
    Each stored file gets a receipt in ``receipt_log``. Columns: list_date,
    outcome, n_files and n_bytes (both 0 unless published).
    """
    work = new_run_dir(spark, "live-ingest")
    topics, journal = _resumable(_sink(spark, sink), state)
    result = ingest(spark, days, portal, root or new_run_dir(spark, "store"), topics, work, strict=False, topic=topic, journal=journal)
    _log_receipts(result.receipts.where("ok"), bucket, work, receipt_log or new_run_dir(spark, "receipt-log"))
    names = result.days.select("flow", "list_date", "outcome", F.explode_outer("filenames").alias("filename"))
    return names.join(result.receipts.select("filename", "n_bytes"), "filename", "left").groupBy("flow", "list_date", "outcome").agg(
        F.count("filename").cast("int").alias("n_files"), F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("n_bytes"),
    ).select("list_date", "outcome", "n_files", "n_bytes")


def resumable_download(spark: SparkSession, tables_dir: str, portal, flow: str | None = None, root: str | None = None,
                       bucket: str = DEFAULT_BUCKET, receipt_log: str | None = None) -> DataFrame:
    """Store every file that ``flow`` (default: every flow) lists, from a live portal that breaks transfers off.

    Transfers go on where they stopped, and all tasks together keep within
    the portal's ``requests_per_second``. Each stored file gets a receipt in
    ``receipt_log``. Columns: filename, status (200 for a completed file),
    n_requests, n_bytes, md5.
    """
    t = FeedTables(spark, tables_dir)
    listings = t.portal_listings if flow is None else t.portal_listings.where(flow_key("flow") == flow.strip().lower())
    listed = lst.latest_usable_per_day(listings).select("listing_id", F.explode("names").alias("filename"))
    names = listed.groupBy("filename").agg(F.max("listing_id").alias("listing_id"))
    work = new_run_dir(spark, "resumable-download")
    receipts = materialize(portal.download_to_store(names, root or new_run_dir(spark, "store"), keep_statuses=(200,)), work)
    _log_receipts(receipts.where("ok"), bucket, work, receipt_log or new_run_dir(spark, "receipt-log"))
    return receipts.select("filename", "status", "n_requests", "n_bytes", "md5")
