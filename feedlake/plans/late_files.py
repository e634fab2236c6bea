"""Files that a portal adds to a day after the day was announced.

An announced day is never listed as open again, so files that appear later
would stay unnoticed. This run compares each announced day's latest listing
with what its announcements name, downloads and stores the difference, and
then announces the day once more with all its files.

Runs may be repeated at any point: the journal holds the files stored
before, so only others are downloaded, and the outbox keeps a message that
was sent from being sent again. A run that stopped between storing and
sending is thus completed by the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.names import flow_topic
from feedlake.operators.manifest import filenames_by_date
from feedlake.plans.ingest import DAY, day_messages, download_and_store, in_store
from feedlake.reports.listings import of_days
from feedlake.sinks.journal import stored_before
from feedlake.sinks.outbox import Outbox
from feedlake.sources.announcements import exact_day_records
from feedlake.sources.listings import latest_usable_per_day
from feedlake.workspace import materialize


@dataclass
class LateFiles:
    """The written results of one run."""

    files: DataFrame  # flow, list_date, filename, status, stored: the late files that were not stored before
    receipts: DataFrame  # filename, listing_id, status, n_bytes, ok, error, md5
    messages: DataFrame  # flow, list_date, topic, msg_key, msg_value


def late_manifest(listings: DataFrame, records: DataFrame, flow: str | None = None) -> DataFrame:
    """The files of announced days' latest listings, and whether an announcement names them.

    Columns: flow, list_date, listing_id, pos, filename, announced. All of a
    day's usable announcements count, not only the last.
    """
    chosen = latest_usable_per_day(listings if flow is None else of_days(listings, flow))
    usable = exact_day_records(records).select(*DAY, "names")
    # An announcement may name no file at all; its day is announced all the same.
    listed = chosen.join(usable.select(*DAY).distinct(), DAY, "left_semi").select(
        *DAY, "listing_id", F.posexplode("names").alias("pos", "filename"))
    named = usable.select(*DAY, F.explode("names").alias("filename")).distinct().withColumn("announced", F.lit(True))
    return listed.join(named, [*DAY, "filename"], "left").select(
        *DAY, "listing_id", "pos", "filename", F.coalesce("announced", F.lit(False)).alias("announced"))


def ingest_late_files(listings: DataFrame, records: DataFrame, portal, root: str, outbox: Outbox, journal: str,
                      work_dir: str, flow: str | None = None) -> LateFiles:
    """Store the late files under ``root`` and announce their days again.

    A file that does not answer with status 200, or whose name no store
    takes, is reported and left out of its day's message; it stays late for
    the next run. A day without any stored late file is not announced.
    """
    spark = listings.sparkSession
    manifest = materialize(late_manifest(listings, records, flow), f"{work_dir}/manifest")
    late = manifest.where("NOT announced")
    wanted = late.groupBy("filename").agg(F.min("listing_id").alias("listing_id"))
    # Written first, since the journal grows during the downloads.
    before = materialize(stored_before(spark, journal, root).join(wanted, "filename", "left_semi"), f"{work_dir}/before")
    missing = materialize(wanted.join(before, "filename", "left_anti"), f"{work_dir}/to_fetch")
    receipts = materialize(download_and_store(portal, missing, root, False, journal), f"{work_dir}/receipts")

    fetched = receipts.select("filename", "status", in_store().alias("stored"))
    files = late.join(fetched, "filename").select(*DAY, "filename", "status", "stored")

    stored = fetched.where("stored").select("filename").unionByName(before.select("filename"))
    new = late.join(stored, "filename", "left_semi")
    # A day is announced with what was announced before and what is in the store now.
    named = manifest.where("announced").join(new.select(*DAY).distinct(), DAY, "left_semi").unionByName(new)
    messages = materialize(day_messages(filenames_by_date(named, keys=tuple(DAY)), flow_topic(F.col("flow"))), f"{work_dir}/messages")
    outbox.publish(messages)
    return LateFiles(files, receipts, messages)
