"""Announcing days again, and retrying backfills until they are done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.json_doc import names_json_bytes
from feedlake.functions.names import flow_topic
from feedlake.operators.manifest import message_key
from feedlake.plans.ingest import DAY, ingest
from feedlake.reports.listings import of_days, stored_names
from feedlake.sinks.messages import TopicSink
from feedlake.sources.announcements import announced_days
from feedlake.sources.listings import latest_usable_per_day
from feedlake.workspace import materialize

RETRYABLE = ("list_failed", "fetch_failed", "publish_failed")


def reannounce_days(listings: DataFrame, receipts: DataFrame, records: DataFrame, flow: str, bucket: str,
                    first_day=None, last_day=None) -> DataFrame:
    """Days fully stored in ``bucket`` but never announced, with their message.

    The message is rebuilt from the day's latest usable listing, exactly as
    an ingest run builds it. Columns: topic, list_date, msg_key, msg_value.
    """
    code = flow.strip().upper()
    chosen = latest_usable_per_day(of_days(listings, flow, first_day, last_day))
    named = chosen.select("list_date", "n_files", F.posexplode("names").alias("pos", "filename"))
    stored = named.join(stored_names(receipts, bucket), "filename", "left_semi")
    # A day's names fit one message, so they may be put together again.
    complete = stored.groupBy("list_date", "n_files").agg(
        F.array_sort(F.collect_list(F.struct("pos", "filename")))["filename"].alias("names")
    ).where(F.size("names") == F.col("n_files"))
    announced = announced_days(records).where(F.col("flow") == code).select("list_date")
    missing = complete.join(announced, "list_date", "left_anti")
    return missing.select(
        flow_topic(F.lit(code)).alias("topic"),
        "list_date",
        message_key(F.col("list_date")).alias("msg_key"),
        names_json_bytes("names").alias("msg_value"),
    )


def backfill_until_complete(spark: SparkSession, requested: DataFrame, records: DataFrame, receipts: DataFrame,
                            portal, root: str, sink: TopicSink, work_dir: str, bucket: str,
                            max_rounds: int = 3) -> DataFrame:
    """Rerun the ingest of unannounced requested days until done or given up.

    Each round ingests the days still open (isolated, skipping names already
    stored); days whose outcome may change on a retry (list, fetch or publish
    failures) stay open for the next round. After ``max_rounds`` the rest is
    given up, and so is everything when a round publishes nothing new and
    leaves as many days open as before (a retry would see the same answers).
    Columns: flow, list_date, outcome, rounds, state, filenames.
    """
    wanted = materialize(requested.select(F.lower("flow").alias("flow"), "list_date").distinct(), f"{work_dir}/wanted")
    done = announced_days(records).select(F.lower("flow").alias("flow"), "list_date")
    pending = materialize(wanted.join(done, DAY, "left_anti"), f"{work_dir}/round-0-open")
    stored = stored_names(receipts, bucket)
    rounds = []
    n_open = pending.count()
    for number in range(1, max_rounds + 1):
        if n_open == 0:
            break
        result = ingest(spark, pending, portal, root, sink, f"{work_dir}/round-{number}", strict=False, stored=stored)
        rounds.append(result.days.withColumn("round", F.lit(number)))
        stored = stored.unionByName(result.receipts.where("ok").select("filename")).distinct()
        pending = materialize(
            result.days.where(F.col("outcome").isin(*RETRYABLE)).select(*DAY), f"{work_dir}/round-{number}-open"
        )
        still_open = pending.count()
        progressed = result.days.where(F.col("outcome") == "published").limit(1).count() > 0
        if not progressed and still_open == n_open and number > 1:
            break
        n_open = still_open
    before = wanted.join(done, DAY, "left_semi").select(
        *DAY, F.lit("announced_before").alias("outcome"), F.lit(0).alias("round"),
        F.array().cast("array<string>").alias("filenames"),
    )
    if rounds:
        tried = rounds[0]
        for more in rounds[1:]:
            tried = tried.unionByName(more)
        last = tried.groupBy(*DAY).agg(F.max(F.struct("round", "outcome", "filenames")).alias("_last")).select(
            *DAY, F.col("_last.outcome").alias("outcome"), F.col("_last.round").alias("round"),
            F.col("_last.filenames").alias("filenames"),
        )
        every = last.unionByName(before)
    else:
        every = before
    state = F.when(F.col("outcome").isin("published", "announced_before"), "announced").otherwise("given_up")
    return every.select(*DAY, "outcome", F.col("round").cast("int").alias("rounds"), state.alias("state"), "filenames")
