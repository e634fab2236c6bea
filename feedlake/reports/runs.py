"""What ingest runs wrote down about themselves, and whether it came true."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.names import flow_label
from feedlake.sources.announcements import announced_days

DAY = ["flow", "list_date"]


def ingest_run_summary(log: DataFrame) -> DataFrame:
    """Per run: the days it listed, fetched, stored, announced, and failed.

    A day counts for a step once, however many attempts the step took. A day
    has failed if the run did not announce it and its last log entry is not a
    success (false, or null for a step that was begun and never finished).
    Entries without a run are left out.
    """
    done = F.coalesce("ok", F.lit(False))
    per_day = log.where(F.col("request_id").isNotNull()).groupBy("request_id", flow_label("flow").alias("flow"), "list_date").agg(
        *[F.max(done & (F.col("step") == step)).alias(step) for step in ("list", "fetch", "store", "announce")],
        F.max(F.struct("logged_at", "entry_id", done.alias("ok"))).alias("_last"),
    )
    return per_day.groupBy("request_id").agg(
        F.count_if("list").cast("int").alias("days_listed"),
        F.count_if("fetch").cast("int").alias("days_fetched"),
        F.count_if("store").cast("int").alias("days_stored"),
        F.count_if("announce").cast("int").alias("days_announced"),
        F.count_if(~F.col("announce") & ~F.col("_last.ok")).cast("int").alias("days_failed"),
    )


def announcement_delivery_check(log: DataFrame, records: DataFrame) -> DataFrame:
    """Per day that runs announced: messages logged as sent, arrived and lost.

    ``records`` is what the topics hold, from a live broker or a stored copy.
    Days that no run logged as announced are left out.
    """
    sent = log.where("step = 'announce' AND ok").groupBy(flow_label("flow").alias("flow"), "list_date").agg(
        F.countDistinct("entry_id").cast("int").alias("n_sent"))
    arrived = announced_days(records).select(*DAY, F.col("n_records").cast("int").alias("_arrived"), "last_announced_at")
    n_arrived = F.coalesce("_arrived", F.lit(0))
    return sent.join(arrived, DAY, "left").select(
        *DAY, "n_sent", n_arrived.alias("n_arrived"), F.col("last_announced_at").alias("last_arrived_at"),
        F.greatest(F.col("n_sent") - n_arrived, F.lit(0)).alias("n_lost"),
    )


# Reference SQL (DuckDB, tables registered as views under their names); tests compare with it.

INGEST_RUN_SUMMARY_SQL = """
WITH d AS (
  SELECT request_id, upper(trim(flow, ' \t\r\n')) AS flow, list_date,
         bool_or(coalesce(ok, false) AND step = 'list') AS l, bool_or(coalesce(ok, false) AND step = 'fetch') AS f,
         bool_or(coalesce(ok, false) AND step = 'store') AS s, bool_or(coalesce(ok, false) AND step = 'announce') AS a,
         last(coalesce(ok, false) ORDER BY logged_at, entry_id) AS last_ok
  FROM run_log WHERE request_id IS NOT NULL GROUP BY ALL)
SELECT request_id, count(*) FILTER (l)::INT AS days_listed, count(*) FILTER (f)::INT AS days_fetched,
       count(*) FILTER (s)::INT AS days_stored, count(*) FILTER (a)::INT AS days_announced,
       count(*) FILTER (NOT a AND NOT last_ok)::INT AS days_failed
FROM d GROUP BY request_id
"""
