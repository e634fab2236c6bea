"""Releasing days to consumers only when they are whole.

Files are stored in a staging folder first and audited there. What passed is
copied from there to the release root, so consumers get the very bytes that
were audited, and a day with a faulty file adds nothing to the root. A day is
announced after its files have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.archives import OK, record_counts
from feedlake.functions.names import flow_topic, unwritable_name
from feedlake.plans.ingest import day_messages, download_and_store
from feedlake.sinks.messages import TopicSink
from feedlake.sinks.objects import copy_objects
from feedlake.sources.folders import read_files
from feedlake.workspace import materialize

DAY = ["flow", "list_date"]


def audit(names: DataFrame, portal, staging: str, work_dir: str) -> DataFrame:
    """Store the files of ``names`` (filename, listing_id) in ``staging``: filename, path and the first fault, null if there is none."""
    receipts = materialize(download_and_store(portal, names, staging, strict=False), f"{work_dir}/staged")
    served = F.coalesce(F.col("status") == 200, F.lit(False))
    lost = receipts.where(served & ~F.col("ok") & ~unwritable_name("filename")).select("filename", "error").first()
    if lost:
        raise OSError(f"{lost.filename!r} could not be staged: {lost.error}")
    staged = receipts.where("ok").select("filename", F.concat(F.lit(f"{staging}/"), "filename").alias("path"), F.col("n_bytes").alias("length"))
    counts = read_files(staged).select("filename", "path", record_counts("content").alias("_c")).select(
        "filename", "path",
        F.when(F.col("_c.verdict") != OK, "bad_archive")
        .when(~F.coalesce(F.col("_c.n_records") == F.col("_c.trailer_count"), F.lit(False)), "bad_count").alias("fault"))
    unstaged = receipts.where("NOT ok").select(
        "filename", F.lit(None).cast("string").alias("path"), F.when(unwritable_name("filename"), "unsafe_name").otherwise("not_served").alias("fault"))
    # A portal may hold a name twice.
    return materialize(counts.unionByName(unstaged).dropDuplicates(["filename"]), f"{work_dir}/audited")


def release_days(listed: DataFrame, portal, root: str, sink: TopicSink, quarantine: str, work_dir: str) -> DataFrame:
    """Release the ``listed`` days (flow, list_date, listing_id, names) whose files are all served, intact and complete.

    ``outcome`` is ``released``, ``held`` (some file has a fault) or
    ``no_data``. Held days leave the root, and what it holds of earlier
    releases, as it is; their faulty files are added to the table at
    ``quarantine`` (flow, list_date, filename, fault). Messages go out after
    all files are stored. Columns: flow, list_date, outcome, n_files,
    n_faulty, faults (distinct, in alphabetical order).
    """
    listed = materialize(listed.select(*DAY, "listing_id", F.array_distinct("names").alias("names")), f"{work_dir}/listed")
    files = listed.select(*DAY, "listing_id", F.explode("names").alias("filename"))
    names = files.groupBy("filename").agg(F.max("listing_id").alias("listing_id"))
    audited = audit(names, portal, f"{work_dir}/staging", work_dir)
    judged = materialize(files.join(audited, "filename").select(*DAY, "filename", "path", "fault"), f"{work_dir}/judged")
    per_day = judged.groupBy(*DAY).agg(F.count("fault").cast("int").alias("n_faulty"), F.array_sort(F.collect_set("fault")).alias("faults"))
    n_files, n_faulty = F.size("names"), F.coalesce("n_faulty", F.lit(0))
    days = materialize(listed.join(per_day, DAY, "left").select(
        *DAY, F.when(n_files == 0, "no_data").when(n_faulty > 0, "held").otherwise("released").alias("outcome"),
        n_files.alias("n_files"), n_faulty.alias("n_faulty"), F.coalesce("faults", F.array().cast("array<string>")).alias("faults"), "names",
    ), f"{work_dir}/days")

    judged.where("fault IS NOT NULL").select(*DAY, "filename", "fault").write.mode("append").parquet(quarantine)
    released = days.where("outcome = 'released'")
    passed = judged.join(released.select(*DAY), DAY, "left_semi").select("path", F.col("filename").alias("object_name")).distinct()
    copied = materialize(copy_objects(passed, root), f"{work_dir}/copied")
    lost = copied.where("NOT ok").first()
    if lost:
        raise OSError(f"{lost.object_name!r} could not be released: {lost.error}")
    messages = day_messages(released.select(*DAY, F.col("names").alias("filenames")), flow_topic(F.col("flow")))
    sink.publish(materialize(messages, f"{work_dir}/messages"))
    return days.drop("names")
