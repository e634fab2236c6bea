"""Cross-checks between what was listed, stored and announced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.names import flow_label
from feedlake.operators.ordered import last_marked
from feedlake.sources.announcements import announced_days, decode_records
from feedlake.sources.listings import latest_usable_per_day, listing_reason, usable_listings, with_shape


def flow_freshness(listings: DataFrame, receipts: DataFrame, records: DataFrame) -> DataFrame:
    """Per flow: the latest listed, fully stored and announced list dates.

    ``last_listed``: latest day whose latest usable response names a file;
    ``last_stored``: latest such day whose names all have a successful
    receipt (any bucket); ``last_announced``: latest day with a usable
    announcement on the flow's topic; ``days_behind``: days from
    ``last_announced`` to ``last_listed`` (null when nothing was announced).
    """
    chosen = latest_usable_per_day(listings).where(F.col("n_files") > 0)
    named = chosen.select("flow", "list_date", "n_files", F.explode("names").alias("filename"))
    stored = receipts.where(F.col("ok")).select(F.col("object_name").alias("filename")).distinct()
    per_day = named.join(stored.withColumn("_ok", F.lit(1)), "filename", "left").groupBy(
        "flow", "list_date", "n_files"
    ).agg(F.count("_ok").alias("_stored"))
    listed = per_day.groupBy("flow").agg(
        F.max("list_date").alias("last_listed"),
        F.max(F.when(F.col("_stored") == F.col("n_files"), F.col("list_date"))).alias("last_stored"),
    )
    announced = announced_days(records).groupBy("flow").agg(F.max("list_date").alias("last_announced"))
    flows = listings.select(flow_label("flow").alias("flow")).distinct()
    joined = flows.join(listed, "flow", "left").join(announced, "flow", "left")
    return joined.select(
        "flow", "last_listed", "last_stored", "last_announced",
        F.datediff("last_listed", "last_announced").alias("days_behind"),
    )


def announcement_listing_diff(listings: DataFrame, records: DataFrame, work_dir: str) -> DataFrame:
    """Names an announcement left out or added, against the listing it reflects.

    For every usable announcement (valid key, string array, topic
    ``feed.<flow lower-cased>.files``), it is compared with the flow and day's
    latest usable response requested at or before the record's timestamp.
    The as-of lookup is a union of both sides ordered by time within each
    (flow, day), carrying the last response forward (``last_marked``, which
    stays balanced for a very large day): no pairs of rows are formed. One
    row per record; ``listing_id`` is null when no response came before it.
    ``work_dir`` holds the ordered rows, written once. Columns: topic,
    partition, offset, flow, list_date, listing_id, n_announced, n_listed,
    missing, extra.
    """
    decoded = decode_records(records).where("files_usable").where(
        F.col("flow").isNotNull() & (F.col("topic") == F.concat(F.lit("feed."), F.lower("flow"), F.lit(".files")))
    )
    recs = decoded.select(
        "flow", "list_date", F.col("timestamp").alias("_at"), F.lit(1).alias("_side"),
        "topic", "partition", "offset", F.array_distinct("names").alias("_announced"),
        F.lit(None).cast("bigint").alias("_listing_id"), F.lit(None).cast("array<string>").alias("_listed"),
    )
    responses = usable_listings(listings).dropDuplicates(["listing_id"]).select(
        "flow", "list_date", F.col("requested_at").alias("_at"), F.lit(0).alias("_side"),
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("array<string>").alias("_announced"),
        F.col("listing_id").alias("_listing_id"), F.col("names").alias("_listed"),
    )
    # Responses sort before records at the same instant, so "at or before" holds.
    carried = last_marked(
        recs.unionByName(responses).withColumn("_response", F.col("_side") == 0),
        keys=["flow", "list_date"], order=["_at", "_side", "_listing_id", "partition", "offset"],
        marked="_response", carry=["_listing_id", "_listed"], work_dir=work_dir,
    ).where(F.col("_side") == 1).withColumnRenamed("last__listing_id", "listing_id").withColumnRenamed(
        "last__listed", "_ref"
    )
    ref = F.coalesce(F.col("_ref"), F.array().cast("array<string>"))
    return carried.select(
        "topic", "partition", "offset", "flow", "list_date", "listing_id",
        F.size("_announced").cast("int").alias("n_announced"),
        F.when(F.col("listing_id").isNotNull(), F.size("_ref")).cast("int").alias("n_listed"),
        F.array_sort(F.array_except(ref, "_announced")).alias("missing"),
        F.array_sort(F.array_except("_announced", ref)).alias("extra"),
    )


def listing_retry_effect(listings: DataFrame) -> DataFrame:
    """Per flow and month: how often asking again turned a bad day usable.

    Per (flow, list_date), the first attempt is the earliest response by
    (requested_at, listing_id). ``days``: days with a response;
    ``retried_days``: days with two or more distinct responses;
    ``recovered_days``: days whose first attempt was not usable but a later
    one was; ``avg_hours_to_usable``: over recovered days, the mean hours
    from the first attempt to the first usable response (null if none).
    """
    shaped = with_shape(listings).select(
        flow_label("flow").alias("flow"), "list_date", "listing_id", "requested_at",
        listing_reason(F.col("status"), F.col("body"), F.col("kind"), F.col("members")).isNull().alias("usable"),
    )
    per_day = shaped.groupBy("flow", "list_date").agg(
        F.min(F.struct("requested_at", "listing_id", "usable")).alias("_first"),
        F.min(F.when(F.col("usable"), F.col("requested_at"))).alias("_first_usable_at"),
        F.countDistinct("listing_id").alias("_attempts"),
    )
    recovered = ~F.col("_first.usable") & F.col("_first_usable_at").isNotNull()
    hours = (F.unix_micros("_first_usable_at") - F.unix_micros("_first.requested_at")) / F.lit(3_600_000_000.0)
    return per_day.groupBy("flow", F.trunc("list_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.when(F.col("_attempts") >= 2, 1).otherwise(0)).cast("bigint").alias("retried_days"),
        F.sum(F.when(recovered, 1).otherwise(0)).cast("bigint").alias("recovered_days"),
        F.avg(F.when(recovered, hours)).alias("avg_hours_to_usable"),
    )
