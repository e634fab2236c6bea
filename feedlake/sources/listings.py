"""Listing responses: validation, choice per day, and member names.

A listing response is the portal's answer for one flow and list date:
normally a JSON object whose member names are the day's files (member values
are never used). The same day is often asked again (retries, backfills), so
most questions start by choosing one answer per day:

* the *day answer*: the latest response by ``requested_at``, then
  ``listing_id``, whatever it says; this is what an ingest run would have seen;
* the *latest usable* response: the same order, among responses that are
  HTTP 200 with a strict JSON object as body.

Choosing is an aggregation (``max`` of an ordered struct), so the shuffle
carries one partial row per day and partition, even when one day has a very
large share of the responses. Exact repeated captures share their
``listing_id`` and never change a maximum or a distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json_doc import json_shape
from feedlake.functions.names import flow_key, flow_label
from feedlake.workspace import within_span

LISTING_COLUMNS = ["listing_id", "request_id", "flow", "list_date", "requested_at", "status", "body", "error"]

# Reasons a response is quarantined, in the order they are tested.
REASONS = ("no_response", "http_error", "null_body", "not_json", "not_object", "empty")

# Text that looks like an access key in a URL or message, and its mask.
_KEY_PATTERN = r"(?i)((?:api_?key|key|token|secret|password|scripting_key)=)[^&\s\"']*"


def redact(text: Column) -> Column:
    """Mask anything that looks like an access key in an error text."""
    return F.regexp_replace(text, _KEY_PATTERN, "$1***")


def with_shape(listings: DataFrame) -> DataFrame:
    """Add ``kind``, ``members`` (names with repeats) and ``truthy`` of each body."""
    shaped = listings.withColumn("_shape", json_shape("body"))
    return (
        shaped.withColumn("kind", F.col("_shape.kind"))
        .withColumn("members", F.col("_shape.members"))
        .withColumn("truthy", F.col("_shape.truthy"))
        .drop("_shape")
    )


def usable(status: Column, kind: Column) -> Column:
    """HTTP 200 and a body that is one strict JSON object."""
    return F.coalesce((status == 200) & (kind == "object"), F.lit(False))


def listing_reason(status: Column, body: Column, kind: Column, members: Column) -> Column:
    """First reason a response cannot be used, or null when it can."""
    return (
        F.when(status.isNull(), "no_response")
        .when(status != 200, "http_error")
        .when(body.isNull(), "null_body")
        .when(kind.isNull(), "not_json")
        .when(kind != "object", "not_object")
        .when(F.size(members) == 0, "empty")
    )


def distinct_names(members: Column) -> Column:
    """Member names once each, at their first position in the document."""
    return F.array_distinct(members)


def validate_listings(listings: DataFrame) -> DataFrame:
    """One row per distinct ``listing_id`` with its verdict.

    Columns: the listing's own columns, ``usable``, ``reason``, ``n_files``
    (distinct names of usable rows, else 0) and ``repeated_keys`` (a usable
    body names some file more than once).
    """
    shaped = with_shape(listings.dropDuplicates(["listing_id"]))
    reason = listing_reason(F.col("status"), F.col("body"), F.col("kind"), F.col("members"))
    ok = reason.isNull()
    return shaped.select(
        *LISTING_COLUMNS,
        ok.alias("usable"),
        reason.alias("reason"),
        F.when(ok, F.size(distinct_names(F.col("members")))).otherwise(0).cast("int").alias("n_files"),
        F.when(ok, F.size(F.col("members")) != F.size(distinct_names(F.col("members"))))
        .otherwise(False)
        .alias("repeated_keys"),
    )


def usable_listings(listings: DataFrame) -> DataFrame:
    """Usable responses with ``flow`` upper-cased and ``names`` (distinct, in order).

    Exact repeated captures are not removed here; callers aggregate with
    distinct counts or maxima, which repeats cannot change.
    """
    shaped = with_shape(listings.where(F.col("status") == 200))
    return shaped.where(usable(F.col("status"), F.col("kind"))).select(
        "listing_id",
        "request_id",
        flow_label("flow").alias("flow"),
        "list_date",
        "requested_at",
        distinct_names(F.col("members")).alias("names"),
    )


def latest_usable_per_day(listings: DataFrame) -> DataFrame:
    """Per (flow upper-cased, list_date): the latest usable response.

    Columns: flow, list_date, listing_id, requested_at, names, n_files,
    n_attempts (distinct listing ids of the day, usable or not).
    """
    ok = usable_listings(listings)
    latest = ok.groupBy("flow", "list_date").agg(
        F.max(F.struct("requested_at", "listing_id", "names")).alias("_latest")
    )
    attempts = (
        listings.select(flow_label("flow").alias("flow"), "list_date", "listing_id")
        .groupBy("flow", "list_date")
        .agg(F.countDistinct("listing_id").cast("int").alias("n_attempts"))
    )
    return latest.join(attempts, ["flow", "list_date"], "inner").select(
        "flow",
        "list_date",
        F.col("_latest.listing_id").alias("listing_id"),
        F.col("_latest.requested_at").alias("requested_at"),
        F.col("_latest.names").alias("names"),
        F.size("_latest.names").cast("int").alias("n_files"),
        "n_attempts",
    )


def day_answers(listings: DataFrame, flow: str) -> DataFrame:
    """Per list date of ``flow``: the latest response, whatever it says.

    ``flow`` matches the table's flow ignoring case and surrounding blanks.
    Columns: list_date, listing_id, status, body, error, kind, members.
    The JSON check runs only on the chosen rows.
    """
    wanted = listings.where(flow_key("flow") == flow.strip().lower())
    latest = wanted.groupBy("list_date").agg(
        F.max(F.struct("requested_at", "listing_id", "status", "body", "error")).alias("_a")
    )
    chosen = latest.select(
        "list_date",
        F.col("_a.listing_id").alias("listing_id"),
        F.col("_a.status").alias("status"),
        F.col("_a.body").alias("body"),
        F.col("_a.error").alias("error"),
    )
    return with_shape(chosen)


def answers_for_days(listings: DataFrame, run_days: DataFrame) -> DataFrame:
    """The day answer for each (flow, list_date) of ``run_days``.

    ``run_days`` has columns flow and list_date; flows match ignoring case
    and surrounding blanks. A run day without any response keeps null
    listing columns. Columns: run_days' columns, listing_id, status, body,
    error, kind, members.
    """
    days = run_days.withColumn("_flow", flow_key("flow"))
    # Only the run's days are aggregated: their dates become a range filter on
    # the scan (row-group or partition pruning), then a semi-join keeps the
    # run's (flow, day) pairs before the shuffle.
    keyed = within_span(listings, "list_date", days).withColumn("_flow", flow_key("flow"))
    keyed = keyed.join(days.select("_flow", "list_date"), ["_flow", "list_date"], "left_semi")
    latest = keyed.groupBy("_flow", "list_date").agg(
        F.max(F.struct("requested_at", "listing_id", "status", "body", "error")).alias("_a")
    )
    joined = days.join(latest, ["_flow", "list_date"], "left")
    chosen = joined.select(
        *[F.col(c) for c in run_days.columns],
        F.col("_a.listing_id").alias("listing_id"),
        F.col("_a.status").alias("status"),
        F.col("_a.body").alias("body"),
        F.col("_a.error").alias("error"),
    )
    return with_shape(chosen)


def listing_scan(answers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep each run day's response, replacing a failed answer with ``{}``.

    ``answers`` holds one row per run day (see :func:`answers_for_days` or
    :func:`day_answers`); a day without a response has null columns. The
    body is kept when the status is 200 and it is one strict JSON document
    of any type. Columns: list_date, status, body, error, failed, n_files,
    and those of ``answers`` named in ``keep``.
    """
    kept = F.coalesce((F.col("status") == 200) & F.col("kind").isNotNull(), F.lit(False))
    why = (
        F.when(F.col("listing_id").isNull(), F.lit("no listing response"))
        .when(F.col("status").isNull(), F.coalesce(F.col("error"), F.lit("no response")))
        .when(F.col("status") != 200, F.concat(F.lit("HTTP "), F.col("status").cast("string")))
        .when(F.col("body").isNull(), F.lit("empty response body"))
        .otherwise(F.lit("response body is not strict JSON"))
    )
    n_files = F.when(F.col("kind") == "object", F.size(distinct_names(F.col("members")))).otherwise(0)
    return answers.select(
        "list_date",
        F.col("status").cast("int").alias("status"),
        F.when(kept, F.col("body")).otherwise(F.lit("{}")).alias("body"),
        F.when(kept, F.lit(None).cast("string")).otherwise(redact(why)).alias("error"),
        (~kept).alias("failed"),
        F.when(kept, n_files).otherwise(0).cast("int").alias("n_files"),
        *(keep or []),
    )
