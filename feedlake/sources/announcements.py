"""Announcement records read back from the topics (Kafka record layout).

A usable record has the key ``YYYY-MM-DD_filenames`` (UTF-8, a valid
calendar date) and a value that is a UTF-8 JSON array of strings. The topic
of a flow is ``feed.<flow>.files``. Records of other producers (null keys,
non-JSON values) share the topics and are told apart here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json_doc import json_shape_bytes

KEY_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})_filenames\z"
TOPIC_PATTERN = r"^feed\.(.+)\.files\z"
RECORD_KEY = ["topic", "partition", "offset"]


def key_date(key: Column) -> Column:
    """The list date a record key names, or null when the key is not one."""
    text = key.cast("string")
    well_formed = F.coalesce(F.is_valid_utf8(text) & text.rlike(KEY_PATTERN), F.lit(False))
    return F.when(well_formed, F.try_to_date(F.regexp_extract(text, KEY_PATTERN, 1), "yyyy-MM-dd"))


def topic_flow(topic: Column) -> Column:
    """The flow a topic announces (upper-cased), or null for another form."""
    return F.when(topic.rlike(TOPIC_PATTERN), F.upper(F.regexp_extract(topic, TOPIC_PATTERN, 1)))


def decode_records(records: DataFrame) -> DataFrame:
    """Records with list_date, flow, kind, names and reason added.

    ``names`` are the value's strings in array order, repeats kept, when the
    value is a JSON array of strings. ``reason`` is the first of null_key,
    bad_key, null_value, not_json, not_string_array, bad_topic that applies.
    ``files_usable`` ignores the topic; ``usable`` does not.
    """
    shaped = records.withColumn("_shape", json_shape_bytes("value"))
    decoded = shaped.select(
        *records.columns,
        key_date(F.col("key")).alias("list_date"),
        topic_flow(F.col("topic")).alias("flow"),
        F.col("_shape.kind").alias("kind"),
        F.when(F.col("_shape.kind") == "string_array", F.col("_shape.members")).alias("names"),
    )
    reason = (
        F.when(F.col("key").isNull(), "null_key")
        .when(F.col("list_date").isNull(), "bad_key")
        .when(F.col("value").isNull(), "null_value")
        .when(F.col("kind").isNull(), "not_json")
        .when(F.col("kind") != "string_array", "not_string_array")
        .when(F.col("flow").isNull(), "bad_topic")
    )
    return decoded.withColumn("reason", reason).withColumn(
        "files_usable", F.col("list_date").isNotNull() & F.col("names").isNotNull()
    ).withColumn("usable", F.col("reason").isNull())


def validate_announcements(records: DataFrame) -> DataFrame:
    """One row per record with usable, reason and n_files (usable records only)."""
    decoded = decode_records(records)
    return decoded.select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        "usable",
        "reason",
        F.when(F.col("usable"), F.size("names")).cast("int").alias("n_files"),
        "key",
        "value",
        "timestamp",
    )


def announced_files(records: DataFrame) -> DataFrame:
    """One row per name of each record with a valid key and a string array."""
    decoded = decode_records(records).where("files_usable")
    return decoded.select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.posexplode("names").alias("pos", "filename"),
        "flow",
        "list_date",
        F.col("timestamp").alias("announced_at"),
    ).select(
        "topic", "partition", "offset", F.col("pos").cast("int").alias("pos"),
        "flow", "list_date", "filename", "announced_at",
    )


def exact_day_records(records: DataFrame) -> DataFrame:
    """The decoded records that announce a day of a flow.

    The key names the day, the value is a JSON array of strings, and the
    topic is exactly ``feed.<flow lower-cased>.files``.
    """
    decoded = decode_records(records).where("files_usable")
    return decoded.where(F.col("flow").isNotNull() & (F.col("topic") == F.concat(
        F.lit("feed."), F.lower(F.col("flow")), F.lit(".files"))))


def announced_days(records: DataFrame) -> DataFrame:
    """Usable announcements per (flow upper-cased, list_date).

    Columns: flow, list_date, first_announced_at, last_announced_at, n_records.
    """
    return exact_day_records(records).groupBy("flow", "list_date").agg(
        F.min("timestamp").alias("first_announced_at"), F.max("timestamp").alias("last_announced_at"), F.count(F.lit(1)).alias("n_records")
    )
