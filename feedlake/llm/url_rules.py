"""Allow and block rules for URLs, joined by a sorted sweep.

A rule names a host and a path prefix; it fits the host, its subdomains, and
every path that starts with its path. Written backwards (``net.example.``),
a host and all its subdomains form one interval of the sorted keys, and so
does a path prefix within a host. Intervals nest or lie apart. The keys of
URLs and rules are therefore sorted together and swept once: each key takes
over the stack of nested rules of the last rule before it and drops those
that have ended. The sort is spread over range partitions with a carry
between them, so neither a busy host nor a large rule set lands in one task.

The sweep runs twice, over distinct hosts and then over the distinct paths of
hosts that any rule covers. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.ordered import last_marked
from feedlake.workspace import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _active(points: DataFrame, rules: DataFrame, work_dir: str) -> DataFrame:
    """``key``, ``rule`` for each distinct key and each rule key that it starts with."""
    rules = rules.select("key").distinct()
    # A rule's own stack: the rules whose keys begin it, itself included.
    ends = F.explode(F.sequence(F.lit(1), F.length("key")))
    begun = rules.select("key", ends.alias("end")).select("key", F.substring("key", F.lit(1), F.col("end")).alias("outer"))
    stacks = begun.join(rules.select(F.col("key").alias("outer")), "outer").groupBy("key").agg(F.collect_set("outer").alias("stack"))
    swept = stacks.select("key", F.lit(0).alias("kind"), "stack").unionByName(
        points.select("key").distinct().select("key", F.lit(1).alias("kind")), allowMissingColumns=True)
    all_keys = swept.withColumn("sweep", F.lit(0)).withColumn("starts", F.col("kind") == 0)
    carried = last_marked(all_keys, ["sweep"], ["key", "kind"], "starts", ["stack"], work_dir)
    return carried.where("kind = 1").select("key", F.explode("last_stack").alias("rule")).where(F.col("key").startswith(F.col("rule")))


def judge_urls(pages: DataFrame, rules: DataFrame, work_dir: str, id_column: str = "page_id", default: str = "allow") -> DataFrame:
    """The verdict of the longest fitting rule for every row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block); the
    length is that of host and path together. Of equally long rules the one
    with the longer host wins, and of two verdicts for one rule, block.
    Rules with a null or empty host are ignored. A null URL, or one without
    ``://``, has an empty host and path. URLs that no rule fits get
    ``default``. Repeated rows are kept, an empty table gives no rows, and
    other columns are ignored. ``work_dir`` is a new folder that all
    executors share.

    Columns: the id, host, path, rule (host and path, or null), verdict.
    """
    urls = pages.select(id_column, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    book = rules.where("host != ''").select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
    hosts = urls.select("host").distinct().withColumn("key", _reversed(F.col("host")))
    covered = _active(hosts, book.select(_reversed(F.col("rule_host")).alias("key")), f"{work_dir}/hosts")
    line = F.lit("\n")  # sorts before every character of a path
    targets = (
        urls.select("host", "path").distinct()
        .join(hosts.join(covered, "key").select("host", "rule"), "host")
        .withColumn("key", F.concat("rule", line, "path"))
    )
    targets = materialize(targets, f"{work_dir}/targets")
    keyed = book.withColumn("key", F.concat(_reversed(F.col("rule_host")), line, "rule_path"))
    fitting = _active(targets, keyed, f"{work_dir}/paths")
    rank = F.struct(
        F.length(F.concat("rule_host", "rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"), F.concat("rule_host", "rule_path").alias("rule"), "verdict")
    best = fitting.join(keyed.select(F.col("key").alias("rule"), rank.alias("rank")), "rule").groupBy("key").agg(F.max("rank").alias("rank"))
    decided = materialize(
        targets.join(best, "key").groupBy("host", "path").agg(F.max("rank").alias("rank")), f"{work_dir}/decided")
    return urls.join(decided, ["host", "path"], "left").select(
        id_column, "host", "path", F.col("rank.rule").alias("rule"), F.coalesce("rank.verdict", F.lit(default)).alias("verdict"))
