"""How the wording of the sources of a corpus differs, exactly.

For every language, each source's terms are counted and smoothed into
whole-number shares per thousand million. Every pair of sources is priced in
a task of its own (one per block of the vocabulary): it gets both sources'
sorted arrays of term ids and counts, finds the terms that both use by
galloping through the longer array, and prices shared, one-sided and absent
terms. Absent terms all cost the same, so the work grows with the terms in
use and not with the vocabulary. Prices are symmetrical: one task serves
both directions.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.batches import map_batches, utf8
from feedlake.workspace import materialize

# Documents of a language that a term must occur in.
MIN_DOCS = 10
# The terms reported for a source that it uses more than its language does.
TOP_TERMS = 10
# Shares are whole numbers of this part of one.
SCALE = 1_000_000_000
# Terms whose counts one task compares, on average.
BLOCK_TERMS = 1 << 16

# Counts that a task gathers before it passes them on.
HELD_ROWS = 1_000_000

# Lower-cases A-Z and turns every other ASCII character but letters into a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``n_docs`` that hold it."""

    def count(batches):
        groups: dict[tuple, int] = {}
        held, n_held = [], 0

        def merged():
            table = pa.concat_tables(held).group_by(["group", "term"], use_threads=False).aggregate([("n", "sum"), ("n_docs", "sum")])
            return table.rename_columns(["group", "term", "n", "n_docs"])

        def columns(table):
            table, names = table.combine_chunks(), list(zip(*groups)) or [(), ()]
            return {"lang": pa.array(names[0], pa.string()).take(table["group"]).combine_chunks(),
                    "source": pa.array(names[1], pa.string()).take(table["group"]).combine_chunks(),
                    "term": table["term"].cast(pa.string()).combine_chunks(), "n": table["n"].to_numpy(), "n_docs": table["n_docs"].to_numpy()}

        for batch in batches:
            of_doc = pa.array([groups.setdefault(g, len(groups)) for g in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())], pa.int32())
            texts = pa.array([t.translate(_TERM_BYTES) for t in batch["text"].to_pylist()], pa.large_string())
            words = pc.ascii_split_whitespace(texts)
            found = pa.table({"doc": pc.list_parent_indices(words), "term": pc.list_flatten(words)})
            found = found.filter(pc.not_equal(found["term"], "")).group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
            found = found.append_column("group", of_doc.take(found["doc"]))
            found = found.group_by(["group", "term"], use_threads=False).aggregate([("count_all", "sum"), ("count_all", "count")])
            held.append(found.rename_columns(["group", "term", "n", "n_docs"]))
            n_held += len(found)
            if n_held > HELD_ROWS:
                held = [merged()]
                n_held = len(held[0])
                if n_held > HELD_ROWS // 2:
                    yield columns(held[0])
                    held, n_held = [], 0
        if held:
            yield columns(merged())

    partial = map_batches(docs.select("lang", "source", utf8("text")), "lang string, source string, term string, n bigint, n_docs bigint", count)
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def pack_terms(ids: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending ids and their counts, compressed by planes of equal bytes."""
    steps = np.diff(ids, prepend=0).astype("<i8")
    return zlib.compress(np.stack([steps, counts.astype("<i8")]).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_terms(data: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zlib.decompress(data) if data else b"", np.uint8).reshape(8, -1)
    steps, counts = np.ascontiguousarray(planes.T).view("<i8").reshape(2, -1)
    return np.cumsum(steps), counts


def gallop(short: np.ndarray, long: np.ndarray, step_ids: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """The places in two ascending arrays where both hold the same id.

    Ids of the shorter array are looked up some at a time. From the place of
    the last one, strides through the longer array double until they pass the
    next ids, so stretches without a common id are hardly read.
    """
    in_short, in_long, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for start in range(0, len(short), step_ids):
        ids = short[start:start + step_ids]
        stride = 1
        while at + stride < len(long) and long[at + stride] < ids[-1]:
            stride *= 2
        stretch = long[at:at + stride + 1]
        places = np.searchsorted(stretch, ids)
        same = np.flatnonzero(stretch[np.minimum(places, len(stretch) - 1)] == ids) if len(stretch) else in_short[0]
        in_short.append(start + same)
        in_long.append(at + places[same])
        at += int(places[-1])
    return np.concatenate(in_short), np.concatenate(in_long)


def shares(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * kept)), without leaving 64 bits."""
    whole, rest = np.zeros(len(counts), np.int64), counts + 2
    for _ in range(3):  # a long division, three decimal places at a time
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // (total + 2 * kept), rest % (total + 2 * kept)
    return whole + 1


def price(p: np.ndarray, q: np.ndarray) -> int:
    return int(((p - q) * (p - q) // (p + q)).sum())


def compare_terms(left: bytes | None, right: bytes | None, left_total: int, right_total: int, kept: int) -> tuple[int, int]:
    """The summed price of the terms that either source uses, and their number."""
    (ids_a, n_a), (ids_b, n_b) = unpack_terms(left), unpack_terms(right)
    in_a, in_b = gallop(ids_a, ids_b) if len(ids_a) <= len(ids_b) else gallop(ids_b, ids_a)[::-1]
    p, q = shares(n_a, left_total, kept), shares(n_b, right_total, kept)
    no_p, no_q = (shares(np.zeros(1, np.int64), total, kept) for total in (left_total, right_total))
    value = price(p[in_a], q[in_b]) + price(np.delete(p, in_a), no_q) + price(no_p, np.delete(q, in_b))
    return value, len(ids_a) + len(ids_b) - len(in_a)


def _share(count, total, kept):
    """:func:`shares` as a column."""
    return F.expr(f"1 + (CAST({count} + 2 AS DECIMAL(20, 0)) * {SCALE}) DIV ({total} + 2 * {kept})")


# :func:`price` of one term, as SQL.
_PRICE = "((p - q) * (p - q)) DIV (p + q)"


def _price_pairs(pairs: DataFrame, arrays: DataFrame) -> DataFrame:
    """``lang``, ``a``, ``b``, ``value`` for every pair of sources."""
    keys = ["lang", "a", "b", "block"]
    sizes = ["a_total", "b_total", "kept"]

    def side(name):
        # New column names on both sides: they come from the same tables.
        joined = pairs.join(arrays.withColumnRenamed("source", name), ["lang", name]).select(*keys, *sizes, "terms")
        return joined.toDF(*[f"{name}_{c}" for c in joined.columns]).groupBy(*[f"{name}_{k}" for k in keys])

    def compare(key, left, right):
        held = [[c[0].as_py() for c in t.columns[len(keys):]] if t.num_rows else None for t in (left, right)]
        value, n_terms = compare_terms(*(h and h[-1] for h in held), *(held[0] or held[1])[:-1])
        return pa.table({"lang": [key[0].as_py()], "a": [key[1].as_py()], "b": [key[2].as_py()], "value": [value], "n_terms": [n_terms]})

    priced = side("a").cogroup(side("b")).applyInArrow(compare, "lang string, a string, b string, value bigint, n_terms bigint")
    priced = priced.groupBy("lang", "a", "b").agg(F.sum("value").alias("used"), F.sum("n_terms").alias("n_terms"))
    # What a term costs that neither source uses.
    unused = pairs.where("kept > 0").withColumn("p", _share("0L", "a_total", "kept")).withColumn("q", _share("0L", "b_total", "kept"))
    unused = unused.select("lang", "a", "b", F.expr(_PRICE).alias("each"))
    return pairs.join(unused, ["lang", "a", "b"], "left").join(priced, ["lang", "a", "b"], "left").select(
        "lang", "a", "b", F.expr("coalesce(used, 0) + (kept - coalesce(n_terms, 0)) * coalesce(each, 0)").alias("value"))


def audit_sources(docs: DataFrame, work_dir: str) -> DataFrame:
    """How far every source's wording is from each other source of its language, and in which terms.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns are
    ignored, and a null counts as the empty string. Terms are runs of letters
    and non-ASCII characters, with A-Z lower-cased; a language keeps those in
    at least ``MIN_DOCS`` of its documents. Documents without terms still make
    their source appear. An empty table gives no rows. ``work_dir`` is a new
    folder that all executors share.

    Columns: lang, source, part, item, value, rank (from 1 for each source
    and part). In part ``pair`` an item is another source of the language and
    value the distance to it; in part ``term`` it is one of the ``TOP_TERMS``
    terms that speak most for the source against the whole language.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = materialize(count_terms(docs), f"{work_dir}/counts")
    kept = materialize(
        counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= MIN_DOCS).drop("n_docs"),
        f"{work_dir}/kept")
    # Ids run from 0 within blocks, so that none has to be given out for the whole vocabulary at once.
    block = F.pmod(F.xxhash64("term"), F.lit(-(-kept.count() // BLOCK_TERMS) or 1)).cast("int")
    terms = kept.withColumn("block", block).withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")) - 1)
    used = materialize(counts.drop("n_docs").join(terms, ["lang", "term"]), f"{work_dir}/used")

    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0, ["total", "kept", "lang_total"]), f"{work_dir}/groups")

    def pack(key, table):
        table = table.sort_by("id")
        return pa.table({"lang": [key[0].as_py()], "source": [key[1].as_py()], "block": pa.array([key[2].as_py()], pa.int32()),
                         "terms": [pack_terms(table["id"].to_numpy(), table["n"].to_numpy())]})

    arrays = materialize(
        used.select("lang", "source", "block", "id", "n").groupBy("lang", "source", "block")
        .applyInArrow(pack, "lang string, source string, block int, terms binary"), f"{work_dir}/arrays")
    side = lambda name: groups.select("lang", F.col("source").alias(name), F.col("total").alias(f"{name}_total"))
    pairs = side("a").join(side("b"), "lang").where("a < b").join(groups.select("lang", "kept").distinct(), "lang")
    distances = materialize(_price_pairs(pairs, arrays), f"{work_dir}/distances")

    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    both = distances.selectExpr("lang", "a AS source", "b AS item", "value").union(distances.selectExpr("lang", "b AS source", "a AS item", "value"))
    speaking = (
        used.join(groups, ["lang", "source"])
        .withColumn("p", _share("n", "total", "kept")).withColumn("q", _share("lang_n", "lang_total", "kept"))
        .where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_PRICE).alias("value"))
        .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= TOP_TERMS))
    ranked = both.withColumn("rank", F.row_number().over(place))
    return ranked.withColumn("part", F.lit("pair")).unionByName(speaking.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")
