"""How quality filters interact when they are applied one after another.

A filter chain hides what each filter does: a document that fails several
filters is counted for the first of them only. The audit therefore counts the
documents by the set of filters that they fail, as a tensor with one axis of
length two (pass, fail) per filter. Every question about an order of the
filters is then a contraction of that tensor: each axis is summed over
passing documents, over failing ones, or over all. All orders are answered
from 2^5 counts per part of the corpus, without reading the documents again.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import map_batches, utf8, word_pieces
from feedlake.workspace import materialize

# The filters, in the order of the tensor's axes: too few words, repetitive
# wording, many capitals, markup characters, repeats of another document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKUP = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))  # the UTF-8 bytes that do not begin a code point

AUDIT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def text_failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits from the lowest (A) on."""
    n_words, distinct = 0, set()
    for piece in word_pieces(text):
        words = piece.split()
        n_words += len(words)
        distinct.update(words)
    n_capitals = len(text) - len(text.translate(None, _CAPITALS))
    n_chars = len(text.translate(None, _CONTINUATION))
    failed = [
        n_words < MIN_WORDS,
        100 * len(distinct) < MIN_DISTINCT_PERCENT * n_words,
        100 * n_capitals > MAX_CAPITALS_PERCENT * n_chars,
        len(text.translate(None, _MARKUP)) < len(text),
    ]
    return sum(bit << axis for axis, bit in enumerate(failed))


def judge_documents(docs: DataFrame, work_dir: str) -> DataFrame:
    """``doc_id``, ``part`` (the language) and ``failed`` (bits, A lowest) of every document.

    A null text is empty and a null language the empty string. A document
    repeats another one if its text is identical to that of any smaller
    ``doc_id``; a row without an id neither repeats nor is repeated.
    """

    def judge(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield {"doc_id": batch.column("doc_id"), "part": batch.column("part"),
                   "failed": [text_failures(t) for t in texts], "digest": [hashlib.sha256(t).digest() for t in texts]}

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), utf8("text"))
    judged = materialize(map_batches(rows, "doc_id bigint, part string, failed int, digest binary", judge), f"{work_dir}/judged")
    # The id is part of the key, so the copies of one text are spread over all partitions.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(firsts, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(repeats, 1 << 4).otherwise(0)).alias("failed"))


def contract_orders(cells: np.ndarray) -> dict[str, list]:
    """The report's columns (but ``part``) for a tensor of counts.

    ``cells`` has the axes (all, good, toxic documents) and then one axis
    (pass, fail) for each filter. Rows are all orders of the filters, with
    all their steps.
    """
    passing, failing, any_ = (1, 0), (0, 1), (1, 1)
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [(order, at) for order in orders for at in range(len(FILTERS))]

    def contract(choose) -> np.ndarray:
        """Sums of the cells that ``choose(place of the filter, current step)`` selects on each axis."""
        axes = [np.array([choose(order.index(f), at) for order, at in steps], np.int64) for f in FILTERS]
        return np.einsum("mabcde,sa,sb,sc,sd,se->ms", cells, *axes)

    kept = contract(lambda place, at: passing if place <= at else any_)[0]
    removed, good, toxic = contract(lambda place, at: passing if place < at else failing if place == at else any_)
    fails = contract(lambda place, at: failing if place == at else any_)[0]
    unique = contract(lambda place, at: failing if place == at else passing)[0]
    own = np.array([FILTERS.index(order[at]) for order, at in steps])
    total = np.array([removed[own == f].sum() for f in range(len(FILTERS))], np.int64)
    return {"filter_order": [order for order, _ in steps], "step": [at + 1 for _, at in steps], "kept": kept, "removed": removed,
            "redundant": fails - removed, "unique_fails": unique, "good_lost": good, "toxic_lost": toxic, "shapley": total[own]}


def audit_filters(docs: DataFrame, labels: DataFrame, work_dir: str) -> DataFrame:
    """What every filter removes, in every order of the filters, per language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic`` (1 or 0). Other columns are ignored.
    If a document is labelled more than once, its largest labels count; one
    without a label is neither good nor toxic. Every language gives 600 rows,
    an empty table none. ``work_dir`` is a new folder that all executors share.

    Columns: part (language), filter_order, step (from 1), kept (after the
    step), removed (by it), redundant (documents that fail its filter but were
    removed earlier), unique_fails (documents that fail its filter only),
    good_lost and toxic_lost (of those removed), shapley (what the filter
    removes, summed over all orders).
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    cells = judge_documents(docs, work_dir).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def audit(table: pa.Table) -> pa.Table:
        counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
        counts[:, table.column("failed").to_numpy()] = [table.column(c).to_numpy() for c in ("n", "good", "toxic")]
        # The highest bit comes first in the reshaped tensor, and its axis is the last filter's.
        columns = contract_orders(counts.reshape(3, 2, 2, 2, 2, 2).transpose(0, 5, 4, 3, 2, 1))
        part = [table.column("part")[0].as_py()] * len(columns["step"])
        return pa.table({"part": part} | columns).cast(pa.schema(
            [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32())] + [(c, pa.int64()) for c in list(columns)[2:]]))

    return cells.groupBy("part").applyInArrow(audit, AUDIT)
