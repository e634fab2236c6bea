"""Exact duplicate documents, found with counting quotient filters.

Two texts are equal when they are identical after lower-casing A-Z. A 64-bit
fingerprint of every text goes into a counting quotient filter built per
input partition; the partial filters merge, losslessly, by their sorted
remainders. Only texts whose merged fingerprint count is above one are
compared byte for byte, so a corpus with few copies moves few texts.

No group of copies is ever gathered: filters count copies where they lie, and
the byte comparison is an aggregation that combines equal texts before the
shuffle.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import map_batches, utf8
from feedlake.llm.bitmap import hash_bitmap, may_hold
from feedlake.workspace import materialize

# Fingerprints that one merged filter block holds on average.
BLOCK_FINGERPRINTS = 1 << 20


def pack_filter(fingerprints: np.ndarray, counts: np.ndarray, width: int) -> bytes:
    """A counting quotient filter of sorted distinct ``width``-bit fingerprints.

    The quotient is the leading bits, as many as the number of entries needs.
    Layout: entry count, bit per quotient that occurs, bit per entry that ends
    its quotient's run, remainders, counts.
    """
    n = len(fingerprints)
    quotient_bits = min(width, max(0, n - 1).bit_length())
    remainder_bits = np.uint64(width - quotient_bits)
    quotients = (fingerprints >> remainder_bits).astype(np.int64) if quotient_bits else np.zeros(n, np.int64)
    remainders = fingerprints & np.uint64((1 << int(remainder_bits)) - 1)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    run_ends = np.append(quotients[1:] != quotients[:-1], True)
    return b"".join([np.int64(n).tobytes(), np.packbits(occupied).tobytes(), np.packbits(run_ends).tobytes(),
                     remainders.tobytes(), counts.astype(np.int64).tobytes()])


def unpack_filter(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and counts of a packed filter."""
    n = int(np.frombuffer(data, np.int64, 1)[0])
    quotient_bits = min(width, max(0, n - 1).bit_length())
    slots, at = 1 << quotient_bits, 8
    occupied = np.unpackbits(np.frombuffer(data, np.uint8, -(-slots // 8), at), count=slots)
    at += -(-slots // 8)
    run_ends = np.unpackbits(np.frombuffer(data, np.uint8, -(-n // 8), at), count=n)
    at += -(-n // 8)
    remainders = np.frombuffer(data, np.uint64, n, at)
    counts = np.frombuffer(data, np.int64, n, at + 8 * n)
    run = np.concatenate([[0], np.cumsum(run_ends)[:-1]]).astype(np.int64)
    quotients = np.flatnonzero(occupied)[run].astype(np.uint64)
    return (quotients << np.uint64(width - quotient_bits) if quotient_bits else np.uint64(0)) | remainders, counts


def merge_filters(filters: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and summed counts of several filters over the same range."""
    parts = [unpack_filter(f, width) for f in filters]
    fingerprints = np.concatenate([p[0] for p in parts])
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], np.concatenate([p[1] for p in parts])[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1]))
    return fingerprints[first], np.add.reduceat(counts, first)


def _repeated_fingerprints(digests: DataFrame, rows: int) -> DataFrame:
    """The fingerprints that the merged filter counts more than once."""
    block_bits = max(8, math.ceil(math.log2(max(1, rows) / BLOCK_FINGERPRINTS)))
    width = 64 - block_bits

    def build(batches):
        held = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if not held:
            return
        fingerprints, counts = np.unique(np.concatenate(held), return_counts=True)
        blocks = (fingerprints >> np.uint64(width)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(blocks) else []
        within = fingerprints & np.uint64((1 << width) - 1)
        ends = [*starts[1:], len(blocks)]
        yield {"block": blocks[starts] if len(blocks) else [],
               "filter": [pack_filter(within[a:b], counts[a:b], width) for a, b in zip(starts, ends)]}

    def merge(key, table):
        import pyarrow as pa

        fingerprints, counts = merge_filters(table.column("filter").to_pylist(), width)
        repeated = fingerprints[counts > 1] | np.uint64(key[0].as_py() << width)
        return pa.table({"fingerprint": repeated.view(np.int64)})

    partial = map_batches(digests.select("fingerprint"), "block bigint, filter binary", build)
    return partial.groupBy("block").applyInArrow(merge, "fingerprint bigint")


def exact_copies(docs: DataFrame, work_dir: str) -> DataFrame:
    """One row per document: the copy that stays, the group's size, and the text's digest.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Of
    equal texts the row with the largest ``doc_id`` stays; among repeated rows
    with that same id exactly one stays. A null text counts as empty, and a
    null ``doc_id`` as smaller than any other. An empty table gives no rows.
    ``work_dir`` is a new folder that all executors share.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (lower-case hex of
    the lower-cased text in UTF-8).
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", utf8("text"))

    def digest(batches):
        for batch in batches:
            lowered = [t.lower() for t in batch.column("text").to_pylist()]
            yield {"doc_id": batch.column("doc_id"),
                   "fingerprint": np.array([xxhash.xxh3_64_intdigest(t) for t in lowered], np.uint64).view(np.int64),
                   "text_sha256": [hashlib.sha256(t).hexdigest() for t in lowered]}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    digests = materialize(
        map_batches(texts, f"doc_id {id_type}, fingerprint bigint, text_sha256 string", digest)
        .withColumn("row", F.monotonically_increasing_id()),
        f"{work_dir}/digests",
    )
    repeated = materialize(_repeated_fingerprints(digests, digests.count()), f"{work_dir}/repeated")
    summary = spark.sparkContext.broadcast(hash_bitmap(repeated, "fingerprint"))

    def suspects(batches):
        for batch in batches:
            lowered = [t.lower() for t in batch.column("text").to_pylist()]
            found = may_hold(summary.value, np.array([xxhash.xxh3_64_intdigest(t) for t in lowered], np.uint64))
            yield {"text": [lowered[i] for i in found]}

    # Texts are grouped by their bytes; equal ones are counted before the shuffle.
    equal = (
        map_batches(texts, "text binary", suspects)
        .groupBy("text").count().where("count > 1")
        .select(F.sha2("text", 256).alias("text_sha256"))
    )
    groups = materialize(
        digests.groupBy("text_sha256")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("doc_id", "row")).alias("keep"))
        .where("n > 1").join(equal, "text_sha256", "left_semi"),
        f"{work_dir}/groups",
    )
    alone = F.col("n").isNull()
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("keep.row"))).alias("kept"),
        "text_sha256",
    )
