"""Near duplicates by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set when over half of its word
shingles' hashes have it. Documents whose fingerprints differ in few bits are
linked, and linked documents form a component.

Only distinct fingerprints are compared, so exact copies cost nothing. To
differ in at most ``r`` bits, two fingerprints must agree on some of the
``r + 2`` bands that the bits are cut into; every pair of bands is one lookup
key. Fingerprints that share a key are compared bit-sliced: 64 fingerprints
form a block whose bit planes lie vertically, one machine word per bit, and
carry-save counters add up 64 distances at once. A block is abandoned as soon
as all its distances exceed the radius. Large key groups are dealt out as
pairs of slices, so none of them has to fit one task, and each task returns a
spanning set of links instead of all pairs.
"""

from __future__ import annotations

import itertools

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import map_batches, utf8
from feedlake.llm.components import components
from feedlake.workspace import materialize

SEED = 42
# Fingerprints in one slice of a key group; a task compares two slices at a time.
SLICE = 2048
# Bytes of one text that are cut into words at a time.
PIECE = 1 << 20
_WHITE = b" \t\n\r\x0b\x0c"
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def _pieces(text: bytes):
    """``text`` in pieces of about PIECE bytes that end at white space."""
    start = 0
    while len(text) - start > PIECE:
        end = start + PIECE
        while end < len(text) and text[end] not in _WHITE:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    Repeated shingles count each time; a text of fewer words is one shingle,
    and a text without words has fingerprint zero.
    """
    votes, total, tail = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for piece in _pieces(text):
        words = tail + piece.lower().split()
        if len(words) >= shingle:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = np.append(0, ends[:-1] + 1)[: len(words) - shingle + 1].tolist()
            hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:].tolist())], np.uint64)
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
            words = words[len(words) - shingle + 1:]
        tail = words
    if not total:
        return digest(b" ".join(tail), SEED) if tail else 0
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def close_lanes(fingerprints: np.ndarray, groups: np.ndarray, radius: int):
    """Pairs (row, block of 64 rows, bits of the rows in the block within ``radius``).

    ``groups`` are ascending group ids of the rows; only rows of one group are
    compared, each pair from its earlier row's or its own block on.
    """
    n = len(fingerprints)
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    sizes = np.diff(np.append(starts, n))
    within = np.arange(n) - np.repeat(starts, sizes)
    blocks = -(-sizes // 64)
    first_block = np.cumsum(blocks) - blocks
    block_of = np.repeat(first_block, sizes) + within // 64
    lane = (within % 64).astype(np.uint64)
    block_start = np.flatnonzero(np.append(True, block_of[1:] != block_of[:-1]))
    planes = np.stack([np.bitwise_or.reduceat((fingerprints >> np.uint64(b) & np.uint64(1)) << lane, block_start) for b in range(64)])
    used = np.bitwise_or.reduceat(np.uint64(1) << lane, block_start)
    reach = np.repeat(first_block + blocks, sizes) - block_of
    query = np.repeat(np.arange(n), reach)
    block = np.repeat(block_of, reach) + np.arange(len(query)) - np.repeat(np.cumsum(reach) - reach, reach)
    width = radius.bit_length()
    rows, at, close = [], [], []
    for cut in range(0, len(query), 1 << 17):
        q, w = query[cut:cut + (1 << 17)], block[cut:cut + (1 << 17)]
        # The counters start where one more than ``radius`` differences overflow them.
        counter = [np.full(len(q), _ONES if (((1 << width) - 1 - radius) >> k) & 1 else 0, np.uint64) for k in range(width)]
        far = ~used[w]
        for b in range(64):
            carry = planes[b, w] ^ (np.uint64(0) - (fingerprints[q] >> np.uint64(b) & np.uint64(1)))
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            far |= carry
            if b % 8 == 7:
                alive = far != _ONES
                if not alive.all():
                    q, w, far, counter = q[alive], w[alive], far[alive], [c[alive] for c in counter]
        rows.append(q), at.append(w), close.append(~far)
    return np.concatenate(rows), np.concatenate(at) - first_block[np.searchsorted(starts, np.concatenate(rows), "right") - 1], np.concatenate(close)


def spanning_links(fingerprints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that connect what pairs within ``radius`` connect inside each group."""
    row, block, close = close_lanes(fingerprints, groups, radius)
    starts = np.searchsorted(groups, groups[row], "left")
    own = (row - starts) // 64 == block
    alone = np.where(own, np.uint64(1) << ((row - starts) % 64).astype(np.uint64), np.uint64(0))
    linked = np.flatnonzero(close & ~alone)
    left, right = [], []
    for start, some in itertools.groupby(sorted(linked.tolist(), key=lambda i: int(starts[i])), key=lambda i: int(starts[i])):
        sets: list[int] = []
        for i in some:
            joined = 1 << int(row[i] - start) | int(close[i]) << 64 * int(block[i])
            apart = []
            for other in sets:
                if other & joined:
                    joined |= other
                else:
                    apart.append(other)
            sets = [*apart, joined]
        for members in sets:
            ones = np.flatnonzero(np.unpackbits(np.frombuffer(members.to_bytes(-(-members.bit_length() // 8), "little"), np.uint8), bitorder="little"))
            values = fingerprints[start + ones].view(np.int64).tolist()
            left += values[1:]
            right += values[:1] * (len(values) - 1)
    return left, right


def _links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """A spanning set of links between the distinct values of ``fingerprint``."""
    bands = radius + 2
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(bands)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [
        F.struct(F.lit(i).alias("bands"), F.col("fingerprint").bitwiseAND(F.lit(signed(masks[a] | masks[b]))).alias("key"))
        for i, (a, b) in enumerate(itertools.combinations(range(bands), 2))
    ]
    keyed = fingerprints.select("fingerprint", F.inline(F.array(*keys)))
    shared = keyed.groupBy("bands", "key").count().where("count > 1")
    slices = F.ceil(F.col("count") / SLICE)
    own = F.pmod(F.xxhash64("fingerprint"), slices)
    cells = (
        keyed.join(shared, ["bands", "key"])
        .select("fingerprint", "bands", "key", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1)).alias("other"))
        .select("fingerprint", F.xxhash64("bands", "key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )

    def compare(batches):
        held_cells, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held_cells = np.append(held_cells, batch.column(1).to_numpy())
                held = np.append(held, batch.column(0).to_numpy().view(np.uint64))
            # The last cell may go on in the next batch.
            ready = len(held) if batch is None else int(np.searchsorted(held_cells, held_cells[-1])) if len(held) else 0
            if ready:
                a, b = spanning_links(held[:ready], held_cells[:ready], radius)
                yield {"a": a, "b": b}
                held_cells, held = held_cells[ready:], held[ready:]

    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return map_batches(dealt, "a bigint, b bigint", compare)


def near_duplicates(docs: DataFrame, work_dir: str, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    The fingerprint is given as 16 lower-case hex digits. A null text counts
    as empty; texts without words have fingerprint zero and are linked like
    any other. Repeated rows give repeated result rows, a null ``doc_id``
    keeps its row and is never a component's id unless no other id is there.
    ``work_dir`` is a new folder that all executors share.
    """

    def hashed(batches):
        for batch in batches:
            values = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield {"doc_id": batch.column("doc_id"), "fingerprint": np.array(values, np.uint64).view(np.int64)}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = materialize(
        map_batches(docs.select("doc_id", utf8("text")), f"doc_id {id_type}, fingerprint bigint", hashed), f"{work_dir}/fingerprints"
    )
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), f"{work_dir}/distinct")
    roots = components(_links(distinct.select("fingerprint"), radius), f"{work_dir}/components")
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(rooted.join(smallest, "root").select("fingerprint", "component_id"), f"{work_dir}/named")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
