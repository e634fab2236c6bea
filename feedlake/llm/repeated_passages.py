"""Passages that occur more than once in a corpus, found by a distributed merge sort of suffixes.

A sorted list of all suffixes puts equal passages side by side, but holds as
many strings as the corpus has bytes. So only suffixes at *anchors* are
sorted. The anchor of a passage is the place of its least-hashed 16 bytes
within its first stretch, which depends on the passage alone: equal passages
have the same anchor, wherever they start. About every 128th byte is an
anchor, and the passages that share one begin at consecutive bytes.

1. Anchors are hashed. A suffix whose first bytes occur nowhere else is left
   out here, so new text is never moved.
2. Every task sorts its remaining suffixes and sends them as front-coded runs:
   each suffix without the prefix that it shares with the one before it.
3. Runs are merged by loser trees that know these shared prefixes and never
   compare them again. Suffixes with a common beginning come out together,
   and with the bytes before the anchor they tell which passages repeat.

Equal suffixes of a run travel once. A beginning with very many different
continuations (a licence line, say) is spread over all tasks passage by
passage instead, so no task gets an unbounded group.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import batch_function, map_batches, utf8
from feedlake.sources.bodies import PLACE, placed, read_bodies
from feedlake.workspace import materialize

# Bytes of the passages compared.
LENGTH = 400
# Places at the beginning of a passage among which its anchor is chosen.
SPAN = 256
# Bytes from the anchor on that every passage with this anchor holds.
CORE = LENGTH - SPAN + 1
# Bytes of suffixes that a task sorts at a time, and suffixes that one task merges on average.
RUN_BYTES = 8 << 20
BUCKET_SUFFIXES = 20_000
# Different continuations of one beginning that a single task compares.
GROUP_CONTEXTS = 10_000
HOT_SHARE = 1000

_PIECE = 1 << 18  # passage starts whose anchors are searched for together
_PLACE_BITS = np.uint64((1 << 20) - 1)

ANCHORS = "row bigint, at bigint, before int, after int, core bigint, whole bigint"
# Starts from ``first`` to ``last``, counted from the anchor, of repeated passages; ``n`` anchors are surrounded alike.
FOUND = "core bigint, whole bigint, n bigint, first int, last int"
_ENTRY = np.dtype([("core", "<i8"), ("whole", "<i8"), ("count", "<i8"), ("before", "<i2"), ("after", "<i2"), ("shared", "<i2"), ("size", "<i2")])


def find_anchors(text: bytes) -> Iterator[tuple[int, int, int]]:
    """(anchor, first start, last start) for the passages of ``text``, grouped by anchor.

    Every possible start of a passage lies in exactly one group.
    """
    for begin in range(0, len(text) - LENGTH + 1, _PIECE):
        piece = text[begin:begin + _PIECE + LENGTH - 1]
        n = len(piece) - CORE + 1  # candidates for anchors
        eight = np.ndarray(n + 8, "<u8", piece, strides=(1,))
        least = eight[:n] * np.uint64(0x9E3779B97F4A7C15) + eight[8:]
        least ^= least >> np.uint64(32)
        least *= np.uint64(0xD6E8FEB86659FD93)
        # The place makes the first of equal hashes the least.
        least = least & ~_PLACE_BITS | np.arange(n, dtype=np.uint64)
        width = 1
        while width < SPAN:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        anchor = (least & _PLACE_BITS).astype(np.int64)
        firsts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        lasts = np.append(firsts[1:], len(anchor)) - 1
        yield from zip((begin + anchor[firsts]).tolist(), (begin + firsts).tolist(), (begin + lasts).tolist())


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix, of which ``known`` bytes need no comparison."""
    end = min(len(a), len(b))
    differing = int.from_bytes(a[known:end], "big") ^ int.from_bytes(b[known:end], "big")
    return end - (differing.bit_length() + 7) // 8


def merge_runs(runs: list[Iterable[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted runs of (prefix shared with the string before, string, item) into one such run.

    The tree holds the losers of the last matches, each with the prefix that
    it shares with its winner. Of two strings not below the last winner, the
    one that shares more with it is less; only equal numbers call for a look
    at the strings, from that byte on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    sources = [iter(run) for run in runs] + [iter(())] * (leaves - len(runs))
    done = (-1, b"", None)

    def play(a, b):
        """(winner, loser) of two players: prefix shared with the last winner, string, item, leaf."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        shared = shared_prefix(a[1], b[1], a[0])
        winner, loser = (a, b) if a[1][shared:shared + 1] <= b[1][shared:shared + 1] else (b, a)
        return winner, (shared, *loser[1:])

    losers: list = [None] * leaves
    players = [(*next(source, done), leaf) for leaf, source in enumerate(sources)]
    at = leaves // 2
    while at:
        games = [play(*players[i:i + 2]) for i in range(0, len(players), 2)]
        losers[at:2 * at] = [loser for _, loser in games]
        players, at = [winner for winner, _ in games], at // 2
    winner = players[0]
    while winner[0] >= 0:
        yield winner[:3]
        leaf = winner[3]
        winner, node = (*next(sources[leaf], done), leaf), (leaf + leaves) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def pack_run(suffixes: list[tuple[bytes, int, int, int, int, int]]) -> tuple[bytes, bytes]:
    """A sorted run, front-coded: entries, and the bytes that each suffix does not share with the one before it."""
    entries, tails, last = np.zeros(len(suffixes), _ENTRY), [], b""
    for i, (suffix, core, whole, count, before, after) in enumerate(suffixes):
        shared = shared_prefix(last, suffix)
        entries[i] = core, whole, count, before, after, shared, len(suffix)
        tails.append(suffix[shared:])
        last = suffix
    return entries.tobytes(), b"".join(tails)


def unpack_run(entries: bytes, tails: bytes) -> Iterator[tuple[int, bytes, tuple]]:
    suffix, at = b"", 0
    for core, whole, count, before, after, shared, size in np.frombuffer(entries, _ENTRY).tolist():
        suffix = suffix[:shared] + tails[at:at + size - shared]
        at += size - shared
        yield shared, suffix, (core, whole, count, before, after)


def _passages(context: bytes) -> list[bytes]:
    """The digest of every passage in the stretch of text around an anchor."""
    return [xxhash.xxh3_128_digest(context[i:i + LENGTH]) for i in range(len(context) - LENGTH + 1)]


def _repeated(group: dict[tuple, list]) -> Iterator[tuple[int, int, int, int, int]]:
    """FOUND for the repeated passages of suffixes with a common beginning."""
    digests, seen = {}, Counter()
    if len(group) > 1:
        for key, (_, _, count) in group.items():
            suffix, before, after = key
            ahead = LENGTH - after  # the bytes from the anchor on; those before it follow in reverse
            digests[key] = _passages(suffix[ahead:][::-1] + suffix[:ahead])
            for digest in digests[key]:
                seen[digest] += count
    for key, (core, whole, count) in group.items():
        _, before, after = key
        if count > 1:
            yield core, whole, count, -before, -after
        elif key in digests:
            again = np.array([False, *(seen[d] > 1 for d in digests[key]), False])
            edges = np.flatnonzero(again[1:] != again[:-1])
            for first, end in edges.reshape(-1, 2).tolist():
                yield core, whole, count, first - before, end - 1 - before


def _anchors(texts: DataFrame) -> DataFrame:
    """All anchors (see ANCHORS): passages with an anchor at ``at`` start from ``before`` to ``after`` bytes ahead of it."""

    def find(batches):
        for batch in batches:
            rows = []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = text.as_py()
                for at, first, last in find_anchors(text):
                    rows.append((row, at, at - first, at - last, xxhash.xxh3_64_intdigest(text[at:at + CORE]),
                                 xxhash.xxh3_64_intdigest(text[first:last + LENGTH], at - first)))
            if rows:
                columns = dict(zip(("row", "at", "before", "after", "core", "whole"), zip(*rows)))
                yield columns | {c: np.array(columns[c], np.uint64).view(np.int64) for c in ("core", "whole")}

    return map_batches(texts.select("row", "text"), ANCHORS, find)


def _join_counted(rows: DataFrame, n_rows: int, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``table``, whose ``n`` says how many rows have its key.

    Keys of more than a ``HOT_SHARE``-th of the rows are at most ``HOT_SHARE``
    many. They are broadcast, so that no task gets all rows of one.
    """
    is_hot = F.col("n") > n_rows / HOT_SHARE
    hot, others = F.broadcast(table.where(is_hot).drop("n")), table.where(~is_hot).drop("n")
    return rows.join(hot, keys).unionByName(rows.join(hot.select(keys).distinct().hint("broadcast"), keys, "left_anti").join(others, keys))


def _map_marked(marks: DataFrame, places: DataFrame, columns: list[str], schema: str, function) -> DataFrame:
    """:func:`map_batches` over the texts that have ``marks``, each with a list of the marks' ``columns`` (see :func:`_marked`)."""
    gathered = marks.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("marks"))
    return read_bodies(gathered.join(places, "row").select("row", "marks", *PLACE), "text", *batch_function(schema, function))


def _marked(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, Iterable[tuple]]]:
    """(row, text, marks) of each row of a batch."""
    for row, marks, text in zip(batch.column("row").to_pylist(), batch.column("marks"), batch.column("text")):
        yield row, text.as_py(), zip(*(c.to_pylist() for c in marks.values.flatten()))


def _merge_sorted(shared: DataFrame, places: DataFrame) -> DataFrame:
    """Repeated passages (see FOUND) by the merge sort of suffixes."""
    n_buckets = -(-shared.count() // BUCKET_SUFFIXES) or 1

    def sort(batches):
        held: dict[tuple, list] = {}
        size = 0

        def runs():
            buckets: dict[int, list] = {}
            for (core, whole), (suffix, count, before, after) in held.items():
                buckets.setdefault(core % n_buckets, []).append((suffix, core, whole, count, before, after))
            packed = [pack_run(sorted(b)) for b in buckets.values()]
            return {"bucket": list(buckets), "entries": [p[0] for p in packed], "tails": [p[1] for p in packed]}

        for batch in batches:
            for _, text, marks in _marked(batch):
                for at, before, after, core, whole in marks:
                    known = held.get((core, whole))
                    if known:
                        known[1] += 1
                        continue
                    suffix = text[at:at - after + LENGTH] + text[at - before:at][::-1]
                    held[core, whole] = [suffix, 1, before, after]
                    size += len(suffix)
                    if size >= RUN_BYTES:
                        yield runs()
                        held, size = {}, 0
        if held:
            yield runs()

    def merge(table):
        found, group = [], {}
        packed = zip(table.column("entries").to_pylist(), table.column("tails").to_pylist())
        for common, suffix, (core, whole, count, before, after) in merge_runs([unpack_run(*run) for run in packed]):
            if common < CORE:
                found += _repeated(group)
                group = {}
            group.setdefault((suffix, before, after), [core, whole, 0])[2] += count
        found += _repeated(group)
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                        names=["core", "whole", "n", "first", "last"])

    runs = _map_marked(shared, places, ["at", "before", "after", "core", "whole"], "bucket bigint, entries binary, tails binary", sort)
    return runs.groupBy("bucket").applyInArrow(merge, FOUND)


def _count_passages(crowded: DataFrame, places: DataFrame) -> DataFrame:
    """The same for beginnings with very many continuations, counted passage by passage."""
    contexts = crowded.groupBy("core", "whole").agg(
        F.min(F.struct("row", "at", "before", "after")).alias("one"), F.count(F.lit(1)).alias("n")).select("one.*", "core", "whole", "n")

    def spread(batches):
        for batch in batches:
            for _, text, marks in _marked(batch):
                for at, before, after, core, whole, n in marks:
                    digests = _passages(text[at - before:at - after + LENGTH])
                    yield {"core": [core] * len(digests), "whole": [whole] * len(digests), "n": [n] * len(digests),
                           "first": range(-before, 1 - after), "passage": digests}

    passages = _map_marked(contexts, places, ["at", "before", "after", "core", "whole", "n"],
                           "core bigint, whole bigint, n bigint, first int, passage binary", spread)
    repeated = passages.groupBy("passage").agg(F.sum("n").alias("total")).where("total > 1")
    return passages.join(repeated, "passage").select("core", "whole", "n", "first", F.col("first").alias("last"))


def remove_repeated_passages(docs: DataFrame, work_dir: str) -> DataFrame:
    """What is left of every text without the passages of ``LENGTH`` bytes that occur more than once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    are UTF-8 bytes, and a null text is empty. Every byte that a repeated
    passage covers is removed, also from its first occurrence. Passages may
    overlap and may repeat within one text, but never reach over its end.
    Every row counts as a document of its own, whatever its ``doc_id``. An
    empty table gives no rows. ``work_dir`` is a new folder that all executors
    share.

    Columns: doc_id, n_bytes (of the whole text), n_removed, n_spans
    (stretches removed), kept_sha256 (of the remaining bytes).
    """
    texts = materialize(docs.select("doc_id", utf8("text")).withColumn("row", F.monotonically_increasing_id()), f"{work_dir}/texts")
    places = placed(texts, "row")
    anchors = materialize(_anchors(texts), f"{work_dir}/anchors")
    cores = (
        anchors.groupBy("core", "whole").count().groupBy("core").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("contexts"))
        .where("n > 1").select("core", "n", (F.col("contexts") > GROUP_CONTEXTS).alias("crowded")))
    cores = materialize(cores, f"{work_dir}/cores")
    shared = materialize(_join_counted(anchors, anchors.count(), cores, ["core"]), f"{work_dir}/shared")
    found = _merge_sorted(shared.where("NOT crowded"), places)
    crowded = shared.where("crowded")
    if not crowded.isEmpty():
        found = found.union(_count_passages(crowded, places))
    found = materialize(found, f"{work_dir}/found")
    spans = _join_counted(shared, shared.count(), found, ["core", "whole"]).select(
        "row", (F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("last") + LENGTH).alias("end"))

    def cut(batches):
        for batch in batches:
            out = {"row": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
            for row, text, marks in _marked(batch):
                kept, end, n_removed, n_spans = hashlib.sha256(), 0, 0, 0
                for start, stop in sorted(marks):
                    if start > end or not n_spans:
                        kept.update(text[end:start])
                        n_spans += 1
                        end = start
                    n_removed += max(0, stop - end)
                    end = max(end, stop)
                kept.update(text[end:])
                for column, value in zip(out.values(), (row, n_removed, n_spans, kept.hexdigest())):
                    column.append(value)
            yield out

    shortened = _map_marked(spans, places, ["start", "end"], "row bigint, n_removed bigint, n_spans bigint, kept_sha256 string", cut)
    whole = texts.select("row", "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256"))
    return whole.join(shortened, "row", "left").select(
        "doc_id", "n_bytes", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_removed", "n_spans")],
        F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"))
