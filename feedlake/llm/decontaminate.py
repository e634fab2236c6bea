"""Finding benchmark questions in documents, also with other numbers and names.

Texts become templates: numbers, units and names are replaced by placeholders
of their type, all else is lower-cased without punctuation. Windows of a few
template words are joined by hash, and so are windows of the lower-cased words
themselves, which find word-for-word copies whatever they consist of. Where a
document shares templates with a benchmark item, the values in the placeholders
are compared: most must be those of the item, or stand for one value of the item
wherever it occurs, as when somebody has changed the numbers of a question.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import Memo, map_batches, utf8
from feedlake.llm.bitmap import hash_bitmap, may_hold
from feedlake.workspace import materialize

WINDOW = 8
# The template of a shorter item says too little to be recognised; such items are found word for word.
MIN_TEMPLATE_WORDS = 5
# Words in a row that make a match, or half of the item if that is less.
RUN_WORDS = 13

_NUMBER = re.compile(r"[-+$€£]?\d[\d.,:/]*(%|st|nd|rd|th)?")
_UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr hrs ms kb mb gb tb hz khz mhz ghz v w kw kwh j kj cal kcal pa kpa "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot feet gram grams kilogram kilograms "
    "pound pounds liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars euro euros cent cents percent degree degrees".split()
)
_ENDS, _NAME, _SLOT = 1, 2, 4  # ends a sentence; would be a name within one; is a number or unit
_KINDS = {k: xxhash.xxh3_64_intdigest(k) & ~7 for k in ("<number>", "<unit>", "<name>")}
_STEP = 0x9E3779B97F4A7C15


def _bare(text: str) -> str:
    return text.strip("\"'.,;:!?()[]{}«»“”‘’*#&|_-<>=~`/\\")


def _literal(raw: bytes) -> int:
    """The hash of the lower-cased word itself."""
    return xxhash.xxh3_64_intdigest(_bare(raw.decode()).lower()) & ~7


def _code(raw: bytes) -> int:
    """A word's template hash with flags in the three lowest bits; 0 for punctuation alone."""
    text = raw.decode()
    ends = _ENDS if text.rstrip("\"')]}»”’")[-1:] in (".", "!", "?", ":") else 0
    bare = _bare(text)
    if not bare:
        return 0
    if _NUMBER.fullmatch(bare):
        return _KINDS["<number>"] | _SLOT | ends
    if bare.lower() in _UNITS:
        return _KINDS["<unit>"] | _SLOT | ends
    capital = _NAME if bare[0].isupper() and bare[1:].islower() else 0
    return _literal(raw) | capital | ends


class _Words:
    """The words of a text that are not punctuation: hashes as template and as they are, and which are placeholders."""

    def __init__(self, text: bytes, codes: Memo, literals: Memo):
        words = text.split()
        code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
        at = np.flatnonzero(code)
        code = code[at]
        self.words, self.at, self.flags = words, at, code & np.uint64(7)
        self.literal = code & ~np.uint64(7)
        self.template = self.literal.copy()
        for i in np.flatnonzero(self.flags & np.uint64(_SLOT)):
            self.literal[i] = literals[words[at[i]]]
        self.begin(True)

    def begin(self, sentence: bool) -> None:
        """Read the first word as the beginning of a sentence, or as one within it."""
        begins = np.append(sentence, (self.flags[:-1] & np.uint64(_ENDS)) > 0) if len(self.at) else np.zeros(0, bool)
        name = (self.flags & np.uint64(_NAME) > 0) & ~begins
        self.template[name] = _KINDS["<name>"]
        self.slots = name | (self.flags & np.uint64(_SLOT) > 0)

    def filled(self, length: int) -> np.ndarray:
        """How many of each ``length`` words in a row are placeholders."""
        total = np.append(0, np.cumsum(self.slots))
        return total[length:] - total[:-length]

    def slots_of(self, start: int, length: int) -> list[int]:
        return (start + np.flatnonzero(self.slots[start:start + length])).tolist()

    def values(self, places: list[int]) -> list[str]:
        return [_bare(self.words[self.at[i]].decode()).lower() for i in places]


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` words in a row."""
    n = max(0, len(hashes) - length + 1)
    total = np.full(n, length, np.uint64)
    for k in range(length):
        total = (total ^ hashes[k:k + n]) * np.uint64(_STEP)
        total ^= total >> np.uint64(29)
    return total


def _signed(window: np.uint64) -> int:
    return int(window.astype(np.int64))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of all items, as templates where those have enough literal words, and word for word.

    ``item_slots`` and ``slot_at`` are the values in a template's placeholders
    and their places in the item, both empty for a window of literal words;
    ``templated`` tells whether the item has a template at ``item_pos``.
    """

    def cut(batches):
        codes, literals = Memo(_code), Memo(_literal)
        for batch in batches:
            out = {k: [] for k in ("item_id", "window", "length", "item_pos", "templated", "item_windows", "item_templates", "item_slots", "slot_at")}
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words = _Words(text, codes, literals)
                length = min(WINDOW, len(words.at))
                if not length:
                    continue
                found = {(i, _signed(w)): [] for i, w in enumerate(windows(words.literal, length))}
                n_windows, templated = len(found), set()
                # A document may quote an item in the middle of a sentence, where its first word looks like a name.
                for begins in (True, False) if length >= MIN_TEMPLATE_WORDS else ():
                    words.begin(begins)
                    filled = words.filled(length)
                    for i, w in enumerate(windows(words.template, length)[:None if begins else 1]):
                        if 2 * filled[i] <= length:
                            templated.add(i)
                            found[i, _signed(w)] = words.slots_of(i, length)
                for (i, window), places in found.items():
                    row = (item, window, length, i, i in templated, n_windows, len(templated), words.values(places), places)
                    for column, value in zip(out.values(), row):
                        column.append(value)
            yield out

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return map_batches(
        benchmark.select("item_id", utf8("text")),
        f"item_id {kind}, window bigint, length int, item_pos int, templated boolean, item_windows int, item_templates int, "
        "item_slots array<string>, slot_at array<int>", cut)


def _document_windows(docs: DataFrame, lengths: list[int], bitmap) -> DataFrame:
    """``doc_id``, ``window``, ``pos`` and the values in placeholders (``slots``) of windows that an item may have."""

    def cut(batches):
        codes, literals = Memo(_code), Memo(_literal)
        for batch in batches:
            out = {k: [] for k in ("doc_id", "window", "pos", "slots")}

            def add(row, found, i, slots):
                out["doc_id"].append(batch.column("doc_id")[row].as_py())
                out["window"].append(_signed(found[i]))
                out["pos"].append(int(i))
                out["slots"].append(slots)

            for row, text in enumerate(batch.column("text").to_pylist()):
                words = _Words(text, codes, literals)
                for length in lengths:
                    if length > len(words.at):
                        continue
                    found = windows(words.literal, length)
                    hits = may_hold(bitmap.value, found)
                    if length < WINDOW:  # the whole item, so one place is as good as another
                        hits = hits[np.unique(found[hits], return_index=True)[1]]
                    for i in hits:
                        add(row, found, i, [])
                    if length >= MIN_TEMPLATE_WORDS:
                        found, filled = windows(words.template, length), words.filled(length)
                        for i in may_hold(bitmap.value, found):
                            if 0 < 2 * filled[i] <= length:
                                add(row, found, i, words.values(words.slots_of(i, length)))
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", utf8("text")), f"doc_id {kind}, window bigint, pos int, slots array<string>", cut)


def _correspond(pairs: list) -> bool:
    """Whether at least half of the placeholders keep the item's value, or have the one that replaces it throughout."""
    stands_for = {}
    for p in pairs:
        stands_for.setdefault(p["theirs"], set()).add(p["ours"])
    return 2 * sum(p["ours"] == p["theirs"] or len(stands_for[p["theirs"]]) == 1 for p in pairs) >= len(pairs)


def find_leaks(docs: DataFrame, benchmark: DataFrame, work_dir: str) -> DataFrame:
    """The benchmark items that documents contain, one row per document and item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. A document contains an item if, at
    one place, they share as many windows as 13 words in a row have (or half of
    a shorter item's), either word for word but for case and punctuation, or as
    templates in which at least half of the numbers, units and names are the
    item's or replace them consistently. Items of fewer than five words are
    found where all their words stand in a row. Null and empty texts and empty
    tables match nothing; repeated rows count once; a null id is an id of its
    own. ``work_dir`` is a new folder that all executors share.

    Columns: doc_id, item_id, and of the place that agrees best: n_windows
    (shared), share (of the item's windows), changed (whether any number, unit
    or name differs).
    """
    items = materialize(_item_windows(benchmark).distinct(), f"{work_dir}/items")
    # At most eight different lengths.
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(hash_bitmap(items, "window"))
    shared = _document_windows(docs, lengths, bitmap).join(items, "window")

    def enough(found, of):
        return F.size(found) >= F.least(F.lit(RUN_WORDS - WINDOW + 1), F.ceil(F.col(of) / 2))

    # Within a window the values correspond by place. A document may quote an item several times with
    # different values, so each place is judged by itself; it has as few windows as the item.
    pairs = F.arrays_zip(F.col("slot_at").alias("at"), F.col("item_slots").alias("theirs"), F.col("slots").alias("ours"))
    correspond = F.udf(_correspond, "boolean")
    places = (
        shared.withColumn("pairs", pairs)
        .groupBy("doc_id", "item_id", "item_windows", "item_templates", (F.col("pos") - F.col("item_pos")).alias("place"))
        .agg(F.collect_set("item_pos").alias("all"), F.collect_set(F.when(F.size("slots") == 0, F.col("item_pos"))).alias("literal"),
             F.collect_set(F.when(F.col("templated"), F.col("item_pos"))).alias("templates"), F.collect_set("pairs").alias("pairs"))
        .withColumn("values", F.array_distinct(F.flatten("pairs")))
        .where(enough("literal", "item_windows") | ((F.col("item_templates") > 0) & enough("templates", "item_templates") & correspond("values")))
        .select("doc_id", "item_id", "item_windows", F.size("all").alias("n_windows"), (~F.exists("values", lambda v: v["theirs"] != v["ours"])).alias("same"))
    )
    return (
        places.groupBy("doc_id", "item_id").agg(F.max(F.struct(F.col("n_windows"), F.col("same"), F.col("item_windows"))).alias("best"))
        .select("doc_id", "item_id", F.col("best.n_windows").cast("int").alias("n_windows"),
                (F.col("best.n_windows") / F.col("best.item_windows")).alias("share"), (~F.col("best.same")).alias("changed"))
    )
