"""Token counts that follow edits without encoding the whole text again.

A text is split into pre-tokens, runs of letters, digits, symbols or white
space, which a byte-level tokenizer encodes one by one. Runs of pre-tokens
form the leaves of a segment tree: each leaf knows its length in characters
and its tokens, each inner node the sum below it. An edit re-encodes from
just before the touched leaves, as far back as the split can look ahead, until
a new pre-token ends where an old leaf did. From there on nothing can have
changed, and only the sums above the touched leaves are updated.
"""

from __future__ import annotations

import functools

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import Memo, map_batches
from feedlake.llm.tokenizing import _byte_letters, load_tokenizer

# How byte-level BPE vocabularies of this family split text.
PRE_TOKENS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The most characters that the split looks at beyond a pre-token's end.
LOOK_AHEAD = 3
LEAF_PRE_TOKENS = 64


@functools.cache
def pre_token_counts(path: str) -> Memo:
    """Maps a pre-token to its number of tokens."""
    letters, merge = _byte_letters(), load_tokenizer(path).model.tokenize
    return Memo(lambda piece: len(merge("".join([letters[b] for b in piece.encode()]))))


class TokenTree:
    """Leaf lengths and a segment tree of token sums for one text."""

    def __init__(self, lengths: list[int], sums: list[int]):
        self.lengths, self.sums = lengths, sums

    @classmethod
    def of(cls, text: str, counts: Memo) -> TokenTree:
        pieces = PRE_TOKENS.findall(text)
        tokens = np.fromiter(map(counts.__getitem__, pieces), np.int64, len(pieces))
        chars = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.arange(0, len(pieces), LEAF_PRE_TOKENS)
        width = 1 << max(0, len(starts) - 1).bit_length()
        sums = np.zeros(2 * width, np.int64)
        if len(starts):
            sums[width:width + len(starts)] = np.add.reduceat(tokens, starts)
        level = width
        while level > 1:
            sums[level // 2:level] = sums[level:2 * level:2] + sums[level + 1:2 * level:2]
            level //= 2
        return cls(np.add.reduceat(chars, starts).tolist() if len(starts) else [], sums.tolist())

    @property
    def total(self) -> int:
        return self.sums[1]

    def _set(self, leaf: int, tokens: int) -> None:
        node = len(self.sums) // 2 + leaf
        change = tokens - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, start: int, end: int, new: str, counts: Memo) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``new``; the new text, and how many characters were encoded."""
        edited = text[:start] + new + text[end:]
        if not self.lengths:
            fresh = TokenTree.of(edited, counts)
            self.lengths, self.sums = fresh.lengths, fresh.sums
            return edited, len(edited)
        first, at = 0, 0  # the leaf to begin with, and where it begins
        while first < len(self.lengths) - 1 and at + self.lengths[first] <= start - LOOK_AHEAD:
            at += self.lengths[first]
            first += 1
        shift = len(new) - (end - start)
        last, old_end = first, at + self.lengths[first]
        begin, tokens, here = at, 0, at
        for piece in PRE_TOKENS.finditer(edited, at):
            tokens += counts[piece[0]]
            here = piece.end()
            while last < len(self.lengths) - 1 and (old_end < end or old_end + shift < here):
                last += 1
                old_end += self.lengths[last]
            if old_end >= end and here == old_end + shift:
                break
        else:
            last, here = len(self.lengths) - 1, len(edited)
        for leaf in range(first, last + 1):
            self.lengths[leaf] = here - begin if leaf == first else 0
            self._set(leaf, tokens if leaf == first else 0)
        return edited, here - begin


def masking_edits(docs: DataFrame, pattern: str, mask: str) -> DataFrame:
    """``doc_id``, ``text`` and the ``edits`` that replace every match of a regular expression by ``mask``."""

    def find(batches):
        compiled = regex.compile(pattern)
        for batch in batches:
            found = [[{"start": m.start(), "end": m.end(), "new": mask} for m in compiled.finditer(t or "")] for t in batch.column("text").to_pylist()]
            yield {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "edits": found}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), f"doc_id {id_type}, text string, edits array<struct<start:int,end:int,new:string>>", find)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of every text, before and after its edits.

    ``docs`` has ``doc_id``, ``text`` and, if texts are edited, ``edits``: an
    array of (start, end, new), character positions in the text as it is and
    what replaces them, in ascending order without overlap. ``tokenizer`` is
    the path of a byte-level BPE file; the texts of its special tokens are
    ordinary text. Null texts count as empty, null edits as none. Repeated
    rows are counted each, an empty table gives no rows.

    Columns: doc_id, n_tokens, n_edits, n_tokens_edited, n_chars_encoded
    (characters encoded again for the edits), leaf_chars and token_sums (the
    tree after the edits).
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    has_edits = "edits" in docs.columns
    changes = F.col("edits") if has_edits else F.lit(None).cast("array<struct<start:int,end:int,new:string>>").alias("edits")

    def count(batches):
        counts = pre_token_counts(tokenizer)
        for batch in batches:
            out = {k: [] for k in ("n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded", "leaf_chars", "token_sums")}
            for text, some in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist()):
                text = text or ""
                tree, encoded = TokenTree.of(text, counts), 0
                out["n_tokens"].append(tree.total)
                for one in reversed(some or []):  # from the end, so that earlier positions stay right
                    text, n = tree.edit(text, one["start"], one["end"], one["new"], counts)
                    encoded += n
                for k, v in zip(list(out)[1:], (len(some or []), tree.total, encoded, tree.lengths, tree.sums)):
                    out[k].append(v)
            yield {"doc_id": batch.column("doc_id"), **out}

    return map_batches(
        docs.select("doc_id", "text", changes),
        f"doc_id {id_type}, n_tokens bigint, n_edits int, n_tokens_edited bigint, n_chars_encoded bigint, "
        "leaf_chars array<int>, token_sums array<bigint>",
        count,
    )
