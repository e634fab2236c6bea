"""Helpers for work that runs on Arrow batches inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


# Rows that a function gets at a time, so that few texts are Python objects at once.
SLICE_ROWS = 1000


def batch_function(schema: str, function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]]) -> tuple[Callable, T.StructType]:
    """The arguments of ``mapInArrow`` for a function that yields each output batch as a dict of columns."""
    fields = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches):
        slices = (batch.slice(cut, SLICE_ROWS) for batch in batches for cut in range(0, len(batch), SLICE_ROWS))
        for columns in function(slices):
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip((columns[n] for n in arrow.names), arrow)],
                schema=arrow,
            )

    return run, fields


def map_batches(df: DataFrame, schema: str, function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]]) -> DataFrame:
    """``df.mapInArrow`` for a function that yields each output batch as a dict of columns."""
    return df.mapInArrow(*batch_function(schema, function))


def utf8(column: str = "text"):
    """A text column as its UTF-8 bytes; null is the empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_pieces(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in pieces of about ``size`` bytes that end at white space, so that few words of a long text exist at once."""
    start = 0
    while start < len(text):
        space = _WHITE_SPACE.search(text, start + size)
        end = space.end() if space else len(text)
        yield text[start:end]
        start = end


class Memo(dict):
    """Values of a function by argument, remembered up to a bound.

    Words repeat, so work on a word is done once for many occurrences. When
    the bound is reached everything is forgotten; frequent words come back at
    once, and results never depend on what is remembered.
    """

    def __init__(self, function, limit: int = 200_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores added until no column of ``taken`` has it."""
    used = {t.lower() for t in taken}
    while name.lower() in used:
        name += "_"
    return name
