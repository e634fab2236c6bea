"""Strict JSON reading and writing for listing bodies and announcement values.

Spark's own JSON functions are lenient (single quotes, trailing text and
duplicate keys pass), and the portal's listings must be judged strictly. The
per-row check is a small vectorized helper: a pandas UDF over Arrow batches
calling the standard ``json`` module, which accepts exactly one JSON document
with surrounding JSON white space. ``NaN`` and ``Infinity`` are rejected.
Everything after the check (choosing, exploding, grouping) is plain Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Shape of a document: kind is one of object, string_array, array, string,
# number, boolean, null, or NULL when the text is not one strict JSON
# document. members: for an object its member names in document order with
# repeats; for an array of strings its items in order; otherwise NULL.
# truthy: whether the document is truthy ({} [] null false 0 "" are not).
SHAPE_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("members", T.ArrayType(T.StringType())),
    T.StructField("truthy", T.BooleanType()),
])


class _Members(list):
    """Object members as (name, value) pairs, in document order."""


def _reject_constant(name: str):
    raise ValueError(f"not strict JSON: {name}")


def strict_decoder() -> json.JSONDecoder:
    """A decoder keeping object members in order, repeats included."""
    return json.JSONDecoder(object_pairs_hook=_Members, parse_constant=_reject_constant)


def _check_text(text: str) -> None:
    # Names must survive UTF-8 encoding; a lone surrogate escape cannot.
    text.encode("utf-8")


def json_shape_of(text: str | None, decoder: json.JSONDecoder | None = None) -> tuple[str | None, list[str] | None, bool | None]:
    """Kind, members and truthiness of ``text`` as one strict JSON document."""
    if text is None:
        return None, None, None
    try:
        doc = (decoder or strict_decoder()).decode(text)
    except (ValueError, RecursionError):
        return None, None, None
    kind, members = _kind_of(doc)
    return kind, members, (bool(doc) if kind is not None else None)


def _kind_of(doc) -> tuple[str | None, list[str] | None]:
    if isinstance(doc, _Members):
        names = [name for name, _ in doc]
        try:
            for name in names:
                _check_text(name)
        except UnicodeEncodeError:
            return None, None
        return "object", names
    if isinstance(doc, list):
        if all(isinstance(item, str) for item in doc):
            try:
                for item in doc:
                    _check_text(item)
            except UnicodeEncodeError:
                return None, None
            return "string_array", list(doc)
        return "array", None
    if doc is None:
        return "null", None
    if isinstance(doc, bool):
        return "boolean", None
    if isinstance(doc, str):
        return "string", None
    return "number", None


def json_shape_of_bytes(data: bytes | None, decoder: json.JSONDecoder | None = None) -> tuple[str | None, list[str] | None, bool | None]:
    """As :func:`json_shape_of`, for UTF-8 bytes; other bytes are not JSON."""
    if data is None:
        return None, None, None
    try:
        text = bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return None, None, None
    return json_shape_of(text, decoder)


def _shapes(values: pd.Series, reader) -> pd.DataFrame:
    kinds, members, truthy = [], [], []
    decoder = strict_decoder()
    for value in values:
        kind, names, truth = reader(value, decoder)
        kinds.append(kind)
        members.append(names)
        truthy.append(truth)
    frame = pd.DataFrame({"kind": kinds, "members": members, "truthy": truthy})
    return frame.astype({"truthy": "boolean"})


def _json_shape_text_batch(values: pd.Series) -> pd.DataFrame:
    return _shapes(values, json_shape_of)


def _json_shape_binary_batch(values: pd.Series) -> pd.DataFrame:
    return _shapes(values, json_shape_of_bytes)


def json_shape(col: Column | str) -> Column:
    """Struct (kind, members) of a string column holding JSON text."""
    return _json_shape_text(F.col(col) if isinstance(col, str) else col)


def json_shape_bytes(col: Column | str) -> Column:
    """Struct (kind, members) of a binary column holding UTF-8 JSON."""
    return _json_shape_binary(F.col(col) if isinstance(col, str) else col)


def names_json_text(names: list[str]) -> str:
    """The announcement text of a list of names: a JSON array, two-space indent.

    Non-ASCII and control characters are written as lower-case ``\\u``
    escapes (surrogate pairs above U+FFFF); there is no trailing newline.
    """
    return json.dumps(list(names), indent=2, ensure_ascii=True)


def _names_json_bytes_batch(names: pd.Series) -> pd.Series:
    return names.map(lambda xs: None if xs is None else names_json_text(list(xs)).encode("utf-8"))


def names_json_bytes(col: Column | str) -> Column:
    """UTF-8 bytes of :func:`names_json_text` for an array-of-strings column."""
    return _names_json_bytes(F.col(col) if isinstance(col, str) else col)


# Marked nondeterministic so that Catalyst never copies a call into a
# pushed-down filter: each file or body is parsed exactly once.
_json_shape_text = pandas_udf(_json_shape_text_batch, SHAPE_TYPE).asNondeterministic()
_json_shape_binary = pandas_udf(_json_shape_binary_batch, SHAPE_TYPE).asNondeterministic()
_names_json_bytes = pandas_udf(_names_json_bytes_batch, T.BinaryType()).asNondeterministic()
