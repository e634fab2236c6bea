"""Gzip checks and decompression as vectorized per-file helpers.

Spark has no gunzip expression, and ``binaryFile`` hands back compressed
bytes, so decompression runs in Arrow UDFs. Their input batches are bounded in
bytes by ``spark.sql.execution.arrow.maxBytesPerBatch``; what files decompress
to is not, so it is passed on a few megabytes at a time. Each file is read
member by member with ``zlib`` so that concatenated members, CRLF line ends
and non-UTF-8 bytes come back exactly, and a broken file can be classified
instead of only raising.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

GZIP_MAGIC = b"\x1f\x8b"
# Verdicts, in the order they are tested.
EMPTY, NOT_GZIP, TRUNCATED, OK = "empty", "not_gzip", "truncated", "ok"

# Bytes of compressed data that zlib gets at a time.
_FIRST_SLICE, _LAST_SLICE = 1 << 12, 1 << 20
# Bytes of bodies that are passed on together at most, except for a single larger one.
BATCH_BYTES = 16 * 1024 * 1024
_INTEGER = re.compile(rb"-?[0-9]+")


class GzipError(ValueError):
    """A file that is not a complete gzip stream; ``verdict`` says what it is."""

    def __init__(self, name: str, verdict: str):
        super().__init__(name, verdict)
        self.name, self.verdict = name, verdict

    def __str__(self) -> str:
        return f"{self.name!r} is not a valid gzip stream ({self.verdict})"


def inspect_gzip(data: bytes | None) -> tuple[str, int | None, bytes | None]:
    """Verdict, member count and decompressed bytes of ``data``.

    The verdict is ``empty`` (no bytes), ``not_gzip`` (no gzip magic at the
    start), ``truncated`` (a member ends early, has a wrong CRC or length
    trailer, or trailing bytes do not form a complete member) or ``ok``.
    """
    if data is None or len(data) == 0:
        return EMPTY, None, None
    data = bytes(data)
    if data[:2] != GZIP_MAGIC:
        return NOT_GZIP, None, None
    parts, members, pos, view = [], 0, 0, memoryview(data)
    while pos < len(data):
        inflater, size = zlib.decompressobj(16 + zlib.MAX_WBITS), _FIRST_SLICE
        # Slices grow within a member: many small members cost no more than one large one.
        while not inflater.eof and pos < len(data):
            try:
                parts.append(inflater.decompress(view[pos:pos + size]))
            except zlib.error:
                return TRUNCATED, None, None
            pos, size = min(len(data), pos + size) - len(inflater.unused_data), min(2 * size, _LAST_SLICE)
        if not inflater.eof:
            return TRUNCATED, None, None
        members += 1
    return OK, members, b"".join(parts)


def gunzip_exact(name: str, data: bytes | None, empty_ok: bool = False) -> bytes:
    """Decompressed bytes of a valid gzip stream; raise naming ``name`` otherwise. With ``empty_ok``, nothing gives nothing."""
    if empty_ok and data is not None and len(data) == 0:
        return b""
    verdict, _, payload = inspect_gzip(data)
    if verdict != OK:
        raise GzipError(name, verdict)
    return payload


def count_records(payload: bytes) -> tuple[int, int | None]:
    """``BPV|`` record lines, and the count a final ``FTR|n`` line claims."""
    lines = payload.split(b"\n")
    # A CR is dropped only where it ends a line that an LF closes.
    lines = [line[:-1] if line.endswith(b"\r") else line for line in lines[:-1]] + lines[-1:]
    n_records = sum(1 for line in lines if line.startswith(b"BPV|"))
    trailer = next((line for line in reversed(lines) if line), None)
    count = None
    if trailer is not None and trailer.startswith(b"FTR|"):
        rest = trailer[4:]
        if _INTEGER.fullmatch(rest) and -(2**63) <= int(rest) < 2**63:
            count = int(rest)
    return n_records, count


def _is_utf8(payload: bytes) -> bool:
    try:
        payload.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


REPORT_TYPE = T.StructType([
    T.StructField("verdict", T.StringType()),
    T.StructField("members", T.IntegerType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("crlf", T.BooleanType()),
    T.StructField("utf8", T.BooleanType()),
    T.StructField("sha", T.StringType()),
])
GUNZIP_TYPE = T.StructType([T.StructField("verdict", T.StringType()), T.StructField("content", T.BinaryType())])
COUNTS_TYPE = T.StructType([
    T.StructField("verdict", T.StringType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("trailer_count", T.LongType()),
])


def in_pieces(values: Iterable[tuple[object, bytes | None]], kind: T.DataType) -> Iterator[pa.Array]:
    """Arrays of the ``kind`` values, each given with the body it holds, of :data:`BATCH_BYTES` at most."""
    size, found = 0, []
    for value, body in values:
        found.append(value)
        size += len(body or b"")
        if size >= BATCH_BYTES:
            yield pa.array(found, to_arrow_type(kind))
            size, found = 0, []
    if found:
        yield pa.array(found, to_arrow_type(kind))


def _rows(names: list[str], rows: list[tuple]) -> list[dict]:
    return [dict(zip(names, row)) for row in rows]


def _gzip_report_batch(contents: pa.Array) -> pa.Array:
    rows = []
    for data in contents:
        verdict, members, payload = inspect_gzip(data.as_py())
        if verdict == OK:
            rows.append((verdict, members, len(payload), b"\r\n" in payload, _is_utf8(payload),
                         hashlib.sha256(payload).hexdigest()))
        else:
            rows.append((verdict, None, None, None, None, None))
    return pa.array(_rows(REPORT_TYPE.names, rows), to_arrow_type(REPORT_TYPE))


def gzip_report(content: Column | str) -> Column:
    """Struct (verdict, members, n_bytes, crlf, utf8, sha) of a gzip column.

    Everything but the verdict is null unless the verdict is ``ok``; ``sha``
    is the lower-case hex SHA-256 of the decompressed bytes.
    """
    return _gzip_report(F.col(content) if isinstance(content, str) else content)


def _gunzip_strict_batches(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for batch in batches:
        payloads = (gunzip_exact(*(value.as_py() for value in row)) for row in zip(*batch))
        yield from in_pieces(((payload, payload) for payload in payloads), T.BinaryType())


def gunzip_strict(name: Column | str, content: Column | str, empty_ok: bool = False) -> Column:
    """Decompressed bytes; the job fails, naming the file, on a bad stream. With ``empty_ok``, an empty body is an empty file."""
    name = F.col(name) if isinstance(name, str) else name
    content = F.col(content) if isinstance(content, str) else content
    return _gunzip_strict(name, content, F.lit(empty_ok))


def _gunzip_lenient_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for contents in batches:
        checked = (inspect_gzip(data.as_py()) for data in contents)
        yield from in_pieces((({"verdict": verdict, "content": payload}, payload) for verdict, _, payload in checked), GUNZIP_TYPE)


def gunzip_lenient(content: Column | str) -> Column:
    """Struct (verdict, content): decompressed bytes when ``ok``, else null."""
    return _gunzip_lenient(F.col(content) if isinstance(content, str) else content)


def _record_counts_batch(contents: pa.Array) -> pa.Array:
    rows = []
    for data in contents:
        verdict, _, payload = inspect_gzip(data.as_py())
        if verdict == OK:
            rows.append((verdict, *count_records(payload)))
        else:
            rows.append((verdict, None, None))
    return pa.array(_rows(COUNTS_TYPE.names, rows), to_arrow_type(COUNTS_TYPE))


def record_counts(content: Column | str) -> Column:
    """Struct (verdict, n_records, trailer_count) of a gzip column."""
    return _record_counts(F.col(content) if isinstance(content, str) else content)


# Marked nondeterministic so that Catalyst never copies a call into a
# pushed-down filter: each file or body is parsed exactly once.
_gzip_report = arrow_udf(_gzip_report_batch, REPORT_TYPE).asNondeterministic()
_gunzip_strict = arrow_udf(_gunzip_strict_batches, T.BinaryType()).asNondeterministic()
_gunzip_lenient = arrow_udf(_gunzip_lenient_batches, GUNZIP_TYPE).asNondeterministic()
_record_counts = arrow_udf(_record_counts_batch, COUNTS_TYPE).asNondeterministic()


def gunzip_chunks(chunks, name: str, empty_ok: bool = False):
    """Decompress a gzip stream given as byte chunks, yielding output chunks.

    Handles concatenated members in bounded memory; raises :class:`GzipError`
    naming the file when the stream is empty (unless ``empty_ok``), not gzip, truncated, has a bad
    checksum or length, or ends in bytes that are not a complete member.
    """
    pending = b""
    inflater = None
    seen_any = False
    for chunk in chunks:
        pending += bytes(chunk)
        while pending:
            if inflater is None:
                if len(pending) < 2:
                    break
                if pending[:2] != GZIP_MAGIC:
                    raise GzipError(name, NOT_GZIP if not seen_any else TRUNCATED)
                inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
                seen_any = True
            try:
                out = inflater.decompress(pending)
            except zlib.error as exc:
                raise GzipError(name, TRUNCATED) from exc
            if out:
                yield out
            if inflater.eof:
                pending, inflater = inflater.unused_data, None
            else:
                pending = b""
    if not seen_any and (pending or not empty_ok):
        raise GzipError(name, EMPTY if not pending else NOT_GZIP)
    if inflater is not None or pending:
        raise GzipError(name, TRUNCATED)
