"""Writing bytes to a file or object store from the executors.

Spark cannot write one file per row with an exact name (``binaryFile`` is
read-only), so uploads run in ``mapInArrow``: each task opens the store once
through ``pyarrow.fs`` (local disk, HDFS, S3 or GCS, by the root's URI) and
returns one receipt per row. The receipt DataFrame is lazy; callers
materialize it once (see :func:`feedlake.workspace.materialize`) so that
later actions do not upload again.

Writes are repeatable: a task retried after a lost executor writes the same
bytes under the same names. On a local or cluster filesystem each object is
written to a hidden temporary name and renamed into place, so readers never
see half an object; on object stores a broken write is deleted.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import time
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from feedlake.functions.archives import GzipError, gunzip_chunks
from feedlake.functions.names import unwritable_name
from feedlake.sinks.journal import TaskJournal

RECEIPT_FIELDS = [
    T.StructField("n_bytes", T.LongType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("md5", T.StringType()),
]
WRITE_ATTEMPTS = 3
REJECTED = "rejected name: escapes the store root or is empty"
COPY_CHUNK = 8 * 1024 * 1024
# Compressed bytes read at a time; they may grow a thousandfold.
GZIP_CHUNK = 64 * 1024
# Stores where renaming copies the whole object.
_OBJECT_STORES = ("s3", "gcs", "abfs")


def open_store(root: str):
    """(filesystem, base path, is_local) for a root path or URI."""
    import pyarrow.fs as pafs

    if "://" in root and not root.startswith("file:"):
        fs, base = pafs.FileSystem.from_uri(root)
        return fs, base.rstrip("/"), False
    # file:/x, file:///x and /x are the same folder.
    path = re.sub(r"^file:(//)?", "", root)
    return pafs.LocalFileSystem(), os.path.abspath(path).rstrip("/"), True


def _with_retries(action):
    for attempt in range(WRITE_ATTEMPTS):
        try:
            return action()
        except OSError:
            if attempt == WRITE_ATTEMPTS - 1:
                raise
            time.sleep(0.5 * 2**attempt)
    return None


def put_object(fs, base: str, local: bool, name: str, chunks) -> int:
    """Write the byte chunks as ``base/name``, replacing it; return the length."""
    return put_hashed(fs, base, local, name, chunks)[0]


def put_hashed(fs, base: str, local: bool, name: str, chunks) -> tuple[int, str]:
    """Write the byte chunks as ``base/name``, replacing it; return the length and the MD5 as stores report it (base64)."""
    target = f"{base}/{name}"
    parent = target.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    renames = fs.type_name not in _OBJECT_STORES
    path = f"{parent}/.{uuid.uuid4().hex}.part" if renames else target
    size, digest = 0, hashlib.md5(usedforsecurity=False)
    try:
        with fs.open_output_stream(path, compression=None) as out:
            for chunk in chunks:
                out.write(chunk)
                digest.update(chunk)
                size += len(chunk)
        if renames:
            fs.move(path, target)
    except BaseException:
        # Only what this call has written is removed: its temporary file, or on an object store the part of an object.
        if fs.get_file_info(path).type.name == "File":
            fs.delete_file(path)
        raise
    return size, base64.b64encode(digest.digest()).decode()


def _receipt_schema(df: DataFrame, keep: list[str]) -> T.StructType:
    fields = [df.schema[c] for c in keep]
    return T.StructType(fields + RECEIPT_FIELDS)


def failed(error: str) -> tuple:
    """The receipt of an object that was not written."""
    return None, False, error, None


def _receipt_columns(receipts: list[tuple]) -> dict[str, list]:
    return {f.name: [r[i] for r in receipts] for i, f in enumerate(RECEIPT_FIELDS)}


def write_objects(df: DataFrame, root: str, name_col: str = "object_name", content_col: str = "content",
                  keep: list[str] | None = None, error_col: str | None = None, journal: str | None = None) -> DataFrame:
    """Write each row's bytes to ``root/<name>``; one receipt per row (lazy).

    A name that is empty, starts with ``/`` or ``\\`` or has a ``..`` segment
    is rejected without writing. When ``error_col`` is given, rows where it
    is set (a failed download, say) are not written and keep that error.
    Tasks note what they stored in the folder ``journal``, if given.
    Receipt columns: ``keep`` (default: the name column), n_bytes, ok, error, md5.
    """
    keep = list(keep or [name_col])
    prior = F.col(error_col) if error_col else F.lit(None).cast("string")
    staged = df.select(
        *[F.col(c) for c in dict.fromkeys(keep + [name_col])],
        F.col(content_col).alias("_content"),
        unwritable_name(F.col(name_col)).alias("_rejected"),
        prior.alias("_prior"),
    )
    out_schema = _receipt_schema(df, keep)
    arrow_schema = to_arrow_schema(out_schema)

    def upload(batches):
        fs, base, local = open_store(root)
        with TaskJournal(journal, root) as notes:
            for batch in batches:
                # Bodies are taken out of the batch one by one.
                cols = batch.select([c for c in batch.schema.names if c != "_content"]).to_pydict()
                receipts = []
                for name, body, rejected, prior_error in zip(
                    cols[name_col], batch.column("_content"), cols["_rejected"], cols["_prior"]
                ):
                    if prior_error is not None:
                        receipts.append(failed(prior_error))
                    elif rejected:
                        receipts.append(failed(REJECTED))
                    elif not body.is_valid:
                        receipts.append(failed("no content to write"))
                    else:
                        content = body.as_py()
                        try:
                            size, md5 = _with_retries(lambda: put_hashed(fs, base, local, name, [content]))
                        except OSError as exc:
                            receipts.append(failed(f"write failed: {exc}"))
                        else:
                            receipts.append((size, True, None, md5))
                            notes.stored(name, size, md5)
                out = {c: cols[c] for c in keep} | _receipt_columns(receipts)
                yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return staged.mapInArrow(upload, out_schema)


def copy_objects(df: DataFrame, root: str, path_col: str = "path", name_col: str = "object_name",
                 keep: list[str] | None = None, gunzip: bool = False) -> DataFrame:
    """Copy files at ``path`` to ``root/<object_name>``, streaming (lazy).

    Content never enters a row: each file is copied in chunks from source to
    store inside the task. A missing or unreadable source, or a rejected
    name, gives a failed receipt and writes nothing. With ``gunzip`` files are
    decompressed on the way; one that is no valid gzip stream is not stored,
    and its error is the verdict (empty, not_gzip or truncated). Receipt
    columns: ``keep`` (default: path, object_name), n_bytes, ok, error, md5.
    """
    keep = list(keep or [path_col, name_col])
    staged = df.select(*dict.fromkeys([*keep, path_col, name_col]), unwritable_name(F.col(name_col)).alias("_rejected"))
    out_schema = _receipt_schema(df, keep)
    arrow_schema = to_arrow_schema(out_schema)

    def copy(batches):
        fs, base, local = open_store(root)
        for batch in batches:
            cols = batch.to_pydict()
            receipts = []
            for path, name, rejected in zip(cols[path_col], cols[name_col], cols["_rejected"]):
                if rejected and not gunzip:
                    receipts.append(failed(REJECTED))
                    continue
                try:
                    src_fs, src_path, _ = open_store(path)
                    info = src_fs.get_file_info(src_path)
                    if info.type.name != "File":
                        raise FileNotFoundError(f"source is missing: {path}")

                    def run():
                        with src_fs.open_input_stream(src_path, compression=None) as src:
                            chunks = iter(lambda: src.read(GZIP_CHUNK if gunzip else COPY_CHUNK), b"")
                            chunks = gunzip_chunks(chunks, path) if gunzip else chunks
                            if rejected:  # a bad archive is reported as such, whatever its name
                                return sum(0 for _ in chunks), None
                            return put_hashed(fs, base, local, name, chunks)

                    size, md5 = _with_retries(run)
                    receipts.append(failed(REJECTED) if rejected else (size, True, None, md5))
                except GzipError as exc:
                    receipts.append(failed(exc.verdict))
                except OSError as exc:
                    receipts.append(failed(f"copy failed: {exc}"))
            out = {c: cols[c] for c in keep} | _receipt_columns(receipts)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return staged.mapInArrow(copy, out_schema)


def read_object(root: str, name: str) -> bytes:
    """The bytes stored under ``root/<name>`` (for checks and tools)."""
    fs, base, _ = open_store(root)
    with fs.open_input_stream(f"{base}/{name}", compression=None) as src:
        return src.read()
