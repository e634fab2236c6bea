"""Pages as WARC archives, with a two-level capture index.

Every task writes its pages to archives of one compressed record each. Of
pages with the same payload one is stored as a response; the others are
revisit records that refer to it.

The index lists the captures sorted by URL key, the host reversed
(``net,example)/path``), so that a site's captures stand together. Its files
consist of compressed blocks of some thousand captures. Level one is the first
key of each file, level two, at the end of each file, the first key of each
block. A lookup is a binary search in both, and reads one block.
"""

from __future__ import annotations

import base64
import bisect
import datetime as dt
import json
import re
import uuid
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import map_batches, utf8
from feedlake.sinks.objects import open_store, put_object
from feedlake.workspace import materialize

ARCHIVE_BYTES = 1 << 30
BLOCK_CAPTURES = 3000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = "key string, page_id bigint, archive string, offset bigint, length bigint"


def url_key(url: str | None) -> str:
    """Sort key of a URL: lower-cased host with its labels reversed, then the rest."""
    match = re.match(r"[^/?#]*://([^/?#]*)(.*)", url or "", re.DOTALL)
    return f"{','.join(reversed(match[1].lower().split('.')))}){match[2]}" if match else url or ""


def record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One gzip member with a response, or with a revisit if ``refers_to`` is given."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": _REVISIT}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    press = zlib.compressobj(6, zlib.DEFLATED, 31)
    return press.compress(head.encode() + block + b"\r\n\r\n") + press.flush()


def parse_record(member: bytes) -> dict:
    """Header fields of a record, with its payload (None for a revisit) and the payload's full length."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return fields | {"payload": payload if fields["WARC-Type"] == "response" else None, "payload_bytes": length}


def write_archives(pages: DataFrame, root: str, work_dir: str, min_bytes: int = 0) -> DataFrame:
    """Write every page to archives below ``root``; where each record lies (see CAPTURES).

    ``pages`` has ``page_id`` (an integer), ``url`` and ``html``; a null page
    is empty. Of pages with equal payloads of at least ``min_bytes`` bytes,
    the one with the largest id is the response (and rows that repeat it);
    shorter ones are always responses. Rows without an id are revisits of
    equal pages that have one. A lost task leaves at most an archive that no
    row names.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", utf8("html")).withColumn("sha", F.unhex(F.sha1("html")))
    same = materialize(
        rows.where(F.length("html") >= min_bytes).groupBy("sha").agg(F.max("page_id").alias("keep"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 AND keep IS NOT NULL").drop("n"), f"{work_dir}/same")
    keep = F.when((F.length("html") >= min_bytes) & ~F.col("keep").eqNullSafe(F.col("page_id")), F.col("keep")).alias("refers_to")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        fs, base, local = open_store(root)
        left = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in range(5))))
        row = next(left, None)
        while row is not None:
            archive, found, at = f"pages-{uuid.uuid4().hex}.warc.gz", [], 0

            def members():
                nonlocal row, at
                while row is not None and at < ARCHIVE_BYTES:
                    page_id, url, html, sha, refers_to = row
                    member = record(page_id, url, html, base64.b32encode(sha).decode(), refers_to, date)
                    found.append((url_key(url), page_id, archive, at, len(member)))
                    at += len(member)
                    yield member
                    row = next(left, None)

            put_object(fs, base, local, archive, members())
            yield dict(zip(("key", "page_id", "archive", "offset", "length"), map(list, zip(*found))))

    return materialize(map_batches(rows.join(same, "sha", "left").select("page_id", "url", "html", "sha", keep), CAPTURES, write), f"{work_dir}/captures")


def write_index(captures: DataFrame, root: str, work_dir: str) -> DataFrame:
    """Write the sorted index; its first level, one row per index file (first_key, last_key, name)."""

    def write(batches):
        fs, base, local = open_store(root)
        left = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in range(5))))
        name, ends, directory = f"index-{uuid.uuid4().hex}.cdx", [], []

        def blocks(first):
            at, row = 0, first
            while row is not None:
                rows = [row]
                while len(rows) < BLOCK_CAPTURES and (row := next(left, None)) is not None:
                    rows.append(row)
                block = zlib.compress("\n".join(map(json.dumps, rows)).encode())
                directory.append((rows[0][0], at, len(block)))
                ends[:] = [rows[-1][0]]
                at += len(block)
                yield block
                row = next(left, None) if row is not None else None
            footer = zlib.compress(json.dumps(directory).encode())
            yield footer + np.int64(len(footer)).tobytes()

        first = next(left, None)
        if first is not None:
            put_object(fs, base, local, name, blocks(first))
            yield {"first_key": [first[0]], "last_key": ends, "name": [name]}

    n = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", "page_id", "archive", "offset"]
    dealt = captures.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return materialize(map_batches(dealt, "first_key string, last_key string, name string", write), f"{work_dir}/index")


def find_captures(keys: DataFrame, index: DataFrame, root: str) -> DataFrame:
    """All captures (see CAPTURES) of each distinct value of ``key``, read through the index."""
    # One row per index file, so the driver sees as many rows as the index has partitions.
    # Spark sorts strings by their UTF-8 bytes.
    files = sorted((r.first_key.encode(), r.last_key.encode(), r.name) for r in index.collect())
    firsts, lasts = [f[0] for f in files], [f[1] for f in files]

    def choose(batches):
        for batch in batches:
            out = {"key": [], "file": []}
            for key in batch.column(0).to_pylist():
                wanted = key.encode()
                for file in range(bisect.bisect_left(lasts, wanted), bisect.bisect_right(firsts, wanted)):
                    out["key"].append(key), out["file"].append(file)
            yield out

    def look_up(batches):
        fs, base, _ = open_store(root)
        opened, source, starts, directory, block, rows = None, None, [], [], None, []
        for batch in batches:
            found = []
            for key, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if file != opened:
                    source, opened, block = fs.open_input_file(f"{base}/{files[file][2]}"), file, None
                    size = source.size()
                    length = int(np.frombuffer(source.read_at(8, size - 8), np.int64)[0])
                    directory = json.loads(zlib.decompress(source.read_at(length, size - 8 - length)))
                    starts = [d[0].encode() for d in directory]
                wanted = key.encode()
                # Captures of a key may begin in the block before the first one that starts with it.
                for at in range(max(0, bisect.bisect_left(starts, wanted) - 1), bisect.bisect_right(starts, wanted)):
                    if at != block:
                        text = zlib.decompress(source.read_at(directory[at][2], directory[at][1])).decode()
                        rows, block = [json.loads(line) for line in text.split("\n")], at
                    low = bisect.bisect_left(rows, wanted, key=lambda r: r[0].encode())
                    found += rows[low:bisect.bisect_right(rows, wanted, lo=low, key=lambda r: r[0].encode())]
            if found:
                yield dict(zip(("key", "page_id", "archive", "offset", "length"), map(list, zip(*found))))

    placed = map_batches(keys.select("key").distinct(), "key string, file int", choose)
    return map_batches(placed.repartition("file").sortWithinPartitions("file", "key"), CAPTURES, look_up)


def read_records(captures: DataFrame, root: str, with_payload: bool = False) -> DataFrame:
    """The records at the given places: page_id, payload_bytes, payload_digest, record_type, refers_to.

    ``with_payload`` adds url and payload (null for revisits).
    """
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint" + ", url string, payload binary" * with_payload
    number = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None

    def read(batches):
        fs, base, _ = open_store(root)
        opened, source = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if archive != opened:
                    source, opened = fs.open_input_file(f"{base}/{archive}"), archive
                r = parse_record(source.read_at(length, offset))
                rows.append((number(r["WARC-Record-ID"]), r["payload_bytes"], r["WARC-Payload-Digest"][5:], r["WARC-Type"],
                             number(r.get("WARC-Refers-To")), r.get("WARC-Target-URI"), r["payload"] if with_payload else None))
            yield dict(zip(("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"), map(list, zip(*rows))))

    # Neighbouring records are read by one task, in order.
    stretch = F.shiftright("offset", 25)
    dealt = captures.select("archive", "offset", "length").repartition("archive", stretch).sortWithinPartitions("archive", "offset")
    return map_batches(dealt, schema, read)
