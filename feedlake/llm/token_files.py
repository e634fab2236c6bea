"""Token ids of a corpus as binary files of compressed byte planes.

Documents are written in ascending ``doc_id`` order, one file per id range.
A file's ids are cut into blocks of a fixed number of ids. Each block is
transposed: the lowest bytes of all ids come first, then the next bytes, and
so on, and every plane is compressed on its own with zstandard, because high
bytes repeat far more than low ones. A file consists of

* the planes of all blocks, one after another,
* the footer, compressed: per document its id and number of ids, per block
  its ids and the compressed length of each plane,
* the footer's length (8 bytes, little-endian) and the magic ``IDPLANES``.

Any block can be read on its own with the footer. Documents may span blocks.
"""

from __future__ import annotations

import io
import uuid
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.batches import map_batches, utf8
from feedlake.llm.tokenizing import drops_white_space, load_tokenizer, word_encoder, words_of
from feedlake.sinks.objects import open_store, put_object
from feedlake.workspace import materialize

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 18
LEVEL = 3
# Ids that one returned batch holds at most, except for a single longer document.
_BATCH_IDS = 1 << 22


def planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of 32-bit ids, lowest bytes first."""
    return [p.tobytes() for p in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(parts: list[bytes]) -> np.ndarray:
    return np.ascontiguousarray(np.stack([np.frombuffer(p, np.uint8) for p in parts]).T).view("<u4").ravel()


def file_chunks(documents, block_ids: int = BLOCK_IDS):
    """The bytes of a token file, in pieces, for (doc_id, ids) pairs."""
    press = zstandard.ZstdCompressor(level=LEVEL).compress
    names, sizes, blocks, held, n = [], [], [], [], 0

    def block(ids):
        pressed = [press(p) for p in planes(ids)]
        blocks.append([len(ids), *map(len, pressed)])
        return b"".join(pressed)

    for doc_id, ids in documents:
        names.append(doc_id)
        sizes.append(len(ids))
        held.append(ids)
        n += len(ids)
        if n >= block_ids:
            whole = np.concatenate(held)
            for cut in range(0, n - n % block_ids, block_ids):
                yield block(whole[cut:cut + block_ids])
            held, n = [whole[n - n % block_ids:]], n % block_ids
    if n:
        yield block(np.concatenate(held))
    buffer = io.BytesIO()
    table = pa.table({"doc_id": pa.array(names, pa.int64()), "n": pa.array(sizes, pa.int64())})
    with pa.ipc.new_stream(buffer, table.schema) as out:
        out.write_table(table)
    index = np.array(blocks, "<i8").reshape(-1, 5).tobytes()
    footer = press(np.int64(len(blocks)).tobytes() + index + buffer.getvalue())
    yield footer + np.int64(len(footer)).tobytes() + MAGIC


def read_file(source):
    """(doc_id, pieces of its ids) for each document of an open token file, in order."""
    unpress = zstandard.ZstdDecompressor().decompress
    size = source.size()
    tail = source.read_at(16, size - 16)
    if tail[8:] != MAGIC:
        raise ValueError("not a token file, or a truncated one")
    length = int(np.frombuffer(tail, "<i8", 1)[0])
    footer = unpress(source.read_at(length, size - 16 - length))
    n_blocks = int(np.frombuffer(footer, "<i8", 1)[0])
    index = np.frombuffer(footer, "<i8", 5 * n_blocks, 8).reshape(-1, 5)
    table = pa.ipc.open_stream(footer[8 + 40 * n_blocks:]).read_all()
    at, block, ids = 0, 0, np.zeros(0, "<u4")
    for doc_id, n in zip(table["doc_id"].to_pylist(), table["n"].to_pylist()):
        pieces = []
        while n:
            if not len(ids):
                data = source.read_at(int(index[block, 1:].sum()), at)
                cuts = np.cumsum([0, *index[block, 1:]])
                ids = from_planes([unpress(data[a:b]) for a, b in zip(cuts, cuts[1:])])
                at, block = at + len(data), block + 1
            pieces.append(ids[:n])
            n, ids = n - len(pieces[-1]), ids[n:]
        yield doc_id, pieces


def write_token_files(docs: DataFrame, tokenizer: str, root: str, work_dir: str, end_id: int | None = None) -> DataFrame:
    """Write the ids of all documents below ``root``; one row per file written.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can
    read. No special tokens are added, except ``end_id`` after each document
    if it is given. A null text counts as empty. Rows with a null ``doc_id``
    come first; repeated ids stand next to each other, shorter or smaller ids
    first. An empty table gives no files.

    A lost task leaves at most a file that no row names. Columns: part (files
    in order), name, n_docs, n_ids.
    """
    spark = docs.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One number per file: where its range of document ids begins.
    cuts = docs.select(F.percentile_approx("doc_id", [i / n_parts for i in range(1, n_parts)] or [0.5], 20 * n_parts + 10_000)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))
    by_words = drops_white_space(tokenizer)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(text: bytes) -> bytes:
        if by_words:
            return b"".join(map(word_encoder(tokenizer).__getitem__, words_of(text)))
        return np.array(load_tokenizer(tokenizer).encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def tokenize(batches):
        for batch in batches:
            ids = [np.frombuffer(encode(t) + end, "<u4") for t in batch.column("text").to_pylist()]
            known = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            # Planes shrink far better than ids when the shuffle compresses them.
            yield {"part": np.searchsorted(cuts, known, "right").astype(np.int32), "doc_id": batch.column("doc_id"),
                   "n": [len(i) for i in ids], "planes": [b"".join(planes(i)) for i in ids]}

    def write(batches):
        fs, base, local = open_store(root)
        totals = [None, 0, 0]

        def documents():
            for batch in batches:
                for row in range(len(batch)):
                    part, doc_id, n, data = (batch.column(k)[row].as_py() for k in range(4))
                    totals[:] = [part, totals[1] + 1, totals[2] + n]
                    yield doc_id, from_planes([data[k * n:(k + 1) * n] for k in range(4)])

        found = documents()
        first = next(found, None)
        if first is None:
            return
        name = f"ids-{totals[0]:06d}-{uuid.uuid4().hex}.planes"

        def all_documents():
            yield first
            yield from found

        put_object(fs, base, local, name, file_chunks(all_documents()))
        yield {"part": [totals[0]], "name": [name], "n_docs": [totals[1]], "n_ids": [totals[2]]}

    ids = map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8("text")), "part int, doc_id bigint, n bigint, planes binary", tokenize)
    dealt = ids.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("doc_id", "n", "planes")
    return materialize(map_batches(dealt, "part int, name string, n_docs bigint, n_ids bigint", write), f"{work_dir}/files")


def read_token_files(files: DataFrame, root: str, with_ids: bool = False) -> DataFrame:
    """The documents in the files that ``files`` names, read back block by block.

    Columns: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers) and, if
    asked for, ids.
    """
    # One row per file.
    placed = files.withColumn("before", F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def read(batches):
        fs, base, _ = open_store(root)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows, held = [], 0
                with fs.open_input_file(f"{base}/{name}") as source:
                    for doc_id, pieces in read_file(source):
                        n, crc = sum(map(len, pieces)), 0
                        for piece in pieces:
                            crc = zlib.crc32(piece.tobytes(), crc)
                        rows.append((doc_id, start, n, crc, *([np.concatenate(pieces or [[]]).astype(np.int64)] if with_ids else [])))
                        start, held = start + n, held + n
                        if held >= _BATCH_IDS:
                            yield dict(zip(("doc_id", "start", "n_tokens", "ids_crc32", "ids"), map(list, zip(*rows))))
                            rows, held = [], 0
                if rows:
                    yield dict(zip(("doc_id", "start", "n_tokens", "ids_crc32", "ids"), map(list, zip(*rows))))

    spread = placed.select("name", F.coalesce("before", F.lit(0)).alias("before"), "part")
    n_files = (files.agg(F.max("part")).first()[0] or 0) + 1
    return map_batches(spread.repartitionById(n_files, F.col("part")), schema, read)
