import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedlake.functions import archives
from feedlake.functions.archives import count_records, inspect_gzip
from feedlake.operators.decompress import decompress_files


def test_multi_member_crlf_and_binary_bytes_come_back_exactly():
    first, second = b"HDR|x\r\nBPV|1\r\n", b"\xff\xfeBPV|2\nFTR|2\n"
    verdict, members, payload = inspect_gzip(gzip.compress(first) + gzip.compress(second))
    assert (verdict, members, payload) == ("ok", 2, first + second)


def test_verdicts_of_broken_input():
    good = gzip.compress(b"BPV|1\n" * 100)
    assert inspect_gzip(b"")[0] == "empty"
    assert inspect_gzip(b"<html>maintenance</html>")[0] == "not_gzip"
    assert inspect_gzip(good[: len(good) // 2])[0] == "truncated"
    assert inspect_gzip(good + b"junk")[0] == "truncated"
    assert inspect_gzip(good + b"\x00\x00")[0] == "truncated"
    bad_crc = good[:-8] + (zlib.crc32(b"x")).to_bytes(4, "little") + good[-4:]
    assert inspect_gzip(bad_crc)[0] == "truncated"


def test_record_and_trailer_counts():
    assert count_records(b"HDR|a\r\nBPV|1\r\nBPV|2\r\nFTR|2\r\n") == (2, 2)
    assert count_records(b"HDR|a\nBPV|1\nFTR|7\n\n") == (1, 7)
    assert count_records(b"HDR|a\nBPV|1\nFTR|x\n") == (1, None)
    assert count_records(b"HDR|a\nBPV|1\n") == (1, None)


@given(st.binary(), st.integers(min_value=0, max_value=9))
def test_gunzip_inverts_gzip(data, level):
    verdict, members, payload = inspect_gzip(gzip.compress(data, compresslevel=level))
    assert verdict == "ok" and members == 1 and payload == data


def test_streaming_gunzip_matches_the_whole_file_version():
    import pytest

    from feedlake.functions.archives import GzipError, gunzip_chunks

    def pieces(data, size):
        return [data[i:i + size] for i in range(0, len(data), size)]

    body = gzip.compress(b"HDR\r\n" + bytes(range(256)) * 50) + gzip.compress(b"") + gzip.compress(b"FTR|1\n")
    for size in (1, 2, 3, 7, 100, len(body)):
        assert b"".join(gunzip_chunks(pieces(body, size), "f")) == inspect_gzip(body)[2]
    for bad in (b"", b"<html>", body[:-3], body + b"x", body + b"\x00", body[:-8] + b"\x00" * 8):
        with pytest.raises(GzipError, match="'f'"):
            b"".join(gunzip_chunks(pieces(bad, 5), "f"))


def test_many_members_take_linear_time():
    import time

    member = gzip.compress(b"0123456789" * 1500, mtime=0)

    def seconds(n):
        start = time.process_time()
        assert inspect_gzip(member * n)[:2] == ("ok", n)
        return time.process_time() - start

    seconds(500)
    assert seconds(8000) < 20 * max(seconds(1000), 0.005)


def test_decompress_files_gives_the_exact_bytes_or_fails_by_name(spark):
    files = [("out/a.gz", gzip.compress(b"one\r\n") + gzip.compress(b"\xff")), ("b.gz.gz", gzip.compress(b"")), ("none", b"")]
    schema = "filename string, content binary"
    got = {r.filename: (r.object_name, bytes(r.content), r.n_bytes, r.sha) for r in decompress_files(spark.createDataFrame(files, schema)).collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert got == {"out/a.gz": ("a.csv", b"one\r\n\xff", 6, sha(b"one\r\n\xff")), "b.gz.gz": ("b.csv.csv", b"", 0, sha(b"")), "none": ("none", b"", 0, sha(b""))}
    for name, body in [("cut.gz", gzip.compress(b"some text")[:-4]), ("page.gz", b"<html>")]:
        with pytest.raises(Exception, match=f"{name}.* is not a valid gzip stream"):
            decompress_files(spark.createDataFrame([*files, (name, body)], schema)).collect()


def test_decompressed_bodies_are_passed_on_a_few_megabytes_at_a_time():
    # Small archives that decompress to 5 MB each, 100 MB in all.
    plain = [bytes([i]) * 5_000_000 for i in range(20)]
    packed = pa.array([gzip.compress(p) for p in plain])
    strict = list(archives._gunzip_strict_batches(iter([(pa.array(["a.gz"] * 20), packed, pa.array([False] * 20))])))
    lenient = [piece.field("content") for piece in archives._gunzip_lenient_batches(iter([packed]))]
    for pieces in (strict, lenient):
        assert [body.as_py() for piece in pieces for body in piece] == plain
        assert max(piece.nbytes for piece in pieces) <= archives.BATCH_BYTES + 5_100_000
