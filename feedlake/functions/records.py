"""The settlement records inside a decompressed file.

A file begins with ``HDR|flow|YYYYMMDD|run type|YYYYMMDDhhmmss``, holds records
``BPV|unit|period|value_1|value_2|code|flag`` and ends with ``FTR|count``.
"""

from __future__ import annotations

import datetime as dt
import re

from feedlake.functions.archives import OK, count_records, inspect_gzip

BAD_ARCHIVE, NO_HEADER, BAD_RECORD, BAD_COUNT = "bad_archive", "no_header", "bad_record", "bad_count"
_HEADER = re.compile(r"HDR\|([^|]+)\|([0-9]{8})\|([^|]+)\|([0-9]{14})")
_VALUE = r"([+-]?[0-9]{1,9}\.[0-9]{3})"
_RECORD = re.compile(rf"BPV\|([^|]*)\|([0-9]{{1,9}})\|{_VALUE}\|{_VALUE}\|([^|]*)\|([^|]*)", re.DOTALL)


def _header(line: bytes) -> tuple | None:
    """(flow, settlement date, run type, creation time) of a header line."""
    try:
        flow, day, run_type, created = _HEADER.fullmatch(line.decode()).groups()
        return flow, dt.datetime.strptime(day, "%Y%m%d").date(), run_type, dt.datetime.strptime(created, "%Y%m%d%H%M%S")
    except (AttributeError, ValueError):  # another form, not UTF-8, or no such date
        return None


def parse_records(data: bytes | None) -> tuple[str | None, tuple | None, list[tuple]]:
    """Reason to quarantine a gzipped file (null if there is none), its header, and its records.

    A record is (line number from 1, unit, period, value_1, value_2, code,
    flag), as text. A file is taken whole or not at all.
    """
    verdict, _, payload = inspect_gzip(data)
    if verdict != OK:
        return BAD_ARCHIVE, None, []
    *closed, last = payload.split(b"\n")
    lines = [line.removesuffix(b"\r") for line in closed] + [last]
    header = _header(lines[0])
    if header is None:
        return NO_HEADER, None, []
    records = []
    for number, line in enumerate(lines, 1):
        if line.startswith(b"BPV|"):
            try:
                records.append((number, *_RECORD.fullmatch(line.decode()).groups()))
            except (AttributeError, ValueError):
                return BAD_RECORD, None, []
    n_records, claimed = count_records(payload)
    return (None, header, records) if n_records == claimed else (BAD_COUNT, None, [])
