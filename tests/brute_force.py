"""Plain-Python versions of the jobs, row by row, for comparison in tests.

Each function reads the Parquet tables with pyarrow and computes a job's
rows directly from its definition, with no Spark and no feedlake code.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
BUCKET = "feed-raw-archive"
KEY_RE = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})_filenames")
TOPIC_RE = re.compile(r"feed\.(.+)\.files", re.S)
NAME_RE = re.compile(r"([A-Z][0-9]{4})_([0-9]{8})_([A-Z0-9]{2})_([0-9]{14})\.gz")


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def naive(ts):
    return None if ts is None else ts.astimezone(UTC).replace(tzinfo=None)


def _reject(name):
    raise ValueError(name)


def parse(text):
    """(ok, value) where objects are lists of (name, value) pairs."""
    if text is None:
        return False, None
    try:
        return True, json.JSONDecoder(object_pairs_hook=lambda pairs: ("obj", pairs),
                                      parse_constant=_reject).decode(text)
    except (ValueError, RecursionError):
        return False, None


def is_object(value):
    return isinstance(value, tuple) and value[0] == "obj"


def first_names(pairs):
    seen, out = set(), []
    for name, _ in pairs:
        if name not in seen:
            seen.add(name)
            out.append(name)
    return out


def usable_names(row):
    """Distinct names of a usable response, else None."""
    if row["status"] != 200:
        return None
    ok, value = parse(row["body"])
    if not ok or not is_object(value):
        return None
    return first_names(value[1])


def distinct_by(rows, key):
    out = {}
    for row in rows:
        out.setdefault(row[key], row)
    return list(out.values())


def latest(rows):
    return max(rows, key=lambda r: (r["requested_at"], r["listing_id"]))


# Listings -------------------------------------------------------------------


def day_answers(folder, flow="s0142"):
    by_day = defaultdict(list)
    for row in load(folder, "portal_listings"):
        if row["flow"].strip().lower() == flow:
            by_day[row["list_date"]].append(row)
    return {day: latest(rows) for day, rows in by_day.items()}


def manifest_explode(folder, flow="s0142"):
    out = []
    for day, row in day_answers(folder, flow).items():
        names = usable_names(row)
        for pos, name in enumerate(names or []):
            out.append((day, pos, name))
    return out


def empty_day_gate(folder, flow="s0142"):
    return [(day, bool(usable_names(row))) for day, row in day_answers(folder, flow).items()]


def filenames_by_date(folder, flow="s0142"):
    days = defaultdict(list)
    for day, pos, name in sorted(manifest_explode(folder, flow)):
        days[day].append(name)
    return [(day, len(names), names) for day, names in days.items()]


def manifest_message(folder, flow="s0142"):
    return [(f"{day.isoformat()}_filenames", json.dumps(names, indent=2).encode())
            for day, _, names in filenames_by_date(folder, flow)]


def listing_scan(folder, flow="s0142"):
    out = []
    for day, row in day_answers(folder, flow).items():
        ok, value = parse(row["body"])
        kept = row["status"] == 200 and ok
        n = len(first_names(value[1])) if kept and is_object(value) else 0
        out.append((day, row["status"], row["body"] if kept else "{}", not kept, n))
    return out


def listing_reason(row):
    if row["status"] is None:
        return "no_response"
    if row["status"] != 200:
        return "http_error"
    if row["body"] is None:
        return "null_body"
    ok, value = parse(row["body"])
    if not ok:
        return "not_json"
    if not is_object(value):
        return "not_object"
    if not value[1]:
        return "empty"
    return None


def listing_validate(folder):
    out = []
    for row in distinct_by(load(folder, "portal_listings"), "listing_id"):
        reason = listing_reason(row)
        names = usable_names(row) if reason is None else None
        pairs = parse(row["body"])[1][1] if reason is None else []
        out.append((row["listing_id"], row["flow"], row["list_date"], reason is None, reason,
                    len(names) if names is not None else 0,
                    reason is None and len(pairs) != len(names)))
    return out


def _usable_rows(folder):
    rows = []
    for row in distinct_by(load(folder, "portal_listings"), "listing_id"):
        names = usable_names(row)
        if names is not None:
            rows.append(dict(row, flow=row["flow"].strip().upper(), names=names))
    return rows


def latest_listing_per_day(folder):
    attempts = defaultdict(set)
    for row in load(folder, "portal_listings"):
        attempts[(row["flow"].strip().upper(), row["list_date"])].add(row["listing_id"])
    groups = defaultdict(list)
    for row in _usable_rows(folder):
        groups[(row["flow"], row["list_date"])].append(row)
    out = []
    for (flow, day), rows in groups.items():
        best = latest(rows)
        out.append((flow, day, best["listing_id"], naive(best["requested_at"]), len(best["names"]),
                    len(attempts[(flow, day)]), best["names"]))
    return out


def listing_outcomes_by_month(folder):
    groups = defaultdict(lambda: (set(), set()))
    for row in distinct_by(load(folder, "portal_listings"), "listing_id"):
        key = (row["flow"].strip().upper(), row["list_date"].replace(day=1), listing_reason(row) or "usable")
        groups[key][0].add(row["listing_id"])
        groups[key][1].add(row["list_date"])
    return [(*key, len(ids), len(days)) for key, (ids, days) in groups.items()]


def listing_latency(folder):
    every = load(folder, "portal_listings")
    first = {}
    for row in _usable_rows(folder):
        key = (row["flow"], row["list_date"])
        first[key] = min(first.get(key, row["requested_at"]), row["requested_at"])
    out = []
    for (flow, day), at in first.items():
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), UTC)
        before = {r["listing_id"] for r in every
                  if r["flow"].strip().upper() == flow and r["list_date"] == day and r["requested_at"] < at}
        out.append((flow, day, naive(at), (at - end).total_seconds() / 3600, len(before)))
    return out


def listing_gaps(folder):
    every = load(folder, "portal_listings")
    spans, asked = {}, set()
    for row in every:
        flow = row["flow"].strip().upper()
        lo, hi = spans.get(flow, (row["list_date"], row["list_date"]))
        spans[flow] = (min(lo, row["list_date"]), max(hi, row["list_date"]))
        asked.add((flow, row["list_date"]))
    # A response without names does not fill its day.
    good = {(r["flow"], r["list_date"]) for r in _usable_rows(folder) if r["names"]}
    out = []
    for flow, (lo, hi) in spans.items():
        days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
        gaps = [d for d in days if (flow, d) not in good]
        runs, run = [], []
        for d in gaps:
            if run and (d - run[-1]).days != 1:
                runs.append(run)
                run = []
            run.append(d)
        if run:
            runs.append(run)
        for run in runs:
            for d in run:
                out.append((flow, d, len(run), (flow, d) in asked))
    return out


def listing_snapshot_diff(folder):
    groups = defaultdict(list)
    for row in _usable_rows(folder):
        groups[(row["flow"], row["list_date"])].append(row)
    out = []
    for (flow, day), rows in groups.items():
        rows.sort(key=lambda r: (r["requested_at"], r["listing_id"]))
        for prev, cur in zip(rows, rows[1:]):
            for name in set(cur["names"]) - set(prev["names"]):
                out.append((flow, day, cur["listing_id"], prev["listing_id"], name, "added"))
            for name in set(prev["names"]) - set(cur["names"]):
                out.append((flow, day, cur["listing_id"], prev["listing_id"], name, "removed"))
    return out


def name_collisions_across_days(folder):
    places = defaultdict(list)
    for flow, day, *_, names in latest_listing_per_day(folder):
        for name in names:
            places[name].append((flow, day))
    return [(name, len(p), min(d for _, d in p), max(d for _, d in p), sorted({f for f, _ in p}))
            for name, p in places.items() if len(p) >= 2]


def object_name_safety(folder):
    names = {n for row in _usable_rows(folder) for n in row["names"]}
    out = []
    for name in names:
        issues = set()
        parts = re.split(r"[/\\]", name)
        if name.startswith(("/", "\\")) or ".." in parts:
            issues.add("escapes_root")
        if "/" in name or "\\" in name:
            issues.add("separator")
        if any(ch.isspace() for ch in name):
            issues.add("blank")
        if any(ch in "&?#%+=;" for ch in name):
            issues.add("url_reserved")
        if any(ord(ch) > 127 for ch in name):
            issues.add("non_ascii")
        if '"' in name or "'" in name:
            issues.add("quote")
        if name.startswith(("_", ".")):
            issues.add("hidden")
        if not name.endswith(".gz"):
            issues.add("no_gz")
        if issues:
            out.append((name, sorted(issues)))
    return out


def daily_volume_by_flow(folder):
    served = {f["file_name"]: len(f["content"]) for f in load(folder, "portal_files") if f["status"] == 200}
    out = []
    for flow, day, *_, names in latest_listing_per_day(folder):
        hits = [served[n] for n in names if n in served]
        out.append((flow, day, len(names), len(hits), sum(hits), len(names) - len(hits)))
    return out


def skip_stored_files(folder, flow="S0142", bucket=BUCKET):
    stored = {r["object_name"] for r in load(folder, "upload_receipts") if r["ok"] and r["bucket"] == bucket}
    out = []
    for f, day, *_, names in latest_listing_per_day(folder):
        if f == flow:
            out += [(day, pos, n) for pos, n in enumerate(names) if n not in stored]
    return out


# Announcements ----------------------------------------------------------------


def decode(record):
    """(list_date or None, names or None, topic flow or None)."""
    day = None
    if record["key"] is not None:
        try:
            text = bytes(record["key"]).decode("utf-8")
            m = KEY_RE.fullmatch(text)
            day = dt.date.fromisoformat(m.group(1)) if m else None
        except (UnicodeDecodeError, ValueError):
            day = None
    names = None
    if record["value"] is not None:
        try:
            ok, value = parse(bytes(record["value"]).decode("utf-8"))
        except UnicodeDecodeError:
            ok, value = False, None
        if ok and isinstance(value, list) and all(isinstance(v, str) for v in value):
            names = value
    m = TOPIC_RE.fullmatch(record["topic"])
    return day, names, (m.group(1).upper() if m else None)


def announcement_validate(folder):
    out = []
    for r in load(folder, "announcements"):
        day, names, flow = decode(r)
        if r["key"] is None:
            reason = "null_key"
        elif day is None:
            reason = "bad_key"
        elif r["value"] is None:
            reason = "null_value"
        else:
            try:
                ok, value = parse(bytes(r["value"]).decode("utf-8"))
            except UnicodeDecodeError:
                ok = False
            if not ok:
                reason = "not_json"
            elif names is None:
                reason = "not_string_array"
            elif flow is None:
                reason = "bad_topic"
            else:
                reason = None
        out.append((r["topic"], r["partition"], r["offset"], reason is None, reason,
                    len(names) if reason is None else None))
    return out


def announced_files(folder):
    out = []
    for r in load(folder, "announcements"):
        day, names, flow = decode(r)
        if day is not None and names is not None:
            for pos, name in enumerate(names):
                out.append((r["topic"], r["partition"], r["offset"], pos, flow, day, name, naive(r["timestamp"])))
    return out


def _announced_days(folder):
    first = {}
    for r in load(folder, "announcements"):
        day, names, flow = decode(r)
        if day is not None and names is not None and flow is not None and r["topic"] == f"feed.{flow.lower()}.files":
            key = (flow, day)
            first[key] = min(first.get(key, r["timestamp"]), r["timestamp"])
    return first


def duplicate_announcements(folder):
    groups = defaultdict(list)
    for r in load(folder, "announcements"):
        day, names, _ = decode(r)
        if day is not None and names is not None:
            groups[(r["topic"], day)].append((r, names))
    out = []
    for (topic, day), recs in groups.items():
        if len(recs) >= 2:
            stamps = [r["timestamp"] for r, _ in recs]
            out.append((topic, day, len(recs), len({bytes(r["value"]) for r, _ in recs}), naive(min(stamps)),
                        naive(max(stamps)), len({frozenset(n) for _, n in recs}) == 1))
    return out


def announce_latency(folder):
    listed = {}
    for row in _usable_rows(folder):
        key = (row["flow"], row["list_date"])
        listed[key] = min(listed.get(key, row["requested_at"]), row["requested_at"])
    out = []
    for key, announced in _announced_days(folder).items():
        if key in listed:
            out.append((*key, naive(listed[key]), naive(announced), (announced - listed[key]).total_seconds() / 60))
    return out


def ingest_status_by_day(folder):
    stored = {r["object_name"] for r in load(folder, "upload_receipts") if r["ok"]}
    announced = _announced_days(folder)
    usable = defaultdict(list)
    for row in _usable_rows(folder):
        usable[(row["flow"], row["list_date"])].append(row)
    days = {(r["flow"].strip().upper(), r["list_date"]) for r in load(folder, "portal_listings")}
    out = []
    for key in days:
        rows = usable.get(key, [])
        names = {n for r in rows for n in r["names"]}
        n_stored = len(names & stored)
        is_announced = key in announced
        if is_announced:
            state = "announced"
        elif names and n_stored == len(names):
            state = "stored"
        elif n_stored:
            state = "partial"
        elif names:
            state = "listed"
        elif rows:
            state = "empty"
        else:
            state = "failed"
        out.append((*key, len({r["listing_id"] for r in rows}), len(names), n_stored, is_announced, state))
    return out


def reconcile_listed_stored_announced(folder, bucket=BUCKET):
    listed = {}
    for row in _usable_rows(folder):
        for name in row["names"]:
            listed[name] = min(listed.get(name, row["list_date"]), row["list_date"])
    prefix = f"store://{bucket}/"
    stored = {o["path"][len(prefix):] for o in load(folder, "stored_objects") if o["path"].startswith(prefix)}
    announced = {n for r in load(folder, "announcements") for n in (decode(r)[1] or [])}
    return [(n, n in listed, n in stored, n in announced, listed.get(n)) for n in set(listed) | stored | announced]


# Run requests -----------------------------------------------------------------


def _strip(text):
    return None if text is None else text.strip(" \t\r\n\x0b\x0c").lower()


def run_request_validate(folder):
    out = []
    for r in load(folder, "run_requests"):
        flow, mode = _strip(r["flow"]), _strip(r["mode"])
        if not flow:
            reason = "null_flow"
        elif mode not in ("daily", "backfill", "decompress"):
            reason = "bad_mode"
        elif mode != "daily" and (r["first_day"] is None or r["last_day"] is None or r["first_day"] > r["last_day"]):
            reason = "bad_range"
        else:
            reason = None
        if reason:
            out.append((r["request_id"], flow, mode, None, reason))
        elif mode == "daily":
            base = r["as_of"] or r["submitted_at"].astimezone(UTC).date()
            out.append((r["request_id"], flow, mode, base - dt.timedelta(days=1), None))
        else:
            n = (r["last_day"] - r["first_day"]).days
            out += [(r["request_id"], flow, mode, r["first_day"] + dt.timedelta(days=i), None) for i in range(n + 1)]
    return out


def pending_days(folder):
    requested = defaultdict(set)
    for rid, flow, mode, day, reason in run_request_validate(folder):
        if reason is None and mode in ("daily", "backfill"):
            requested[(flow.upper(), day)].add(rid)
    announced = _announced_days(folder)
    listings = defaultdict(list)
    for row in load(folder, "portal_listings"):
        listings[(row["flow"].strip().upper(), row["list_date"])].append(row)
    out = []
    for key, ids in requested.items():
        if key in announced:
            continue
        rows = listings.get(key, [])
        if not rows:
            why = "never_listed"
        elif any(usable_names(r) for r in rows):
            why = "unfinished"
        elif any(r["status"] == 200 and r["body"] is not None
                 and r["body"].strip(" \t\r\n\x0b\x0c") in ("{}", "[]", "null") for r in rows):
            why = "empty"
        else:
            why = "failed"
        out.append((*key, why, len(ids)))
    return out


# Served files -------------------------------------------------------------------


def gunzip(data):
    """(verdict, members, bytes) using zlib's own gzip header handling."""
    if not data:
        return "empty", None, None
    if data[:2] != b"\x1f\x8b":
        return "not_gzip", None, None
    out, members, rest = [], 0, data
    while rest:
        d = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            out.append(d.decompress(rest))
        except zlib.error:
            return "truncated", None, None
        if not d.eof:
            return "truncated", None, None
        members += 1
        rest = d.unused_data
        if rest and rest[:2] != b"\x1f\x8b":
            return "truncated", None, None
    return "ok", members, b"".join(out)


def archive_integrity_check(folder):
    out = []
    for f in load(folder, "portal_files"):
        verdict, members, payload = gunzip(f["content"])
        ok = verdict == "ok"
        utf8 = None
        if ok:
            try:
                payload.decode("utf-8")
                utf8 = True
            except UnicodeDecodeError:
                utf8 = False
        out.append((f["file_name"], f["status"], verdict, members, len(payload) if ok else None,
                    (b"\r\n" in payload) if ok else None, utf8))
    return out


def trailer_count_check(folder):
    out = []
    for f in load(folder, "portal_files"):
        verdict, _, payload = gunzip(f["content"])
        if verdict != "ok":
            continue
        pieces = payload.split(b"\n")
        lines = [p[:-1] if p.endswith(b"\r") and i < len(pieces) - 1 else p for i, p in enumerate(pieces)]
        n = sum(1 for line in lines if line.startswith(b"BPV|"))
        last = [line for line in lines if line]
        count = None
        if last and last[-1].startswith(b"FTR|") and re.fullmatch(rb"-?[0-9]+", last[-1][4:]):
            count = int(last[-1][4:])
        out.append((f["file_name"], n, count, count is not None and n == count))
    return out


def content_duplicates(folder):
    groups = defaultdict(list)
    for f in load(folder, "portal_files"):
        if f["status"] == 200:
            verdict, _, payload = gunzip(f["content"])
            if verdict == "ok":
                groups[hashlib.sha256(payload).hexdigest()].append((f["file_name"], len(payload)))
    return [(sha, items[0][1], len(items), sorted(n for n, _ in items)) for sha, items in groups.items() if len(items) >= 2]


def _parts(name):
    base = re.split(r"[/\\]", name)[-1]
    m = NAME_RE.fullmatch(base)
    if not m:
        return None
    try:
        day = dt.datetime.strptime(m.group(2), "%Y%m%d").date()
        created = dt.datetime.strptime(m.group(4), "%Y%m%d%H%M%S")
    except ValueError:
        return None
    return m.group(1), day, m.group(3), created


def filename_parts(folder):
    out = []
    for f in load(folder, "portal_files"):
        p = _parts(f["file_name"])
        out.append((f["file_name"], p is not None, *(p or (None, None, None, None))))
    return out


def latest_file_per_settlement_day(folder):
    groups = defaultdict(list)
    for f in load(folder, "portal_files"):
        p = _parts(f["file_name"])
        if f["status"] == 200 and p:
            groups[(p[0], p[1])].append((p[3], f["file_name"], p[2]))
    return [(*key, best[1], best[2], best[0], len(items))
            for key, items in groups.items() for best in [max(items)]]


def file_sizes(folder):
    sizes = defaultdict(list)
    for f in load(folder, "portal_files"):
        if f["status"] == 200:
            sizes[f["flow"]].append(len(f["content"]))
    return {flow: sorted(v) for flow, v in sizes.items()}


def quantile_rank_ok(values, q, got):
    """Whether ``got`` occurs at a rank within 0.01 n of ceil(q n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def distinct_names_by_month(folder):
    groups = defaultdict(set)
    for row in _usable_rows(folder):
        groups[(row["flow"], row["list_date"].replace(day=1))].update(row["names"])
    return {key: len(v) for key, v in groups.items() if v}


# Ingest runs ------------------------------------------------------------------


def served_files(folder):
    return {f["file_name"]: f for f in load(folder, "portal_files")}


def late_files_ingest(folder):
    announced = defaultdict(set)
    for r in load(folder, "announcements"):
        day, names, flow = decode(r)
        if day is not None and names is not None and flow is not None and r["topic"] == f"feed.{flow.lower()}.files":
            announced[(flow, day)] |= set(names)
    served = served_files(folder)
    out = []
    for flow, day, *_, names in latest_listing_per_day(folder):
        for name in names if (flow, day) in announced else []:
            if name not in announced[(flow, day)]:
                status = (served.get(name) or {"status": 404})["status"]
                writable = name and name[0] not in "/\\" and ".." not in name.replace("\\", "/").split("/")
                out.append((flow, day, name, status, bool(status == 200 and writable)))
    return out


def day_outcome(folder, flow, day, served=None):
    """(outcome before publishing, names) of a day of ``flow`` (lower-case)."""
    served = served if served is not None else served_files(folder)
    rows = [r for r in load(folder, "portal_listings") if r["flow"].strip().lower() == flow and r["list_date"] == day]
    if not rows:
        return "list_failed", []
    row = latest(rows)
    ok, value = parse(row["body"])
    if row["status"] != 200 or not ok:
        return "list_failed", []
    truthy = bool(value[1]) if is_object(value) else bool(value)
    if not truthy:
        return "no_data", []
    if not is_object(value):
        return "list_failed", []
    names = first_names(value[1])
    if any((served.get(n) or {"status": 404})["status"] != 200 for n in names):
        return "fetch_failed", []
    return "published", names


def requested_ingest_days(folder):
    return sorted({(flow, day) for _, flow, mode, day, reason in run_request_validate(folder)
                   if reason is None and mode in ("daily", "backfill")})


def backfill_ingest(folder):
    served = served_files(folder)
    return [(flow, day, *day_outcome(folder, flow, day, served)) for flow, day in requested_ingest_days(folder)]


def ingest_resume(folder, bucket=BUCKET):
    served = served_files(folder)
    done = {(f.lower(), d) for f, d in _announced_days(folder)}
    stored = {r["object_name"] for r in load(folder, "upload_receipts") if r["ok"] and r["bucket"] == bucket}
    out = []
    for flow, day in requested_ingest_days(folder):
        if (flow, day) in done:
            continue
        outcome, names = day_outcome(folder, flow, day, served)
        if outcome == "fetch_failed":
            # Only names not already stored are downloaded, so only they can fail the day.
            rows = [r for r in load(folder, "portal_listings") if r["flow"].strip().lower() == flow and r["list_date"] == day]
            listed = first_names(parse(latest(rows)["body"])[1][1])
            fetched = [n for n in listed if n not in stored]
            if all((served.get(n) or {"status": 404})["status"] == 200 for n in fetched):
                outcome, names = "published", listed
        n_skipped = sum(1 for n in names if n in stored) if outcome == "published" else 0
        n_fetched = len(names) - n_skipped if outcome == "published" else 0
        out.append((flow, day, outcome, names if outcome == "published" else [], n_fetched, n_skipped))
    return out


def ready_names(folder, flow="s0142"):
    """Distinct names of the flow's days that list files, with the earliest such day."""
    first = {}
    for day, row in day_answers(folder, flow).items():
        ok, value = parse(row["body"])
        if row["status"] == 200 and ok and is_object(value) and value[1]:
            for name in first_names(value[1]):
                first[name] = min(first.get(name, day), day)
    return first


def escapes(name):
    return name == "" or name.startswith(("/", "\\")) or ".." in re.split(r"[/\\]", name)


def feed_mirror(folder, flow="s0142"):
    served = served_files(folder)
    out = []
    for name, day in ready_names(folder, flow).items():
        f = served.get(name) or {"status": 404, "content": None}
        ok = f["status"] < 400 and not escapes(name)
        out.append((day, name, f["status"], ok, len(f["content"]) if ok else None))
    return out


def csv_name(name):
    return re.split(r"[/\\]", name)[-1].replace(".gz", ".csv")


def decompress_publish(folder, flow="s0142"):
    served = served_files(folder)
    out = []
    for name in ready_names(folder, flow):
        f = served.get(name) or {"status": 404}
        if f["status"] >= 400:
            continue
        verdict, _, payload = gunzip(f["content"]) if len(f["content"]) else ("ok", 0, b"")
        if verdict != "ok":
            return "fails"
        out.append((name, csv_name(name), len(payload), True, None))
    return out


def decompress_quarantine(folder):
    out = []
    for f in load(folder, "portal_files"):
        if f["status"] >= 400:
            continue
        verdict, _, payload = gunzip(f["content"])
        if verdict == "ok":
            out.append((f["file_name"], csv_name(f["file_name"]), len(payload), hashlib.sha256(payload).hexdigest(), None))
        else:
            out.append((f["file_name"], None, None, None, verdict))
    return out


def fetch_lenient(folder, flow="s0142"):
    served = served_files(folder)
    out = []
    for day, pos, name in manifest_explode(folder, flow):
        f = served.get(name) or {"status": 404, "content": None}
        kept = f["status"] < 400
        out.append((day, pos, name, f["status"], bytes(f["content"]) if kept else None, not kept))
    return out


# Cross-checks -----------------------------------------------------------------


def flow_freshness(folder):
    stored = {r["object_name"] for r in load(folder, "upload_receipts") if r["ok"]}
    announced = defaultdict(list)
    for flow, day in _announced_days(folder):
        announced[flow].append(day)
    listed, full = defaultdict(list), defaultdict(list)
    for flow, day, *_, names in latest_listing_per_day(folder):
        if names:
            listed[flow].append(day)
            if all(n in stored for n in names):
                full[flow].append(day)
    out = []
    for flow in {r["flow"].strip().upper() for r in load(folder, "portal_listings")}:
        last_listed = max(listed[flow], default=None)
        last_announced = max(announced[flow], default=None)
        behind = (last_listed - last_announced).days if last_listed and last_announced else None
        out.append((flow, last_listed, max(full[flow], default=None), last_announced, behind))
    return out


def announcement_listing_diff(folder):
    responses = defaultdict(list)
    for row in _usable_rows(folder):
        responses[(row["flow"], row["list_date"])].append(row)
    out = []
    for r in load(folder, "announcements"):
        day, names, flow = decode(r)
        if day is None or names is None or flow is None or r["topic"] != f"feed.{flow.lower()}.files":
            continue
        before = [x for x in responses[(flow, day)] if x["requested_at"] <= r["timestamp"]]
        ref = latest(before) if before else None
        listed = set(ref["names"]) if ref else set()
        announced = set(names)
        out.append((r["topic"], r["partition"], r["offset"], flow, day, ref["listing_id"] if ref else None,
                    len(announced), len(ref["names"]) if ref else None,
                    sorted(listed - announced), sorted(announced - listed)))
    return out


def reannounce_days(folder, flow="S0142", bucket=BUCKET):
    stored = {r["object_name"] for r in load(folder, "upload_receipts") if r["ok"] and r["bucket"] == bucket}
    announced = {day for f, day in _announced_days(folder) if f == flow}
    out = []
    for f, day, *_, names in latest_listing_per_day(folder):
        if f == flow and names and all(n in stored for n in names) and day not in announced:
            out.append((f"feed.{flow.lower()}.files", day, f"{day.isoformat()}_filenames",
                        json.dumps(names, indent=2).encode()))
    return out


def listing_retry_effect(folder):
    days = defaultdict(list)
    for row in distinct_by(load(folder, "portal_listings"), "listing_id"):
        days[(row["flow"].strip().upper(), row["list_date"])].append(row)
    months = defaultdict(lambda: [0, 0, 0, []])
    for (flow, day), rows in days.items():
        first = min(rows, key=lambda r: (r["requested_at"], r["listing_id"]))
        usable_at = [r["requested_at"] for r in rows if listing_reason(r) is None]
        m = months[(flow, day.replace(day=1))]
        m[0] += 1
        m[1] += len(rows) >= 2
        if listing_reason(first) is not None and usable_at:
            m[2] += 1
            m[3].append((min(usable_at) - first["requested_at"]).total_seconds() / 3600)
    return [(flow, month, a, b, c, sum(h) / len(h) if h else None) for (flow, month), (a, b, c, h) in months.items()]
