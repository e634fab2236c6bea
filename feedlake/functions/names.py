"""Column expressions for flow codes, file names, object names and URLs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A name split into segments at both separators.
_SEPARATORS = r"[/\\]"
# Characters that change a URL's query string meaning.
URL_RESERVED = "&?#%+=;"
# Labels of object_name_safety, in their sorted order.
SAFETY_LABELS = ("blank", "escapes_root", "hidden", "no_gz", "non_ascii", "quote", "separator", "url_reserved")
# The usual file name: flow, settlement date, run type, creation time.
NAME_PATTERN = r"^([A-Z][0-9]{4})_([0-9]{8})_([A-Z0-9]{2})_([0-9]{14})\.gz\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding white space (blanks, tabs, line ends)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def flow_key(c: Column | str) -> Column:
    """A flow code normalised for matching: stripped and lower-cased."""
    return F.lower(strip_blanks(c))


def flow_label(c: Column | str) -> Column:
    """A flow code normalised for reports: stripped and upper-cased."""
    return F.upper(strip_blanks(c))


def flow_topic(flow: Column | str) -> Column:
    """The announcement topic of a flow: ``feed.<flow lower-cased>.files``."""
    return F.concat(F.lit("feed."), F.lower(_col(flow)), F.lit(".files"))


def base_name(c: Column | str) -> Column:
    """Text after the last ``/`` or ``\\``; the whole name if neither occurs."""
    return F.substring_index(F.substring_index(_col(c), "/", -1), "\\", -1)


def csv_object_name(c: Column | str) -> Column:
    """Base name with every ``.gz`` replaced by ``.csv``, case-sensitively."""
    return F.replace(base_name(c), F.lit(".gz"), F.lit(".csv"))


def escapes_root(c: Column | str) -> Column:
    """True when a name would leave the folder it is written under.

    That is a leading ``/`` or ``\\``, or a ``..`` segment when split on
    both separators.
    """
    name = _col(c)
    return (
        name.startswith("/")
        | name.startswith("\\")
        | F.exists(F.split(name, _SEPARATORS), lambda seg: seg == "..")
    )


def unwritable_name(c: Column | str) -> Column:
    """Names a store write rejects: null, empty, or escaping the root."""
    name = _col(c)
    return name.isNull() | (name == "") | escapes_root(name)


def safety_issues(c: Column | str) -> Column:
    """Sorted labels of everything that makes a name unsafe to use as is."""
    name = _col(c)
    checks = {
        "blank": name.rlike(r"(?U)\s"),
        "escapes_root": escapes_root(name),
        "hidden": name.startswith("_") | name.startswith("."),
        "no_gz": ~name.endswith(".gz"),
        "non_ascii": name.rlike(r"[^\x00-\x7F]"),
        "quote": name.contains('"') | name.contains("'"),
        "separator": name.contains("/") | name.contains("\\"),
        "url_reserved": F.exists(
            F.array(*[F.lit(ch) for ch in URL_RESERVED]), lambda ch: F.instr(name, ch) > 0
        ),
    }
    labels = F.array(*[F.when(checks[label], F.lit(label)) for label in SAFETY_LABELS])
    return F.array_sort(F.filter(labels, lambda x: x.isNotNull()))


def download_url(base_url: str, c: Column | str) -> Column:
    """``base_url?filename=<name>``, the name form-encoded from UTF-8.

    Letters, digits and ``. - * _`` are kept, a blank becomes ``+`` and every
    other byte ``%XX`` in upper-case hex. Access keys are never part of it.
    """
    return F.concat(F.lit(base_url), F.lit("?filename="), F.url_encode(_col(c)))


def name_parts(c: Column | str) -> Column:
    """Struct (matches, flow, settlement_date, run_type, created_at) of a name.

    The base name must match :data:`NAME_PATTERN` as a whole, with a valid
    calendar date and time; otherwise every part is null.
    """
    base = base_name(c)
    shaped = base.rlike(NAME_PATTERN)
    day = F.try_to_date(F.regexp_extract(base, NAME_PATTERN, 2), "yyyyMMdd")
    # Without a time zone: the digits are taken as they are.
    digits = F.regexp_extract(base, NAME_PATTERN, 4)
    created = F.regexp_replace(digits, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz")
    matches = F.coalesce(shaped & day.isNotNull() & created.isNotNull(), F.lit(False))
    return F.struct(
        matches.alias("matches"),
        F.when(matches, F.regexp_extract(base, NAME_PATTERN, 1)).alias("flow"),
        F.when(matches, day).alias("settlement_date"),
        F.when(matches, F.regexp_extract(base, NAME_PATTERN, 3)).alias("run_type"),
        F.when(matches, created).alias("created_at"),
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_day_end_micros(day: Column | str) -> Column:
    """Microseconds since the epoch of midnight UTC at the end of ``day``."""
    return (F.unix_date(_col(day)).cast("bigint") + 1) * F.lit(86_400_000_000)
