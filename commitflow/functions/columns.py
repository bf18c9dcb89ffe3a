"""Column expressions shared by the operators.  All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around a message body: space, tab, LF, CR, VT, FF, the Unicode
# space separators, LINE SEPARATOR, PARAGRAPH SEPARATOR and the byte-order mark.
WS_CLASS = r"[\t\n\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"
# The same set without LF, for telling blank lines apart.
WS_NO_LF_CLASS = r"[\t\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"
# White space at either end; the lookbehind lets each inner run of it be tried only once.
TRIM_PATTERN = rf"\A{WS_CLASS}+|(?<!{WS_CLASS}){WS_CLASS}+\z"

SHA1_PATTERN = r"^[0-9a-f]{40}$"
ZERO_OID = "0" * 40


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_sha1_oid(col: Column | str) -> Column:
    """True for exactly 40 lower-case hex digits; null and anything else give false."""
    c = _c(col)
    return F.coalesce((F.length(c) == 40) & c.rlike(SHA1_PATTERN), F.lit(False))


def packed_oid(col: Column | str) -> Column:
    """An object id in half the space: 20 bytes for 40 hex digits.  Any other text is kept, behind 21 zero bytes."""
    c = _c(col)
    return F.when(is_sha1_oid(c), F.unhex(c)).otherwise(F.concat(F.lit(bytearray(21)), c.cast("binary")))


def unpacked_oid(col: Column | str) -> Column:
    """The object id that :func:`packed_oid` packed."""
    c = _c(col)
    return F.when(F.octet_length(c) == 20, F.lower(F.hex(c))).otherwise(F.substr(c, F.lit(22)).cast("string"))


def message_subject(message: Column | str) -> Column:
    """Text before the first LF, untrimmed; the whole message when it has no LF."""
    return F.coalesce(F.substring_index(_c(message), "\n", 1), F.lit(""))


def message_body(message: Column | str) -> Column:
    """Text after the first LF with surrounding white space removed; '' when there is none."""
    m = _c(message)
    rest = F.when(F.instr(m, "\n") > 0, F.substr(m, F.instr(m, "\n") + 1))
    trimmed = F.regexp_replace(rest, TRIM_PATTERN, "")
    return F.coalesce(trimmed, F.lit(""))


def offset_text(offset_min: Column | str) -> Column:
    """'+HH:MM' or '-HH:MM' for an offset in minutes; 0 is '+00:00'."""
    o = _c(offset_min)
    a = F.abs(o)
    return F.format_string(
        "%s%02d:%02d", F.when(o < 0, F.lit("-")).otherwise(F.lit("+")), (a / 60).cast("int"), a % 60
    )


def local_iso_timestamp(epoch_s: Column | str, offset_min: Column | str) -> Column:
    """ISO-8601 wall time of an instant in its own UTC offset, e.g. 2024-01-15T09:00:00+09:00.

    Computed with integer arithmetic on the proleptic Gregorian calendar, so the session
    time zone and its daylight-saving rules play no part.
    """
    local = _c(epoch_s) + _c(offset_min).cast("long") * 60
    day = F.floor(local / 86400)
    secs = local - day * 86400
    date_text = F.date_from_unix_date(day.cast("int")).cast("string")
    return F.concat(
        date_text,
        F.format_string(
            "T%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), secs % 60
        ),
        offset_text(offset_min),
    )


def utc_date(epoch_s: Column | str) -> Column:
    """UTC calendar date of an epoch in seconds."""
    return F.date_from_unix_date(F.floor(_c(epoch_s) / 86400).cast("int"))


def utc_month(epoch_s: Column | str) -> Column:
    """First day of the UTC calendar month of an epoch in seconds."""
    return F.trunc(utc_date(epoch_s), "month")


def derived_repo_name(remote_url: Column | str, path: Column | str) -> Column:
    """Last '/' segment of the URL less one trailing '.git'; else the last path segment."""
    url = _c(remote_url)
    from_url = F.regexp_replace(F.substring_index(url, "/", -1), r"\.git\z", "")
    from_url = F.when(url.isNotNull() & (url != ""), F.nullif(from_url, F.lit("")))
    return F.coalesce(from_url, F.substring_index(_c(path), "/", -1))
