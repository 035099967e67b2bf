"""Timestamp and delivery key helpers.

A delivery key is a wall-clock time formatted as ``yyyyMMddHHmmss``. These helpers use
timezone-naive timestamps and avoid ``date_format`` and ``date_trunc``, which convert through the
session time zone and therefore shift timestamps that fall in a daylight saving time (DST) gap.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeintake.functions.text import matches

UTC = "UTC"
EPOCH = datetime(1970, 1, 1)
TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
# Timestamp formats in file names and manifests, each with a regex and the replacement that builds a delivery key.
TIME_FORMATS = {
    "yyyyMMddHHmmss": (r"\d{14}", "$0"),
    "yyyyMMdd": (r"\d{8}", "$0"),
    "yyyy-MM-dd HH:mm:ss": (
        r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)",
        "$1$2$3$4$5$6",
    ),
    "dd.MM.yyyy HH:mm": (r"(\d\d)\.(\d\d)\.(\d{4}) (\d\d):(\d\d)", "$3$2$1$4$5"),
}


def date_pattern(separator: str) -> str:
    """Build a regex for valid year-month-day dates delimited by ``separator``, from year 1 onward."""
    month_and_day = (
        f"(?:0[1-9]|1[0-2]){separator}(?:0[1-9]|1[0-9]|2[0-8])"
        f"|(?:0[13-9]|1[0-2]){separator}(?:29|30)"
        f"|(?:0[13578]|1[02]){separator}31"
    )
    leap_year = (
        "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
    )
    return f"(?!0000)(?:[0-9]{{4}}{separator}(?:{month_and_day})|(?:{leap_year}){separator}02{separator}29)"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def to_epoch_millis(dt: datetime) -> int:
    """Convert ``dt`` to epoch milliseconds."""
    return (to_naive_utc(dt) - EPOCH) // timedelta(milliseconds=1)


def delivery_key_at(load_time: datetime) -> str:
    """Return the key of a delivery loaded at ``load_time``."""
    load_time = to_naive_utc(load_time)
    return f"{load_time.year:04d}{load_time:%m%d%H%M%S}"


def time_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(' ')}'")


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date, or return null if it is invalid or before year 1."""
    return key_to_time(F.concat(text, F.lit("000000"))).cast("date")


def parse_time(text: Column) -> Column:
    """A real ``yyyy-MM-dd HH:mm:ss`` time from year 1, else null."""
    return F.when(matches(text, TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_time_with_format(text: Column, time_format: Column) -> Column:
    """Strictly parse ``text`` using a per-row format from ``TIME_FORMATS``. Return null if invalid or before year 1."""
    candidate_keys = [
        F.when(
            (time_format == name) & matches(text, pattern),
            F.regexp_replace(text, pattern, replacement),
        )
        for name, (pattern, replacement) in TIME_FORMATS.items()
    ]
    return key_to_time(F.rpad(F.coalesce(*candidate_keys), 14, "0"))


def key_to_time(key: Column) -> Column:
    """Parse a delivery key as a timestamp, or return null if it is invalid."""
    timestamp_str = F.regexp_replace(
        key, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return F.when(
        matches(key, "(?!0000)[0-9]{14}"), timestamp_str.try_cast("timestamp_ntz")
    )


def time_to_key(timestamp: Column) -> Column:
    """Format ``timestamp`` as a delivery key, dropping fractional seconds. Return null outside years 1 to 9999."""
    in_range = timestamp.between(time_literal(datetime.min), time_literal(datetime.max))
    digits = F.year(timestamp).cast("bigint")
    for extract_part in (F.month, F.day, F.hour, F.minute, F.second):
        digits = digits * 100 + extract_part(timestamp)
    return F.when(in_range, F.lpad(digits.cast("string"), 14, "0"))


def millis_to_time(millis: Column) -> Column:
    """Convert epoch milliseconds to a naive UTC timestamp. Return null outside years 1 to 9999."""
    in_range = millis.between(
        to_epoch_millis(datetime.min), to_epoch_millis(datetime.max)
    )
    return F.when(in_range, F.timestamp_add("MILLISECOND", millis, time_literal(EPOCH)))


def key_to_millis(key: Column, tz: str = UTC) -> Column:
    """Convert a delivery key, interpreted as local time in ``tz``, to epoch milliseconds.

    A time in a DST gap shifts forward by the length of the gap; an ambiguous time resolves to the
    earlier instant.
    """
    since_epoch = convert_timezone(key_to_time(key), tz, UTC) - time_literal(EPOCH)
    return since_epoch.cast("interval second").cast("bigint") * 1000


def convert_timezone(timestamp: Column, source_tz: str, target_tz: str) -> Column:
    """Convert ``timestamp`` from ``source_tz`` to ``target_tz``."""
    return (
        timestamp
        if source_tz == target_tz
        else F.convert_timezone(F.lit(source_tz), F.lit(target_tz), timestamp)
    )


def format_time_millis(timestamp: Column) -> Column:
    """``time`` as ``yyyy-MM-dd HH:mm:ss.SSS``, finer fractions cut off."""
    text = timestamp.cast("string")
    fraction = F.split_part(text, F.lit("."), F.lit(2))
    return F.concat(
        F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 3, "0")
    )


def delivery_id(source: Column, entity: Column, key: Column) -> Column:
    """Build the delivery ID ``source.entity.key``, or return null if any part is null."""
    return F.concat(source, F.lit("."), entity, F.lit("."), key)
