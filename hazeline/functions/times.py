"""Timestamp parsing, arithmetic and formatting.

All timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.values import column, reused

EPOCH = datetime(1970, 1, 1)

_ISO_TIME = r"^(?!0000)\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:[+-](?:[01]\d|2[0-3]):[0-5]\d|Z|)\z"
_YEAR_DAY = r"(?!0000)\d{4}(?!000)([0-2]\d\d|3[0-5]\d|36[0-6])"

# IANA zone names missing from Java's available zone ids, mapped to their equivalents.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "MST": "Etc/GMT+7",
    "HST": "Etc/GMT+10",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "ROC": "Asia/Taipei",
}


def timestamp_literal(value: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def plus_minutes(time: Column | str, minutes: Column | int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), column(time))


def plus_hours(time: Column | str, hours: Column | int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), column(time))


@reused
def parse_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` (space or T separator, optional Z or offset) to UTC; return null if invalid."""
    text = column(text)
    has_offset = (F.octet_length(text) > 20) & ~text.endswith("00:00")
    offset = F.when(
        has_offset, F.substring(text, 20, 6).cast("interval hour to minute")
    )
    local_ts = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    return F.when(
        text.rlike(_ISO_TIME), local_ts - offset.otherwise(F.expr("INTERVAL 0 MINUTES"))
    )


def _day_of_year_time(text: Column, hours: Column, minutes: Column) -> Column:
    """Build a timestamp as an offset from January 1, so values such as day 366 and minute 75 roll over."""
    year_start = F.make_date(
        F.substring(text, 1, 4).cast("int"), F.lit(1), F.lit(1)
    ).cast("timestamp_ntz")
    return plus_minutes(
        year_start,
        ((F.substring(text, 5, 3).cast("int") - 1) * 24 + hours) * 60 + minutes,
    )


def parse_detection_time(year_day: Column, hhmm: Column) -> Column:
    """Parse a ``YYYYDDD`` string and a numeric ``HHMM`` (1275 becomes 13:15); return null if either is invalid."""
    is_valid = (
        year_day.rlike(rf"^{_YEAR_DAY}\z") & hhmm.between(0, 9999) & (hhmm % 1 == 0)
    )
    return F.when(
        is_valid,
        _day_of_year_time(year_day, (hhmm / 100).cast("int"), (hhmm % 100).cast("int")),
    )


def parse_plume_time(text: Column) -> Column:
    """Parse ``YYYYDDD HHMM``. The first two digits of the time are always the hours, so '930' is 93 hours."""
    hours = F.substring(text, 9, 2).cast("int")
    minutes = F.substring(text, 11, 2).cast("int")
    return F.when(
        text.rlike(rf"^{_YEAR_DAY} \d{{3,4}}\z"),
        _day_of_year_time(text, hours, minutes),
    )


def parse_compact_date(text: Column | str) -> Column:
    """Parse ``YYYYMMDD``; return null if it is not a valid date."""
    pattern = r"^(?!0000)(\d{4})(\d\d)(\d\d)\z"
    return F.when(
        column(text).rlike(pattern),
        F.regexp_replace(text, pattern, "$1-$2-$3").try_cast("date"),
    )


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Return the exact number of seconds between two timestamps, as a decimal."""
    return (column(later) - column(earlier)).cast("decimal(18,6)")


@reused
def minutes_between(earlier: Column | str, later: Column | str) -> Column:
    """Return the number of whole minutes between two timestamps, truncated toward zero."""
    return ((column(later) - column(earlier)).cast("bigint") / 60).cast("bigint")


@reused
def day(time: Column | str) -> Column:
    return column(time).cast("date")


@reused
def hour_number(time: Column | str) -> Column:
    """Return the hours since the Unix epoch, for use as a compact key or in window range frames."""
    return F.unix_date(day(time)) * 24 + F.hour(time)


@reused
def hour_start(number: Column | str) -> Column:
    """Convert an :func:`hour_number` to the timestamp at the start of that hour."""
    return plus_hours(timestamp_literal(EPOCH), column(number))


def to_zoned_timestamp(time: Column | str) -> Column:
    """Convert a naive UTC timestamp to a zoned timestamp, the type required for watermarks."""
    return F.timestamp_seconds(seconds_between(timestamp_literal(EPOCH), time))


def to_naive_utc(zoned_ts: Column | str) -> Column:
    """Convert a zoned timestamp to naive UTC; the inverse of :func:`to_zoned_timestamp`."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(zoned_ts), timestamp_literal(EPOCH)
    )


@reused
def iso_text(time: Column | str, suffix: str = "Z") -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS`` plus a suffix, truncating fractional seconds."""
    return F.concat(
        F.translate(F.substring_index(column(time).cast("string"), ".", 1), " ", "T"),
        F.lit(suffix),
    )


@reused
def dated_key(time: Column | str, prefix: str, stem: str, extension: str) -> Column:
    """Build a date-partitioned key of the form ``prefix/YYYY/MM/DD/stem_YYYYMMDD_HHMMSSZ.extension``."""
    date_path = F.date_format(day(time), "yyyy/MM/dd")
    compact_ts = F.translate(iso_text(time), "T-:", "_")
    return F.concat(
        F.lit(f"{prefix}/"),
        date_path,
        F.lit(f"/{stem}_"),
        compact_ts,
        F.lit(f".{extension}"),
    )


def parse_key_date(key: str) -> date:
    """Extract the date from a :func:`dated_key`."""
    return date(*map(int, key.split("/")[-4:-1]))


def to_local_time(time: Column | str, zone: Column) -> Column:
    """Convert a UTC timestamp to local time. ``zone`` must be a valid time zone."""
    return F.convert_timezone(F.lit("UTC"), zone, column(time))


def local_time(spark: SparkSession, time: Column | str, zone_column: str) -> Column:
    """Convert a UTC timestamp to each row's time zone; return null unless the zone exactly matches an IANA name."""
    zone_ids = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    quoted_zone_ids = ", ".join(
        f"'{name}'" for name in sorted(zone_ids) if not name.startswith("SystemV/")
    )
    zone = F.when(F.expr(f"`{zone_column}` IN ({quoted_zone_ids})"), F.col(zone_column))
    for name, canonical_name in _ZONE_ALIASES.items():
        zone = zone.when(F.col(zone_column) == name, canonical_name)
    return to_local_time(time, zone)
