"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Clock parts are computed from epoch
microseconds, which makes them UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
# 1970-01-01 was a Thursday, which is weekday 3 when Monday is 0.
EPOCH_WEEKDAY = 3

# Characters stripped from both ends of a primary artist ID taken from a
# bracketed, quoted list such as ["a", "b"]: brackets, both quotes, space.
ARTIST_ID_STRIP = "[]\"' "

# Shapes accepted as an album release date: yyyy, yyyy-MM or yyyy-MM-dd.
RELEASE_DATE_SHAPE = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp, in UTC."""
    micros = F.unix_micros(col(ts))
    return F.pmod(F.floor(micros / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_weekday(ts: str | Column) -> Column:
    """Weekday of a timestamp in UTC, Monday 0 to Sunday 6."""
    days = F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY)
    return F.pmod(days + EPOCH_WEEKDAY, F.lit(7)).cast("int")


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(F.floor(micros / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def first_list_entry(ids: str | Column) -> Column:
    """Text up to the first comma, unchanged (null stays null)."""
    return F.substring_index(col(ids), ",", 1)


def clean_primary_artist(ids: str | Column) -> Column:
    """First entry of a comma list with brackets, quotes and spaces stripped.

    ``'["a", "b"]'`` and ``'a,b'`` both give ``a``; an empty result is null.
    """
    stripped = F.btrim(first_list_entry(ids), F.lit(ARTIST_ID_STRIP))
    return F.when(stripped != "", stripped)


def release_year(date_text: str | Column) -> Column:
    """Year of a valid ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` date, else null.

    Junk, impossible dates (``2019-13-45``) and year 0 give null.
    """
    text = col(date_text)
    year = F.year(F.try_to_date(text, "yyyy-MM-dd"))
    year = F.coalesce(year, F.year(F.try_to_date(text, "yyyy-MM")),
                      F.year(F.try_to_date(text, "yyyy")))
    return F.when(text.rlike(RELEASE_DATE_SHAPE) & (year > 0), year).cast("int")


# A date and a time of day, and the offset from UTC that may follow.
INSTANT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
OFFSET_SHAPE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def parse_instant(text: str | Column, strict: bool = False) -> Column:
    """Timestamp of a text with date and time; without an offset it is UTC.

    Other text gives null, or fails the query if ``strict``; null stays null.
    """
    trimmed = F.btrim(col(text))
    zoned = F.when(trimmed.rlike(OFFSET_SHAPE), trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    parsed = F.when(trimmed.rlike(INSTANT_SHAPE), F.try_to_timestamp(zoned))
    if strict:
        failed = F.raise_error(F.concat(F.lit("not a time: "), col(text))).cast("timestamp")
        return F.when(col(text).isNull() | parsed.isNotNull(), parsed).otherwise(failed)
    return parsed


def bool_to_int(c: str | Column) -> Column:
    """Boolean as 1/0; null stays null."""
    return col(c).cast("int")


# White space trimmed from the entries of a comma list of IDs.
LIST_ENTRY_SPACE = " \t\r\n"


def split_id_list(text: str | Column) -> Column:
    """Comma list as an array of trimmed, non-blank entries (repeats kept)."""
    parts = F.split(F.coalesce(col(text), F.lit("")), ",")
    trimmed = F.transform(parts, lambda p: F.btrim(p, F.lit(LIST_ENTRY_SPACE)))
    return F.filter(trimmed, lambda p: p != "")
