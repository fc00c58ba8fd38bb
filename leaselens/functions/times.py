"""Helpers for timezone-naive timestamps (``TIMESTAMP_NTZ``). Nothing here depends on the session time zone."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from leaselens.functions.cells import col

_DEFAULT_TIMESTAMP_REGEX = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"

# Maps each strptime directive to the equivalent Spark datetime pattern.
_STRFTIME_TO_SPARK = {
    "%Y": "yyyy",
    "%y": "yy",
    "%m": "M",
    "%b": "MMM",
    "%B": "MMMM",
    "%d": "d",
    "%H": "H",
    "%I": "h",
    "%p": "a",
    "%M": "m",
    "%S": "s",
    "%f": "SSSSSS",
    "%%": "%",
}

TIME_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "hour": F.hour,
    "minute": F.minute,
    "second": F.second,
    "microsecond": lambda timestamp: F.pmod(
        epoch_micros(timestamp), F.lit(1_000_000)
    ).cast("int"),
    "weekday": F.weekday,
}


def parse_timestamp(text: Column, time_format: str | None = None) -> Column:
    """Parse a string as ``TIMESTAMP_NTZ``, returning null if it is not a valid timestamp.

    The default format is ``2024-03-05 07:04:09`` with optional zero padding. Custom formats are
    specified with ``strptime`` directives.
    """
    if time_format is None:
        return F.when(
            text.rlike(_DEFAULT_TIMESTAMP_REGEX), text.try_cast("timestamp_ntz")
        )
    pattern = F.lit(_to_spark_pattern(time_format))
    return F.to_timestamp_ntz(
        F.when(F.try_to_timestamp(text, pattern).isNotNull(), text), pattern
    )


def as_timestamp_ntz(field: StructField, time_format: str | None = None) -> Column:
    """Convert a string, date or timestamp column to ``TIMESTAMP_NTZ``."""
    if isinstance(field.dataType, StringType):
        return parse_timestamp(col(field.name), time_format)
    return col(field.name).cast("timestamp_ntz")


def time_part(timestamp: Column, part: str) -> Column:
    """Extract a date or time field from a timestamp. Weekdays range from 0 (Monday) to 6 (Sunday)."""
    if part not in TIME_PARTS:
        raise ValueError(
            f"Unknown time part {part!r}; choose from {sorted(TIME_PARTS)}"
        )
    return TIME_PARTS[part](timestamp)


def epoch_micros(timestamp: Column) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00:00."""
    elapsed = timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def is_in_lookback_window(
    timestamp: Column, end: Column, duration: timedelta
) -> Column:
    """Check whether ``timestamp`` is within ``duration`` before ``end``. Both bounds are exclusive."""
    return (timestamp > end - F.lit(duration)) & (timestamp < end)


def _to_spark_pattern(time_format: str) -> str:
    tokens = re.findall(r"%.?|[^%]+", time_format)
    unsupported = [
        token
        for token in tokens
        if token.startswith("%") and token not in _STRFTIME_TO_SPARK
    ]
    if unsupported:
        raise ValueError(f"Unsupported time directives: {unsupported}")
    # Adjacent numeric fields have no delimiter, so they must be parsed as fixed-width.
    width = 2 if re.search(r"%[YymdHIMS]%[YymdHIMS]", time_format) else 1
    patterns = {
        token: pattern * width if token[1] in "mdHIMS" else pattern
        for token, pattern in _STRFTIME_TO_SPARK.items()
    }
    return "".join(
        patterns.get(token) or "'" + token.replace("'", "''") + "'" for token in tokens
    )
