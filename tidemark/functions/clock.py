"""Business-clock conversions.

Business times are text ``yyyy-MM-dd HH:mm:ss`` on the shop's clock and log
times are epoch milliseconds. Every conversion here is plain arithmetic on
epoch values or parses text with an explicit offset, so results never depend
on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's clock, and the text layout of business times and window labels.
SHOP_OFFSET = "+08:00"
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_MS = 86_400_000


def offset_millis(offset: str) -> int:
    """Milliseconds east of UTC for an offset such as ``+08:00`` or ``UTC``."""
    if offset.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return 0
    m = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", offset)
    if not m:
        raise ValueError(f"expected a fixed offset like +08:00, got {offset!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60) * 1000


def _offset_text(offset: str) -> str:
    ms = offset_millis(offset)
    sign = "+" if ms >= 0 else "-"
    minutes = abs(ms) // 60000
    return f"{sign}{minutes // 60:02d}:{minutes % 60:02d}"


def text_to_millis(text: Column, offset: str = SHOP_OFFSET) -> Column:
    """Epoch milliseconds of ``yyyy-MM-dd HH:mm:ss`` text on the given clock.

    Text in any other layout, empty or null gives null.
    """
    stamped = F.concat(text, F.lit(" " + _offset_text(offset)))
    return F.unix_millis(F.try_to_timestamp(stamped, F.lit(TEXT_FORMAT + " XXX")))


def text_to_timestamp(text: Column, offset: str = SHOP_OFFSET) -> Column:
    """The instant of business-time text, as a Spark timestamp."""
    stamped = F.concat(text, F.lit(" " + _offset_text(offset)))
    return F.try_to_timestamp(stamped, F.lit(TEXT_FORMAT + " XXX"))


def millis_to_text(ms: Column, offset: str = SHOP_OFFSET,
                   fmt: str = TEXT_FORMAT) -> Column:
    """Wall-clock text of epoch milliseconds on the given clock."""
    wall = F.timestamp_add("MILLISECOND", ms + F.lit(offset_millis(offset)),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(wall, fmt)


def millis_to_date(ms: Column, offset: str = SHOP_OFFSET) -> Column:
    """Calendar date of epoch milliseconds on the given clock."""
    days = F.floor((ms + F.lit(offset_millis(offset))) / F.lit(DAY_MS))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def date_to_int(day: Column) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def window_start(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms``: [start, start + size)."""
    return ms - F.pmod(ms, F.lit(size_ms).cast("bigint"))
