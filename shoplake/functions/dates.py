"""Date and time parsing and display, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import _col, strip

# yyyy-MM-ddTHH:mm:ss with an optional offset; the offset is dropped, not applied.
SHOP_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})?$"
# The same with a space allowed between date and time (CSV exports).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
EPOCH_SECONDS = r"^\d{1,10}$"
EPOCH = "1970-01-01 00:00:00"


def _make_ntz(s: Column) -> Column:
    def part(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).try_cast("int")

    return F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                    part(12, 2), part(15, 2), part(18, 2))


def parse_shop_datetime(c) -> Column:
    """Shop date text to timestamp_ntz; anything but the shop format is null."""
    s = strip(c)
    return F.when(s.rlike(SHOP_DATETIME), _make_ntz(s))


def parse_iso_or_epoch(c, iso: str = ISO_DATETIME) -> Column:
    """ISO date-time (offset dropped) or up to ten digits of UTC epoch seconds.

    ``iso`` is the pattern of date-times; SHOP_DATETIME takes those with a T only.
    """
    s = strip(c)
    epoch = F.timestamp_add("SECOND", s.try_cast("bigint"), F.lit(EPOCH).cast("timestamp_ntz"))
    return (F.when(s.rlike(iso), _make_ntz(s))
             .when(s.rlike(EPOCH_SECONDS), epoch))


def parse_request_date(c) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm`` (time defaults to 00:00); else null."""
    s = strip(c)
    day = F.try_make_timestamp_ntz(F.substring(s, 1, 4).try_cast("int"),
                                   F.substring(s, 6, 2).try_cast("int"),
                                   F.substring(s, 9, 2).try_cast("int"),
                                   F.coalesce(F.substring(s, 12, 2).try_cast("int"), F.lit(0)),
                                   F.coalesce(F.substring(s, 15, 2).try_cast("int"), F.lit(0)),
                                   F.lit(0))
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2})?$"), day)


def parse_day(c) -> Column:
    """``yyyy-MM-dd`` text to a date; else null."""
    s = strip(c)
    d = F.try_make_timestamp_ntz(F.substring(s, 1, 4).try_cast("int"), F.substring(s, 6, 2).try_cast("int"),
                                 F.substring(s, 9, 2).try_cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), d.cast("date"))


def ntz(value: str) -> Column:
    """A literal timestamp_ntz."""
    return F.lit(value).cast("timestamp_ntz")


def dutch_date(c) -> Column:
    """``dd-MM-yyyy`` of a timestamp; empty text when missing."""
    return F.coalesce(F.date_format(_col(c), "dd-MM-yyyy"), F.lit(""))


# Dutch month names for long dates.
DUTCH_MONTHS = ["januari", "februari", "maart", "april", "mei", "juni", "juli", "augustus", "september",
                "oktober", "november", "december"]


def display_datetime(c, style: str = "date") -> Column:
    """Display text of a timestamp.

    ``date``: yyyy-MM-dd; ``dutch``: dd-MM-yyyy; ``long``: ``dd <maand> yyyy HH:mm``
    with the Dutch month name; ``hour_plus_one``: HH:mm one hour later, wrapping
    at midnight (server time to Dutch winter time). Null stays null.
    """
    c = _col(c)
    if style == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if style == "dutch":
        return F.date_format(c, "dd-MM-yyyy")
    if style == "long":
        months = F.array(*[F.lit(m) for m in DUTCH_MONTHS])
        return F.concat(F.date_format(c, "dd "), F.try_element_at(months, F.month(c)), F.date_format(c, " yyyy HH:mm"))
    if style == "hour_plus_one":
        return F.when(c.isNotNull(), F.format_string("%02d:%02d", F.pmod(F.hour(c) + 1, F.lit(24)), F.minute(c)))
    raise ValueError(f"unknown style {style}")
