"""Ids, counts and money parsed from text without failing on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import _col, strip

MONEY = "decimal(18,2)"
UNIT_PRICE = "decimal(18,6)"


def to_long(c) -> Column:
    """Integer from text or number; anything else is null."""
    return strip(_col(c).cast("string")).try_cast("bigint")


def to_int(c) -> Column:
    return strip(_col(c).cast("string")).try_cast("int")


def to_id(c, allow_zero: bool = False) -> Column:
    """Id as bigint; 0 means absent and becomes null unless ``allow_zero``."""
    v = to_long(c)
    return v if allow_zero else F.when(v != 0, v)


def to_money(c, default: float | int | None = 0) -> Column:
    """Text decimal as decimal(18,2), rounded half up; blank or bad gives ``default``."""
    v = strip(_col(c).cast("string")).try_cast(MONEY)
    return F.coalesce(v, F.lit(default).cast(MONEY)) if default is not None else v


def to_unit_price(c) -> Column:
    """Unit price with six decimals."""
    return strip(_col(c).cast("string")).try_cast(UNIT_PRICE)


def round_price(c) -> Column:
    """A double price rounded half up to cents via its shortest decimal text."""
    return _col(c).cast("string").try_cast(MONEY)


def digits_or_zero(c) -> Column:
    """Stored CRM counter: trimmed text of digits only, else 0."""
    s = strip(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
