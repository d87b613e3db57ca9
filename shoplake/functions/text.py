"""Text cleaning as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trim spaces, tabs, newlines and other Unicode white space, not only ' '.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove white space at both ends (``trim`` alone only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c, default: str | None = None, null_words: bool = False) -> Column:
    """Trimmed text; blank becomes null (or ``default``).

    With ``null_words`` the words NULL and None, in any case, also count as blank,
    as CSV exports write them for missing cells.
    """
    s = strip(c)
    blank = (s == "")
    if null_words:
        blank = blank | F.lower(s).isin("null", "none")
    out = F.when(blank, F.lit(None).cast("string")).otherwise(s)
    return F.coalesce(out, F.lit(default)) if default is not None else out


def blank_to_null(c) -> Column:
    """Text as given, but null when it is blank after trimming."""
    c = _col(c)
    return F.when(strip(c) == "", F.lit(None).cast("string")).otherwise(c)


def is_blank(c) -> Column:
    """True when null or only white space."""
    return F.coalesce(strip(c) == "", F.lit(True))


def clean_email(c) -> Column:
    """Trimmed, lower-cased email; blank is null."""
    return F.lower(clean_text(c))


def clean_phone(c) -> Column:
    """Phone as '+' and digits: leading 00 becomes +, other characters go.

    ``0031 6-12`` gives ``+31612``; text without digits gives null.
    """
    s = F.regexp_replace(clean_text(c, null_words=True), r"^00", "+")
    digits = F.regexp_replace(s, r"[^0-9]", "")
    lead = F.when(s.startswith("+"), F.lit("+")).otherwise(F.lit(""))
    return F.when(digits != "", F.concat(lead, digits))


def title_case(c) -> Column:
    """Upper-case the first letter after any non-letter, lower-case the rest.

    ``o'neil-dubois`` gives ``O'Neil-Dubois``. Runs of letters and non-letters are
    split apart so that this stays one JVM expression.
    """
    parts = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        parts,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def join_name(first, last) -> Column:
    """``first last``; null when either part is null (the display name rule)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def join_name_lenient(first, last) -> Column:
    """``first last`` with a missing part read as empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def parse_line_items(c) -> Column:
    """JSON text of order lines to an array of (name, quantity) structs.

    Leaves are read as text, so quoted and bare quantities both parse; text
    that is not a JSON array gives an empty array.
    """
    lines = F.from_json(_col(c), "array<struct<name:string,quantity:string>>")
    return F.coalesce(F.transform(lines, lambda x: F.struct(x["name"].alias("name"),
                                                           strip(x["quantity"]).try_cast("int").alias("quantity"))),
                      F.array().cast("array<struct<name:string,quantity:int>>"))
