"""Dutch street address split into street, house number and addition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import _col


def _numeric(token: Column) -> Column:
    return F.regexp_replace(token, "-", "").rlike(r"^[0-9]+$")


def split_address(c) -> Column:
    """struct(street, house_number, addition) from one address line.

    Commas are removed and the rest split on white space. One token is the street
    only. A last token of digits (ignoring '-') is the number; else a numeric
    second-last token is the number and the last the addition; else the last
    token is the number. Null or empty gives three empty texts.
    ``Lange Laan 12-3`` gives (Lange Laan, 12-3, ''), ``Laan, 12 B`` gives
    (Laan, 12, B), ``Laan 12a`` gives (Laan, 12a, '').
    """
    cleaned = F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit("")), ",", ""))
    tokens = F.filter(F.split(cleaned, r"\s+"), lambda t: t != "")
    n = F.size(tokens)
    last = F.try_element_at(tokens, F.lit(-1))
    second_last = F.try_element_at(tokens, F.greatest(n - 1, F.lit(1)))

    def head(k: int) -> Column:
        return F.array_join(F.slice(tokens, 1, F.greatest(n - k, F.lit(0))), " ")

    empty = F.lit("")
    street = (F.when(n <= 1, cleaned)
               .when(_numeric(last), head(1))
               .when(_numeric(second_last), head(2))
               .otherwise(head(1)))
    number = (F.when(n <= 1, empty)
               .when(_numeric(last), last)
               .when(_numeric(second_last), second_last)
               .otherwise(last))
    addition = (F.when(n <= 1, empty)
                 .when(_numeric(last), empty)
                 .when(_numeric(second_last), last)
                 .otherwise(empty))
    return F.struct(street.alias("street"), number.alias("house_number"), addition.alias("addition"))
