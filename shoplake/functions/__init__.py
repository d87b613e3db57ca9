"""Column functions: cleaning, parsing, labels and address splitting."""

from shoplake.functions.address import split_address
from shoplake.functions.dates import (dutch_date, ntz, parse_day, parse_iso_or_epoch,
                                      parse_request_date, parse_shop_datetime)
from shoplake.functions.labels import frequency_label, status_label
from shoplake.functions.numbers import (digits_or_zero, round_price, to_id, to_int, to_long, to_money,
                                        to_unit_price)
from shoplake.functions.text import (blank_to_null, clean_email, clean_phone, clean_text, is_blank,
                                     join_name, join_name_lenient, strip, title_case)

__all__ = [
    "split_address", "dutch_date", "ntz", "parse_day", "parse_iso_or_epoch", "parse_request_date",
    "parse_shop_datetime", "frequency_label", "status_label", "digits_or_zero", "round_price", "to_id",
    "to_int", "to_long", "to_money", "to_unit_price", "blank_to_null", "clean_email", "clean_phone",
    "clean_text", "is_blank", "join_name", "join_name_lenient", "strip", "title_case",
]
