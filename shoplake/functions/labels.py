"""Status vocabularies and display labels.

Each vocabulary is default data that a caller may replace; unknown statuses
pass through unchanged.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import _col

# Subscription labels of the serving (warehouse) table.
SUBSCRIPTION_SERVING = {
    "active": "Actief", "on-hold": "In afwachting", "pending": "In afwachting van betaling",
    "cancelled": "Geannuleerd", "expired": "Verlopen", "pending-cancel": "Wordt geannuleerd",
    "paused": "Gepauzeerd",
}
# Subscription labels of the statistics panel.
SUBSCRIPTION_STATISTICS = {
    "active": "Actief", "on-hold": "On-hold", "cancelled": "Geannuleerd", "pending": "In afwachting",
    "pending-cancel": "Annulering in behandeling", "expired": "Verlopen", "trash": "Verwijderd",
}
# Subscription labels of the detail view.
SUBSCRIPTION_DETAIL = {
    "active": "Actief", "on-hold": "Gepauzeerd", "cancelled": "Geannuleerd",
    "pending": "In afwachting", "expired": "Verlopen",
}
# Order labels of the serving (warehouse) table.
ORDER_SERVING = {
    "completed": "Afgerond", "processing": "In behandeling", "on-hold": "In afwachting",
    "pending": "In afwachting van betaling", "cancelled": "Geannuleerd", "refunded": "Terugbetaald",
    "failed": "Mislukt", "trash": "Verwijderd",
}
# Order labels of the customer-service views.
ORDER_SERVICE = {
    "completed": "Voltooid", "processing": "In behandeling", "on-hold": "On-hold",
    "cancelled": "Geannuleerd", "pending": "In afwachting", "failed": "Mislukt",
    "refunded": "Terugbetaald",
}
# Billing period to the Dutch unit shown after the interval.
PERIOD_UNITS = {"day": " dagen", "week": " weken", "month": " maanden", "year": " jaar"}


def map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def status_label(c, vocabulary: dict) -> Column:
    """Label of a status; unknown and null statuses pass through."""
    c = _col(c)
    return F.coalesce(F.try_element_at(map_literal(vocabulary), c), c)


def frequency_label(interval, period) -> Column:
    """``2 weken``: the interval plus the unit of the period, or the interval alone."""
    unit = F.coalesce(F.try_element_at(map_literal(PERIOD_UNITS), _col(period)), F.lit(""))
    return F.concat(_col(interval).cast("string"), unit)
