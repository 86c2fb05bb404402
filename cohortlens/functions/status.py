"""Order status predicates.

Status text is matched exactly: case and surrounding spaces count, so
``'canceled'`` is not ``'cancelled'`` and ``'Delivered'`` is not ``'delivered'``.
A null status fails every predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that make an order invalid for customer metrics.
INVALID_STATUSES = ("cancelled", "unavailable")
# Status excluded by the operational reports.
CANCELLED = "cancelled"
DELIVERED = "delivered"


def not_in_statuses(status: Column, excluded: Sequence[str]) -> Column:
    """True when the status is non-null and none of ``excluded``; never null."""
    return F.coalesce(status.isNotNull() & ~status.isin(*excluded), F.lit(False))


def is_valid_order(status: Column, excluded: Sequence[str] = INVALID_STATUSES) -> Column:
    return not_in_statuses(status, excluded)


def is_status(status: Column, value: str) -> Column:
    return F.coalesce(status == F.lit(value), F.lit(False))
