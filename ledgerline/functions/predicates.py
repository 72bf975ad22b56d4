"""Row predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
PENDING = "PENDING"
REFUNDED = "REFUNDED"


def is_valid_payment(image: Column | str | None = None) -> Column:
    """A payment counts when its status is exactly 'SUCCESS' and its amount is positive.

    The comparison is case- and space-sensitive, and a NULL status or amount
    fails (the result is false, never NULL), so the predicate can be negated
    safely.
    """
    if image is None:
        status, amount = F.col("status"), F.col("amount")
    else:
        img = F.col(image) if isinstance(image, str) else image
        status, amount = img["status"], img["amount"]
    return F.coalesce((status == F.lit(SUCCESS)) & (amount > 0), F.lit(False))


def has_error(col: Column | str) -> Column:
    """True for a non-empty error text; NULL counts as empty."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.octet_length(c), F.lit(0)) > 0
