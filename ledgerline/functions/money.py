"""Money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def narrow_money(col: Column | str, precision: int = 15, scale: int = 2, what: str = "total") -> Column:
    """Fit a wide sum into ``decimal(precision, scale)`` or fail the job.

    Spark widens ``sum(decimal(15,2))`` to ``decimal(25,2)``. A sink that
    stores ``decimal(15,2)`` must reject totals that do not fit rather than wrap,
    round or store NULL, whatever the session's ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    limit = F.lit(10 ** (precision - scale)) - F.lit(1).cast(f"decimal({precision},{scale})") / F.lit(10**scale)
    too_big = F.abs(c) > limit
    return F.when(too_big, F.raise_error(F.concat(F.lit(f"{what} does not fit decimal({precision},{scale}): "), c.cast("string")))).otherwise(
        c
    ).cast(f"decimal({precision},{scale})")
