"""Numeric recipes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is 0 or either side is NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def rank_for_fraction(p: float, n: Column) -> Column:
    """ceil(p * n) computed in exact decimal arithmetic, so 0.9 * 30000 is
    27000 and not 27001 as binary floating point would round it."""
    if not 0 < p <= 1:
        raise ValueError("p must lie in (0, 1]")
    return F.ceil(F.lit(Decimal(repr(p))).cast("decimal(12,10)") * n.cast("decimal(20,0)")).cast("long")
