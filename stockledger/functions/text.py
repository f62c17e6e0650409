"""Text normalisation for free-typed codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_type(col: Column | str) -> Column:
    """Trim and upper-case a movement type, so ``' Ship '`` reads as ``SHIP``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
