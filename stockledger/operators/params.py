"""Small parameter tables, paired with every row of a larger one.

Tables such as the product mix or the alert rules have a fixed, small size.
They are broadcast and paired with each row where it lies; the larger table
neither moves nor goes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_with_parameters(df: DataFrame, params: DataFrame) -> DataFrame:
    """Each row of ``df`` with each row of the fixed-size table ``params``."""
    return df.crossJoin(F.broadcast(params))
