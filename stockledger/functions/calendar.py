"""Calendar expressions: quarter labels, sort keys and date attributes.

Labels read ``Q1 2024``.  They sort as text in the classic reports, so
``quarter_index = year * 4 + quarter`` is provided for time order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Planning period covered by the data: nine quarters, Q1 2024 .. Q1 2026.
PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2026, 3, 31)

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date_text(col: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` parse; anything else (or an impossible date) is null."""
    c = _c(col)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def quarter_label(date: Column | str) -> Column:
    """``Qn yyyy`` for a date."""
    d = _c(date)
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string"))


def quarter_index(date: Column | str) -> Column:
    """``year * 4 + quarter``: consecutive integers for consecutive quarters."""
    d = _c(date)
    return F.year(d) * 4 + F.quarter(d)


def label_from_parts(quarter: Column | str, year: Column | str) -> Column:
    """``quarter + ' ' + year`` as the target files spell it (``Q1`` and ``2024``)."""
    return F.concat(_c(quarter), F.lit(" "), _c(year).cast("string"))


def quarter_label_index(label: Column | str) -> Column:
    """Time index of a ``Qn yyyy`` label, or null when the text is not such a label."""
    c = _c(label)
    ok = c.rlike(r"^Q[1-4] [0-9]{4}$")
    year = F.substring(c, 4, 4).cast("int")
    q = F.substring(c, 2, 1).cast("int")
    return F.when(ok, year * 4 + q)


def quarter_start(year: Column, quarter: Column) -> Column:
    """First day of a quarter given its year and number."""
    return F.make_date(year, (quarter - 1) * 3 + 1, F.lit(1))


def quarter_end(year: Column, quarter: Column) -> Column:
    """Last day of a quarter given its year and number."""
    return F.date_sub(F.add_months(quarter_start(year, quarter), 3), 1)


def date_attributes(date: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date, keyed by dimension column name.

    Day of week counts Monday as 0; the week number is ISO but paired with the
    calendar year; month and day names are spelled out in English.
    """
    d = _c(date)
    return {
        "year": F.year(d),
        "quarter": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "quarter_label": quarter_label(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "week_of_year": F.weekofyear(d),
        "day_of_week": F.weekday(d),
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": F.weekday(d) >= 5,
        "is_month_end": d == F.last_day(d),
    }
