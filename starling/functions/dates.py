"""Date parsing and calendar attributes."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from starling.functions.text import strip_space

# An ISO date, optionally followed by a time of day that is dropped.
_ISO_DATE = r"^((?!0000)\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """A valid ISO date (time part dropped) as DateType; anything else, such as
    ``03/01/2024``, ``2021-02-30`` or ``N/A``, is null."""
    # A cast gives null at once, where try_to_date catches an exception for each text without a date.
    return F.regexp_extract(_col(c), _ISO_DATE, 1).try_cast("date")


# The parts of a date layout such as ``DD/MM/YYYY hh:mm``, and the digits that each may hold.
_LAYOUT_PARTS = {
    "YYYY": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "DD": "[0-9]{2}", "hh": "[01][0-9]|2[0-3]", "mm": "[0-5][0-9]", "ss": "[0-5][0-9]",
}


def parse_by_layout(c, layouts: list[str]) -> tuple[Column, Column]:
    """The date in a text by the first layout that fits, and that layout; null in both when none fits.

    A layout holds YYYY, MM and DD, and may hold hh, mm and ss. It fits when all of the text, white
    space at both ends aside, matches it digit for digit and names a real date and time.
    """
    text, days, fitting = strip_space(c), [], []
    for layout in layouts:
        pieces = re.split("(" + "|".join(_LAYOUT_PARTS) + ")", layout)
        pattern = "^" + "".join(f"({_LAYOUT_PARTS[p]})" if p in _LAYOUT_PARTS else re.escape(p) for p in pieces) + "$"
        order = pieces[1::2]
        digits = [F.regexp_extract(text, pattern, order.index(part) + 1) for part in ("YYYY", "MM", "DD")]
        day = F.try_to_date(F.concat_ws("-", *digits), "yyyy-MM-dd")
        days.append(day)
        fitting.append(F.when(day.isNotNull(), F.lit(layout)))
    return F.coalesce(*days), F.coalesce(*fitting)


def date_key_of(c) -> Column:
    """The ``yyyyMMdd`` integer key of a date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(c) -> Column:
    """The date named by a ``yyyyMMdd`` integer key; null when it names no day."""
    return F.try_to_date(F.lpad(_col(c).cast("string"), 8, "0"), "yyyyMMdd")


def key_of(day: dt.date) -> int:
    """The ``yyyyMMdd`` key of a Python date."""
    return day.year * 10000 + day.month * 100 + day.day


def season_of_month(month) -> Column:
    """Spring for months 1-4, Summer for 5-8, Fall for 9-12."""
    m = _col(month)
    return F.when(m <= 4, "Spring").when(m <= 8, "Summer").when(m.isNotNull(), "Fall")


def semester_label(c) -> Column:
    """``<season> <year>``, such as ``Fall 2024``; null date gives null."""
    d = _col(c)
    return F.concat(season_of_month(F.month(d)), F.lit(" "), F.year(d).cast("string"))


def calendar_columns(c) -> dict[str, Column]:
    """Calendar attributes of a date column: ISO week, full English weekday,
    Saturday/Sunday weekend flag (false for a null date) and semester."""
    d = _col(c)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "week": F.weekofyear(d),
        "day": F.dayofmonth(d),
        "weekday": F.date_format(d, "EEEE"),
        "is_weekend": F.coalesce(F.dayofweek(d).isin(1, 7), F.lit(False)),
        "semester": semester_label(d),
    }
