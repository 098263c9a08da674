"""Reading dates that arrive as text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date as yyyy-MM-dd, optionally followed by one space and HH:mm:ss; the
# bracketed part is optional.  Parsing is strict: padding, other separators,
# single-digit fields and impossible dates or times do not match.
ISO_DATE_FORMAT = "yyyy-MM-dd[ HH:mm:ss]"


def parse_date(col: Column | str) -> Column:
    """Read text as a date: ``yyyy-MM-dd`` with an optional `` HH:mm:ss``.

    The time part is dropped.  Anything else -- ``0``, day-first text such as
    ``5/3/2019``, slash-separated dates, impossible calendar dates such as
    ``2023-02-30`` or an invalid time -- gives NULL instead of an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.try_to_timestamp(c, F.lit(ISO_DATE_FORMAT)))


def date_literal(value: str | _dt.date) -> Column:
    """A date given as a ``date`` or as ``yyyy-MM-dd`` text, as a Column."""
    if isinstance(value, _dt.date):
        return F.lit(value)
    return F.to_date(F.lit(value))
