"""Report dates and times.

Report dates are text such as ``12/08/2012 12:00:00 AM``.  Most analyses
only need the calendar day, taken from the leading ``MM/DD/YYYY``; a text
whose first ten characters are not a real date in that form gives NULL.
Times of occurrence are integers read as HHMM (``1830`` is 18:30).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}"
_FULL_STAMP = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_date(c) -> Column:
    """DATE from the leading MM/DD/YYYY of a text, NULL when that is no real day."""
    c = _col(c)
    return F.when(c.rlike(_LEADING_DATE),
                  F.try_to_date(F.substring(c, 1, 10), "MM/dd/yyyy"))


def full_timestamp(c) -> Column:
    """TIMESTAMP of a complete ``MM/DD/YYYY hh:mm:ss AM`` text, NULL when unreadable."""
    c = _col(c)
    return F.when(c.rlike(_FULL_STAMP),
                  F.try_to_timestamp(c, F.lit("MM/dd/yyyy hh:mm:ss a")))


def valid_hhmm(c) -> Column:
    """True when an HHMM integer is a real time of day (00:00 to 23:59)."""
    c = _col(c)
    return (c.isNotNull() & (c >= 0) & (F.floor(c / 100) <= 23) & (c % 100 <= 59))


def hhmm_hour(c) -> Column:
    return F.floor(_col(c) / 100).cast("int")


def hhmm_minute(c) -> Column:
    return (_col(c) % 100).cast("int")


def occurred_at(date_col, hhmm_col) -> Column:
    """Local wall-clock timestamp of a day plus an HHMM time; NULL when either is missing or invalid.

    Report times carry no time zone, so the result is a TIMESTAMP_NTZ and no
    session time zone can shift it.
    """
    d, t = _col(date_col), _col(hhmm_col)
    return F.when(d.isNotNull() & valid_hhmm(t),
                  F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                       hhmm_hour(t), hhmm_minute(t), F.lit(0).cast("decimal(8,6)")))
