"""Text normalisation for addresses, ZIP codes and incomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_address(c) -> Column:
    """Trim, collapse runs of white space to one space and upper-case.

    ``upper`` follows Unicode case rules, so accented letters keep their
    accents.  An address that is empty after normalisation becomes NULL.
    """
    norm = F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
    return F.when(norm != "", norm)


def zip5(c) -> Column:
    """Five-digit ZIP: the first five characters of the trimmed code when they are digits."""
    head = F.substring(F.trim(_col(c)), 1, 5)
    return F.when(head.rlike(r"^[0-9]{5}$"), head)


def digits_number(c) -> Column:
    """The whole number formed by the digits of a text (``$61,250`` gives 61250)."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def split_codes(c) -> Column:
    """Modus-operandi codes: split at runs of white space, empty pieces dropped."""
    return F.filter(F.split(F.trim(_col(c)), r"\s+"), lambda x: x != "")
