"""Column expressions built only from ``pyspark.sql.functions``.

They stay inside whole-stage code generation: no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by decimal digits, nothing else.
_INT_TEXT = r"^-?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int32_text(c: Column | str) -> Column:
    """True when the text is an optional minus and digits within 32-bit range.

    NULL input gives false, so the result can be used directly as a filter.
    """
    c = _col(c)
    return F.coalesce(c.rlike(_INT_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


def int32_or_null(c: Column | str) -> Column:
    """The integer value of a strictly written 32-bit integer, else NULL."""
    c = _col(c)
    return F.when(is_int32_text(c), c.try_cast("int"))


def is_null_or_int32_text(c: Column | str, null_text: str = "\\N") -> Column:
    """True for the missing-value marker or a well-formed 32-bit integer."""
    c = _col(c)
    return F.coalesce(c == F.lit(null_text), F.lit(False)) | is_int32_text(c)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
