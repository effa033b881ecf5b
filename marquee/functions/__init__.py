"""Column expressions shared by the operators; all are JVM-side built-ins."""

from marquee.functions.columns import (
    int32_or_null,
    is_int32_text,
    is_null_or_int32_text,
    utc_date,
)

__all__ = [
    "int32_or_null",
    "is_int32_text",
    "is_null_or_int32_text",
    "utc_date",
]
