"""Column expressions shared by the operators."""

from tenantflow.functions.columns import (
    differs,
    parse_day,
    parse_utc_text,
    text_length,
    utc_date,
)

__all__ = ["differs", "parse_day", "parse_utc_text", "text_length", "utc_date"]
