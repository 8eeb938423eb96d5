"""Column expressions shared by the warehouse jobs."""

from starload.functions.dates import date_key, date_parts, parse_date_key, month_start

__all__ = ["date_key", "date_parts", "parse_date_key", "month_start"]
