"""Column expressions shared by the loaders and the queries."""
from sparkvault.functions.time import utc_date, utc_hour, utc_month

__all__ = [ "utc_date", "utc_hour", "utc_month"]
