"""Date and timestamp parsing from text, strict and lenient."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats tried for timestamp-like text columns, most specific first.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy")

# Month/day/four-digit-year text as exported by spreadsheets (leading zeros optional).
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_timestamp(col: Column, formats: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """First format that parses the whole text, as ``timestamp_ntz``; NULL if none."""
    parsed = [F.try_to_timestamp(col, F.lit(f)) for f in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def parse_us_date(col: Column) -> Column:
    """``M/d/yyyy`` text to a date; NULL for empty, padded, malformed or impossible dates."""
    return F.when(col.rlike(US_DATE), F.to_date(F.try_to_timestamp(col, F.lit("M/d/yyyy"))))


def parse_release_date(col: Column) -> Column:
    """Dates written ``2016-06-24``, ``6/24/2016`` or ``June 24, 2016`` (English month).

    Anything else (a bare year, 'TBA', padded or impossible dates) gives NULL.
    """
    iso = F.when(
        col.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"),
        F.to_date(F.try_to_timestamp(col, F.lit("yyyy-M-d"))),
    )
    us = F.when(
        col.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"),
        F.to_date(F.try_to_timestamp(col, F.lit("M/d/yyyy"))),
    )
    long_form = F.when(
        col.rlike(r"^[A-Za-z]+ \d{1,2}, \d{4}$"),
        F.to_date(F.try_to_timestamp(col, F.lit("MMMM d, yyyy"))),
    )
    return F.coalesce(iso, us, long_form)
