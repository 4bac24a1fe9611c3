"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware edges: Spark's trim() only removes spaces, not tabs or
# non-breaking spaces.
_EDGES = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?\d+(\.\d+)?$"


def strip_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, _EDGES, "")


def parse_money(col: Column, to_type: str = "decimal(15,2)") -> Column:
    """Currency text to a decimal: drop '$' and ',' and surrounding spaces.

    What remains must be a plain decimal number, rounded half away from zero
    to the type's scale; anything else ('unknown', empty text) is NULL.
    """
    cleaned = strip_whitespace(F.regexp_replace(col, r"[$,]", ""))
    scale = int(to_type.split(",")[1].rstrip(")"))
    wide = cleaned.try_cast("decimal(38,10)")
    return F.when(cleaned.rlike(PLAIN_NUMBER), F.round(wide, scale).try_cast(to_type))
