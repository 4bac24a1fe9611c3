"""Delimited text exports: declared schemas, missing-value tokens, stored order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Text that pandas-style readers treat as missing, in addition to '?' where asked.
DEFAULT_NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def all_text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read a CSV export with a declared schema (no inference pass over the data).

    Quotes are doubled inside quoted fields, as spreadsheet tools write them.
    No text value is turned into NULL (the null-value token is unset, so a
    quoted empty field stays empty text); an empty unquoted field is NULL.
    Missing-value tokens are handled by ``blank_tokens``.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("escape", '"')
        .option("multiLine", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )


def blank_tokens(df: DataFrame, tokens: Sequence[str] = DEFAULT_NA_TOKENS) -> DataFrame:
    """Turn text equal (exactly, untrimmed) to one of ``tokens`` into NULL."""
    return df.select(
        *[
            F.when(F.col(f"`{f.name}`").isin(*tokens), F.lit(None)).otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
