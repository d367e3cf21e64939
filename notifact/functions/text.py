"""Text expressions for trimming whitespace, cleaning fields and normalizing names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, pandas_udf

from notifact.functions.codegen import force_codegen_split
from notifact.model import TEXT, UNKNOWN

# Unicode whitespace plus the separators U+001C to U+001F. U+3000 is the highest such code point.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def strip_whitespace(name: str) -> Column:
    """Trim leading and trailing whitespace from the named column, preserving nulls."""
    return expr(_strip_whitespace_sql(name))


def clean_text(name: str) -> Column:
    """Clean the named column for the warehouse: trim whitespace and replace null with `UNKNOWN`.

    Blank values are not treated as null and become the empty string.
    """
    return coalesce(force_codegen_split(strip_whitespace(name)), lit(UNKNOWN))


def exceeds_width(name: str, width: int) -> Column:
    """Check whether the named column exceeds `width` characters after trimming; false for null."""
    return expr(
        f"`{name}` IS NOT NULL AND octet_length(`{name}`) > {width:d}"
        f" AND length(btrim(`{name}`, '{WHITESPACE}')) > {width:d}"
    )


def _strip_whitespace_sql(name: str) -> str:
    # Trimming by a character set is slow, and unnecessary for values that start and end with visible ASCII.
    # Skipping those makes cleaning a whole extract about three times as fast.
    column = f"`{name}`"
    last_byte = f"substr(CAST(`{name}` AS BINARY), -1)"
    may_be_padded = f"{column} < '!' OR {column} >= '~' OR {last_byte} < X'21' OR {last_byte} > X'7E'"
    return f"IF({may_be_padded}, btrim({column}, '{WHITESPACE}'), {column})"


def normalize_text(text: Column) -> Column:
    """Apply Unicode NFD normalization, remove combining marks and uppercase ASCII letters.

    Spark has no built-in Unicode decomposition, so this uses a pandas UDF: apply it to distinct values only.
    """

    def normalize_value(value: str) -> str:
        return "".join(
            character.upper() if character.isascii() else character
            for character in unicodedata.normalize("NFD", value)
            if not unicodedata.category(character).startswith("M")
        )

    @pandas_udf(TEXT)
    def normalize_udf(values: pd.Series) -> pd.Series:
        return values.map(normalize_value, na_action="ignore")

    return normalize_udf(text)
