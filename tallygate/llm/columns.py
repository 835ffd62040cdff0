"""Column expressions and naming helpers shared by the text operators."""

import string
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hamming_distance(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Return the Hamming distance between two bitmaps, given as pairs of 64-bit words."""
    return reduce(add, (F.bit_count(left.bitwiseXOR(right)) for left, right in pairs))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name to avoid ambiguity in a self-join."""
    return df.toDF(*(prefix + name for name in df.columns))
