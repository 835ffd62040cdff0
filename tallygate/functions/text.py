"""Trimming of string keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (general category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def trim_spaces(text: Column | str) -> Column:
    """Trim leading and trailing Unicode spaces. A string of only spaces becomes empty, not null.

    ASCII strings take a fast path: their only space is U+0020, which Spark trims several times
    faster.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def is_padded(*columns: str) -> Column:
    """Check whether any of the columns has leading or trailing spaces. Never returns null."""
    has_padding = F.lit(False)
    for name in columns:
        has_padding |= ~trim_spaces(name).eqNullSafe(F.col(name))
    return has_padding
