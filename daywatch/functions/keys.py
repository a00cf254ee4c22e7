"""Entity key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+2010 HYPHEN, which some source systems emit in place of '-'.
UNICODE_HYPHEN = "‐"


def canonical_key(col: Column | str) -> Column:
    """Fold spelling variants of an identifier into one value.

    Outer white space is removed, letters are upper-cased and the Unicode hyphen
    becomes ``-``.  Text that is empty after trimming becomes NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    folded = F.upper(F.translate(trimmed, UNICODE_HYPHEN, "-"))
    return F.when(folded == F.lit(""), F.lit(None).cast("string")).otherwise(folded)
