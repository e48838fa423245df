"""Counter text parsing.

Collectors send each counter as text.  NULL and the exact text ``null`` mean
"no value" and count as 0.  Otherwise the text, with leading and trailing
blanks removed, must be an optionally signed run of ASCII digits whose value
fits a signed 32-bit integer; anything else ('NULL', '', '7.0', '2147483648',
words) is malformed and parses to NULL so that the record can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits with optional outer blanks.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def parse_counter(text: Column) -> Column:
    """BIGINT value of a counter text; NULL when the text is malformed."""
    digits = F.trim(text)
    return (
        F.when(text.isNull() | (text == F.lit("null")), F.lit(0).cast("bigint"))
        .when(text.rlike(INTEGER_TEXT), digits.try_cast("int").cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def counter_is_malformed(text: Column) -> Column:
    """True when the text is neither empty-valued nor a valid 32-bit integer."""
    return parse_counter(text).isNull()


def bigint_or_zero(value: Column) -> Column:
    """Numeric counter as BIGINT with NULL counted as 0."""
    return F.coalesce(value.cast("bigint"), F.lit(0).cast("bigint"))
