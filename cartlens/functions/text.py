"""Column expressions for cleaning key text and building display labels.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping keys: the characters that
# Python's str.isspace() accepts (ASCII controls \t \n \v \f \r and \x1c-\x1f, the
# space, NEL, the no-break space, the Ogham space mark, the en/em space block
# U+2000-U+200A, the line and paragraph separators, the narrow no-break space, the
# medium mathematical space and the ideographic space).
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# Texts that mean "missing" once a key has been stripped; compared exactly.
MISSING_KEY_TOKENS = ("", "nan", "None")

# A plain decimal numeral: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def ustrip(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(UNICODE_WHITESPACE))


def clean_key(c: Column | str) -> Column:
    """Stripped key text, or null when it is null, empty, 'nan' or 'None'."""
    s = ustrip(c)
    return F.when(s.isin(*MISSING_KEY_TOKENS), F.lit(None).cast("string")).otherwise(s)


def parse_plain_number(c: Column | str) -> Column:
    """The value of a plain decimal numeral after stripping, else null.

    '$3.75', '1,250.00', '2d', 'N/A', 'NaN' and 'inf' are not plain numerals.
    """
    s = ustrip(F.col(c) if isinstance(c, str) else c)
    return F.when(s.rlike(PLAIN_NUMBER_PATTERN), s.try_cast("double"))


def measure_or_one(c: Column | str) -> Column:
    """A numeric measure with null and NaN replaced by 1.0; zero and negatives stay."""
    v = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(1.0)).otherwise(v)


def text_measure_or_one(c: Column | str) -> Column:
    """Parse a measure written as text; unreadable text becomes 1.0."""
    return F.coalesce(parse_plain_number(c), F.lit(1.0))


def itemset_label(items: Column | str) -> Column:
    """Items sorted by code point and joined with ', '."""
    arr = F.col(items) if isinstance(items, str) else items
    return F.array_join(F.array_sort(arr), ", ")
