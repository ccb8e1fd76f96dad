"""String helpers built from Spark's JVM-side functions (no Python UDFs).

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return. The helpers trim with that character set
(a plain scan, no regular expression); only the number check uses a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space characters: space, tab, LF, VT, FF, CR.
WHITESPACE = r"[ \t\n\x0B\f\r]"
WHITESPACE_CHARS = " \t\n\x0b\f\r"
# A decimal number with an optional sign: 12, -3, +4.5, 7., .5
# \z is the very end; $ would also match before a trailing line terminator.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# An optionally signed run of digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c: Column | str) -> Column:
    """True when the string holds a character other than white space."""
    return F.length(strip_ws(c)) > 0


def strip_leading_ws(c: Column | str) -> Column:
    return F.ltrim(_col(c), F.lit(WHITESPACE_CHARS))


def strip_ws(c: Column | str) -> Column:
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def read_number(c: Column | str) -> Column:
    """The piece as a double when, stripped of white space, it is a decimal
    number with an optional sign; NULL otherwise (``NA``, ``4O``, ``-``, empty)."""
    stripped = strip_ws(c)
    return F.when(stripped.rlike(DECIMAL_NUMBER), stripped.try_cast("double"))


def is_number(c: Column | str) -> Column:
    """True when the piece is a readable decimal number (NULL pieces are not)."""
    return F.coalesce(strip_ws(c).rlike(DECIMAL_NUMBER), F.lit(False))
