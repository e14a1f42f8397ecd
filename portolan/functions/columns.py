"""Column expressions used by the jobs.

Every function returns a Spark ``Column`` built from native expressions, so
it stays inside whole-stage code generation. Casts and divisions use the
``try_`` forms: with ANSI mode on, a bad value becomes NULL instead of
failing a long job on one malformed record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day numbers in the admission records count from this date.
DAY_ZERO = "1960-01-01"

# A plain decimal number with optional sign, fraction and exponent and optional
# surrounding white space. 'NaN' and 'Infinity' are not numbers.
# Spark's own cast also accepts forms such as "12d"; this pattern rejects them.
NUMBER_PATTERN = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Truncate a number to a 32-bit integer; NULL when missing or out of range."""
    return _col(c).try_cast("int")


def to_long(c: Column | str) -> Column:
    """Truncate a number to a 64-bit integer; NULL when missing or out of range."""
    return _col(c).try_cast("bigint")


def whole_number_text(c: Column | str) -> Column:
    """Write a numeric code as whole-number text, so 582.0 becomes '582'.

    A direct cast of a double to text would give '582.0', which does not
    match the codebook keys.
    """
    return _col(c).try_cast("bigint").cast("string")


def parse_number(c: Column | str) -> Column:
    """Read text as a double; NULL when missing or not a number.

    Surrounding white space is ignored.
    """
    col = _col(c)
    return F.when(col.rlike(NUMBER_PATTERN), F.trim(col).try_cast("double"))


def last_token(c: Column | str, sep: str) -> Column:
    """Text after the last separator, or the whole text without one ('US-U-A' gives 'A')."""
    return F.substring_index(_col(c), sep, -1)


def first_token(c: Column | str, sep: str) -> Column:
    """Text before the first separator, or the whole text without one."""
    return F.substring_index(_col(c), sep, 1)


def percent_of(part: Column | str, total: Column | str) -> Column:
    """(part / total) * 100, NULL when the total is 0 or missing."""
    return F.try_divide(_col(part), _col(total)) * F.lit(100.0)


# Characters counted as white space when deciding that text is blank.
WHITE_SPACE = " \t\n\r\f\v"


def blank_to_null(c: Column | str) -> Column:
    """Empty or white-space-only text becomes NULL; other text is unchanged."""
    col = _col(c)
    return F.when(F.btrim(col, F.lit(WHITE_SPACE)) != F.lit(""), col)


def nan_to_null(c: Column | str) -> Column:
    """A floating NaN becomes NULL; other values are unchanged."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def day_number_to_date(c: Column | str) -> Column:
    """Day number counted from 1960-01-01 to a date (20545 is 2016-04-01)."""
    return F.date_add(F.lit(DAY_ZERO).cast("date"), _col(c).try_cast("int"))


def text_date(c: Column | str, pattern: str) -> Column:
    """Parse text such as '20160423' (pattern 'yyyyMMdd'); NULL when unreadable."""
    col = _col(c)
    digits = len(pattern)
    return F.when(col.rlike(rf"^\d{{{digits}}}$"), F.try_to_date(col, pattern))
