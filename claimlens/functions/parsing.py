"""Lenient parsing of text fields into numbers, built from Spark's own expressions.

Every function here returns a Column, so the work stays in the JVM inside
whole-stage code generation, and the result does not depend on whether the
session runs with ANSI mode on or off (``try_cast`` never throws).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), and an optional exponent. Nothing else: no spaces, thousands
# separators, currency signs, 'NaN' or 'Infinity'. Patterns end with \z, the
# absolute end, since $ would also match before a final line terminator.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer as CSV type inference sees it: an optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_integer(c: Column | str) -> Column:
    """First run of ASCII digits in a text, as an INT.

    ``'= 23.0'`` gives 23, ``'23-33'`` 23, ``'1,023'`` 1, ``'-23'`` 23. A text
    with no digit, or whose first run does not fit in 32 bits, gives NULL.
    """
    return F.regexp_extract(_col(c), r"[0-9]+", 0).try_cast("int")


def decimal_or_null(c: Column | str) -> Column:
    """A text read as a DOUBLE after removing surrounding spaces; NULL unless it
    is a plain decimal number (so ``'x'``, ``''``, ``'1,204'`` and ``'$12.50'``
    give NULL)."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def is_malformed_number(c: Column | str) -> Column:
    """True for a non-NULL text that does not read as a decimal number."""
    col = _col(c)
    return col.isNotNull() & ~F.trim(col).rlike(DECIMAL_PATTERN)


def plain_decimal_text(c: Column | str) -> Column:
    """A DOUBLE written as a plain decimal text, never in exponent form.

    Spark writes a double the way Java does: ``54.5``, ``12.0``, but
    ``1.0E7`` or ``1.0E-4`` outside [1e-3, 1e7). Those are rewritten by moving
    the decimal point, so the text always reads back as the same double.
    """
    text = _col(c).cast("string")
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.substring_index(text, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    unsigned = F.regexp_replace(mantissa, "^-", "")
    # Java's exponent form always has one digit before the point.
    digits = F.regexp_replace(unsigned, r"\.", "")
    n_digits = F.length(digits)
    int_len = exponent + F.lit(1)
    large = F.when(
        n_digits <= int_len,
        F.concat(digits, F.repeat(F.lit("0"), int_len - n_digits), F.lit(".0")),
    ).otherwise(
        F.concat(F.substr(digits, F.lit(1), int_len), F.lit("."), F.substr(digits, int_len + F.lit(1)))
    )
    trimmed_digits = F.regexp_replace(digits, "0+$", "")
    small = F.concat(
        F.lit("0."),
        F.repeat(F.lit("0"), -exponent - F.lit(1)),
        F.when(trimmed_digits == "", F.lit("0")).otherwise(trimmed_digits),
    )
    plain = F.when(exponent >= 0, large).otherwise(small)
    signed = F.when(negative, F.concat(F.lit("-"), plain)).otherwise(plain)
    return F.when(text.contains("E"), signed).otherwise(text)
