"""Numeric column expressions: repair of dirty number text, money rounding
and exactly rounded ratios.

Every function maps Columns to a Column and stays inside Spark's built-in
expressions, so the work runs JVM-side inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole text that is a plain decimal or scientific number. \A and \z anchor
# the full text: Java's $ would also accept a trailing newline.
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A lost exponent marker: '4.6-05' means 4.6e-05.
BROKEN_EXPONENT = r"([0-9])-([0-9]+)\z"
# The same, for percentages: '4.6-05%' means 4.6e-05.
BROKEN_EXPONENT_PERCENT = r"([0-9])-([0-9]+)%?\z"
# Characters removed by the last repair attempt.
NON_NUMBER_CHARS = r"[^0-9eE.+-]"

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

_INF = float("inf")


def _as_text(col: Column) -> Column:
    return col.cast("string")


def _first(candidates: list[Column], condition: Callable[[Column], Column]) -> Column:
    """The first of the values that meets the condition, or NULL.

    Spark keeps this higher-order function, and the projection it stands in,
    out of whole-stage code generation. Several repairs of numbers would make
    the generated method longer than the 8,000 bytes up to which the JVM
    compiles one, and interpreted code would read every line."""
    return F.get(F.filter(F.array(*candidates), condition), F.lit(0))


def _repair(col: Column, exponent_pattern: str) -> Column:
    text = _as_text(col)
    exponent_fixed = F.regexp_replace(text, exponent_pattern, "$1e-$2")
    stripped = F.regexp_replace(text, NON_NUMBER_CHARS, "")
    # Most texts are numbers as they are, and need no repair.
    number = F.when(text.rlike(NUMBER_PATTERN), text).otherwise(
        _first([exponent_fixed, stripped], lambda candidate: candidate.rlike(NUMBER_PATTERN)))
    # The pattern admits infinities through huge exponents.
    return _first([number.cast("double")], lambda value: F.abs(value) < F.lit(_INF))


def repair_number(col: Column) -> Column:
    """Repair price or total text into a double.

    Tries, each from the original text: the text itself, the text with a
    final '<digit>-<digits>' read as a negative exponent, and the text with
    every character outside 0-9, e, E, '.', '+', '-' removed. The first that
    is a whole number wins; otherwise NULL. '$1,234.50' gives 1234.5,
    '1299-02' gives 12.99, 'free' gives NULL.
    """
    return _repair(col, BROKEN_EXPONENT)


def repair_percent(col: Column) -> Column:
    """As repair_number, also accepting '%' after a broken exponent.

    Values stay in percentage points: '12%' is 12.0 and '4.6-05%' is 4.6e-05.
    """
    return _repair(col, BROKEN_EXPONENT_PERCENT)


def is_unrepairable(col: Column, percent: bool = False) -> Column:
    """True when the text is present but its repair gives NULL."""
    repaired = repair_percent(col) if percent else repair_number(col)
    return col.isNotNull() & repaired.isNull()


def round_money(col: Column) -> Column:
    """Round a double to cents, half away from zero, from its shortest
    decimal form (1.005 gives 1.01)."""
    return col.cast(MONEY)


def round_half_even_int(col: Column) -> Column:
    """Round a number to an integer with ties to even (2.5 gives 2)."""
    return F.bround(col, 0).cast("int")


def round_ratio(numerator: Column, denominator: Column, scale: int,
                factor: int = 1, result_type: str = MONEY) -> Column:
    """factor * numerator / denominator rounded half away from zero.

    NULL when either side is NULL or the denominator is zero. Operands are
    narrowed to decimal(20,2) so that Spark keeps at least fourteen
    fractional digits in the quotient; rounding that quotient again cannot
    cross a half-way point unless the denominator exceeds 1e10.
    """
    num = numerator.cast("decimal(20,2)")
    den = denominator.cast("decimal(20,2)")
    if factor != 1:
        num = num * F.lit(factor).cast(f"decimal({len(str(factor))},0)")
    quotient = F.when(den != 0, num / den)
    return F.round(quotient, scale).cast(result_type)


def round_mean(total: Column, count: Column, scale: int = 2,
               result_type: str = MONEY) -> Column:
    """A mean from a decimal sum and a row count, rounded half away from
    zero; NULL when nothing was counted."""
    return round_ratio(total, count, scale, result_type=result_type)
