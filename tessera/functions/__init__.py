"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so
it runs inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that text parsers strip from lines and fields: space, tab, CR.
WHITE_SPACE = " \t\r"

WHOLE_NUMBER = r"^[0-9]+\z"
SIGNED_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
SIGNED_INTEGER_TOKEN = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
HEADER_LINE = r"^[0-9]+:\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_ws(col: Column) -> Column:
    """Trim spaces, tabs and carriage returns from both ends."""
    return F.trim(col, F.lit(WHITE_SPACE))


def parse_long(text: Column, pattern: str = WHOLE_NUMBER) -> Column:
    """Text to 64-bit integer when it matches ``pattern``; null otherwise
    (also null when the number does not fit in 64 bits)."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Plain decimal text such as ``3`` or ``-3.5`` to double; null otherwise."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; null when malformed or not a real day."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def field(parts: Column, k: int) -> Column:
    """Field ``k`` (0-based) of a split array, null when it is missing."""
    return F.get(parts, k)


def truncated_mean(total: Column, count: Column, digits: int = 1) -> Column:
    """Mean of integers truncated toward zero at ``digits`` decimals, exactly.

    The whole part and the remainder are divided as 64-bit integers, so only
    the remainder is scaled and no sum is too large. ``23/20`` at two digits
    is 1.15 and ``-5/3`` at one digit is -1.6.
    """
    scale = F.lit(10 ** digits)
    num, den = total.cast("bigint"), count.cast("bigint")
    whole, part = F.call_function("div", num, den), F.call_function("div", num % den * scale, den)
    return (whole.cast("decimal(20,0)") * scale + part).cast("double") / scale.cast("double")


def floored_mean(mean: Column, digits: int = 1) -> Column:
    """Floating-point mean rounded down at ``digits`` decimals."""
    scale = float(10 ** digits)
    return F.floor(mean * F.lit(scale)) / F.lit(scale)


def text_cut_after_first_decimal(number_text: Column) -> Column:
    """Cut a number's text right after the first digit after the point.

    Texts with an exponent are written out first, so ``5.0E-4`` gives ``0.0``.
    """
    number = number_text.cast("double")
    plain = (F.when(~number_text.contains("E"), number_text)
             .when(F.abs(number) < 1, F.when(number < 0, "-0.0").otherwise("0.0"))
             .otherwise(number_text.cast("decimal(38,10)").cast("string")))
    dot = F.instr(plain, ".")
    return F.when(dot > 0, F.substring(plain, F.lit(1), dot + 1)).otherwise(plain)


def is_half_star(rating: Column) -> Column:
    """True for a multiple of 0.5 from 0.5 to 5 inclusive (never null)."""
    doubled = rating * F.lit(2.0)
    return F.coalesce(
        rating.isNotNull() & (rating >= 0.5) & (rating <= 5.0)
        & (doubled == F.floor(doubled)),
        F.lit(False))


def normalize_channel(source: Column) -> Column:
    """Channel text trimmed of white space and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(source, r"^\s+|\s+$", ""))


def thousandths(v: Column) -> Column:
    """A value with at most three decimals as an exact 64-bit count of 1/1000."""
    return F.round(v * F.lit(1000.0)).cast("bigint")


def from_thousandths(n: Column) -> Column:
    return n.cast("double") / F.lit(1000.0)


def fixed3_cell(x: Column) -> Column:
    """``<TAB>%.3f`` of a value, printing zero as 0.000 (never -0.000)."""
    return F.format_string("\t%.3f", F.when(x == 0, F.lit(0.0)).otherwise(x))


def record_text(cols: list[Column], sep: str = " ", brackets: bool = False) -> Column:
    """One result line: the values joined by ``sep``, missing ones empty, in round brackets if asked for."""
    line = F.concat_ws(sep, *(F.coalesce(c.cast("string"), F.lit("")) for c in cols))
    return F.concat(F.lit("("), line, F.lit(")")) if brackets else line
