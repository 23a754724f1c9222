"""Parsing and rounding of figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennant.functions.text import strip_text

# A plain decimal with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_text(c: Column, remove_commas: bool = True) -> Column:
    """The text a figure is read from: commas removed, whitespace stripped."""
    if remove_commas:
        c = F.translate(c, ",", "")
    return strip_text(c)


def parse_number(c: Column, remove_commas: bool = True) -> Column:
    """Read text as a double; null for anything that is not a plain decimal.

    ``1,234`` reads 1234 (unless ``remove_commas`` is false), ``.312`` reads
    0.312, ``240.0`` reads 240.  ``NaN``, ``inf``, ``1d`` and ``--`` are null
    because the pattern admits digits only.
    """
    t = number_text(c, remove_commas)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def settled(c: Column) -> Column:
    """A computed double without the last digits, which depend on the order of summing.

    What lies halfway between two rounded values then always rounds the same way.
    """
    return F.round(c, 9)


def settled_mean(c: Column) -> Column:
    """Mean of a double column, ready to be rounded to a few places."""
    return settled(F.avg(c))


def round_half_away(c: Column, places: int) -> Column:
    """Round a decimal (or double) to ``places`` with halves away from zero."""
    return F.round(c, places).cast("double")


def round_half_even(c: Column, places: int) -> Column:
    """Round a decimal (or double) to ``places`` with halves to even."""
    return F.bround(c, places).cast("double")


def whole_digits(v: Column) -> Column:
    """The whole part of a number as digits (toward zero), for any magnitude."""
    return F.format_string("%.0f", v - v % 1)


def whole_or_three_places(v: Column) -> Column:
    """Display text: whole numbers as bare digits, others with three decimals."""
    return (F.when(v.isNull(), F.lit(None))
            .when(v % 1 == 0, whole_digits(v))
            .otherwise(F.format_string("%.3f", F.bround(v, 3))))
