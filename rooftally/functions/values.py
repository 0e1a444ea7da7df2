"""Parse numbers, prices and boolean flags from Vietnamese listing text.

The rules are deliberately naive to keep new extractions consistent with previously stored listings:
`75 m2` parses as 752, `1 tỷ 200 triệu` as 1000 and `không có` as true.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
    try_divide,
    when,
)

from rooftally.functions.arrays import bind
from rooftally.functions.text import contains_any

# Keywords for parsing boolean listing attributes.
YES_WORDS = ("có", "co ", "yes", "✓", "x")
NO_WORDS = ("không", "khong", "no")

_NUMERIC_TOKEN_PATTERN = r"(?U)(?<![0-9.])([0-9.]++)"


def parse_number(text: Column) -> Column:
    """Parse all digits and decimal separators (comma or period) in the text as one double; null if invalid."""
    return regexp_replace(translate(text, ",", "."), "[^0-9.]+", "").try_cast("double")


def parse_integer(text: Column) -> Column:
    """Truncate the result of `parse_number` to an int, or return null if it overflows 32 bits."""
    return parse_number(text).try_cast("int")


def parse_flag(text: Column) -> Column:
    """Return true if the text contains any of `YES_WORDS`, else false if it contains any of `NO_WORDS`, else null."""
    return bind(
        lower(text),
        lambda lowered: when(contains_any(lowered, YES_WORDS), True).when(
            contains_any(lowered, NO_WORDS), False
        ),
    )


def parse_price(text: Column) -> Column:
    """Parse a price in million VND from the first amount in billions, else in millions, else the first number."""

    def to_millions(normalized: Column) -> Column:
        billions, millions, unitless = (
            regexp_extract(normalized, _NUMERIC_TOKEN_PATTERN + unit, 1)
            for unit in (r"\s*t[ỷy]", r"\s*triệu", "")
        )
        # An exponent shifts the decimal point exactly; floating-point multiplication could change how ties round.
        scaled = concat(billions, lit("e3"))
        return (
            when(~billions.isin("", "."), bround(scaled.try_cast("double"), 1))
            .when(~millions.isin("", "."), bround(millions.try_cast("double"), 1))
            .otherwise(unitless.try_cast("double"))
        )

    return bind(translate(lower(text), ",", "."), to_millions)


def price_per_m2(price: Column, area: Column) -> Column:
    """Return price divided by area, rounded to four decimal places, or null if the area is 0."""
    return bround(try_divide(price, area), 4)
