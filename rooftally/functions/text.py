"""Unicode-aware text expressions. Whitespace includes the non-breaking space, which `trim` does not remove."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

# Regex fragments: a maximal run of digits, commas and periods, and the contents of a word character class.
NUMERIC_TOKEN_PATTERN = r"(?<![0-9.,])[0-9.,]++"
WORD_CHARACTERS = r"\p{L}\p{N}_"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def matches(text: Column, pattern: str) -> Column:
    """Return whether `pattern` matches anywhere in the text."""
    return text.rlike(f"(?U){pattern}")


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match of `pattern`, or null if there is no match."""
    return get(array_remove(array(regexp_extract(text, f"(?U){pattern}", 1)), ""), 0)


def without(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of the given substrings."""
    return reduce(lambda acc, substring: replace(acc, lit(substring)), substrings, text)


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any of the keywords, ignoring word boundaries."""
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs. Chain `otherwise` to set a default."""
    (condition, value), *remaining_cases = cases
    return reduce(
        lambda acc, case: acc.when(*case), remaining_cases, when(condition, value)
    )


def classify_by_keywords(
    text: Column, keywords_by_label: Mapping[str, Iterable[str]]
) -> Column:
    """Return the first label, in mapping order, with a keyword in the text, or null if none matches."""
    return case_when(
        (contains_any(text, keywords), label)
        for label, keywords in keywords_by_label.items()
    )


def format_time(timestamp: Column) -> Column:
    """Format a `timestamp_ntz` as yyyy-MM-dd HH:mm:ss, avoiding the session time zone conversion in `date_format`."""
    return substring_index(timestamp.cast("string"), ".", 1)
