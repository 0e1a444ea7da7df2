"""Expressions and subqueries shared by the DuckDB SQL versions of the queries."""

from rooftally.functions.cells import NULL_TOKENS_SQL
from rooftally.plans.extraction import CHALLENGE_MARKERS


def text(column: str) -> str:
    """Build a SQL expression that replaces null tokens in `column` with null."""
    return f"(CASE WHEN {column} NOT IN ({NULL_TOKENS_SQL}) THEN {column} END)"


def number(column: str) -> str:
    """Build a SQL expression that parses `column` as a finite double, or null if it is invalid."""
    cast_expr = f"try_cast(trim({column}, ' ') AS double)"
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"(CASE WHEN regexp_full_match({column}, '{number_pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END)"


IS_FAILED_FETCH = "(coalesce(html, '') = '')"
IS_USABLE_FETCH = f"(NOT {IS_FAILED_FETCH} AND NOT regexp_matches(html, '{'|'.join(CHALLENGE_MARKERS)}'))"

# CTEs that deduplicate listings by property key (keeping the first), validate them and drop IQR outliers on unit price.
CLEANING_CTES = f"""
keyed AS (
    SELECT row_id, source_file, {text("property_type")} AS property_type, {text("district")} AS district,
           {number("price")} AS price, {number("area")} AS area
    FROM raw_listings
),
first_ads AS (
    SELECT * FROM keyed QUALIFY row_id = min(row_id) OVER (PARTITION BY property_type, district, price, area)
),
valid AS (
    SELECT *, price * 1e6 / area AS unit_price FROM first_ads
    WHERE property_type IS NOT NULL AND district IS NOT NULL
      AND area BETWEEN 5 AND 1000 AND price BETWEEN 100 AND 500000
),
fences AS (
    SELECT quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM valid
),
kept AS (
    SELECT * FROM valid
    WHERE unit_price BETWEEN (SELECT lower_bound FROM fences) AND (SELECT upper_bound FROM fences)
)"""
