"""DuckDB SQL equivalents of the market and source quality reports."""

from rooftally.functions.places import DISTRICTS, MERGED_DISTRICTS
from rooftally.plans.market import CORE_FIELDS
from rooftally.queries.shared_sql import CLEANING_CTES, number, text
from rooftally.schema import LISTING_FIELDS


def _district_case_sql(number_boundary: str = "") -> str:
    when_clauses = (
        f"WHEN regexp_matches(lower(address_full), '{name}{number_boundary if name[-1].isdigit() else ''}') "
        f"THEN '{MERGED_DISTRICTS.get(name, name.title())}'"
        for name in DISTRICTS
    )
    return f"CASE {' '.join(when_clauses)} END"


_PLAUSIBLE_ADS = f"""
SELECT * FROM (
    SELECT portal, address_full, {number("price")} AS price, {number("area")} AS area
    FROM raw_listings JOIN portals ON source_file = export_file
) WHERE price > 500 AND price < 30000 AND area < 300
"""

CANONICAL_DISTRICTS = f"""
SELECT row_id, {_district_case_sql()} AS district_loose, {_district_case_sql("([^0-9]|$)")} AS district_strict FROM raw_listings
"""

DISTRICT_MARKET_OVERVIEW = f"""
SELECT {_district_case_sql()} AS district, count(*) AS listings, median(price / area) AS median_price_per_m2
FROM ({_PLAUSIBLE_ADS}) WHERE area >= 20 AND district IS NOT NULL GROUP BY 1
"""

SOURCE_PRICE_COMPARISON = f"""
SELECT portal, count(*) AS listings, median(price) AS median_price, median(area) AS median_area
FROM ({_PLAUSIBLE_ADS}) GROUP BY portal
"""

SOURCE_QUALITY_REPORT = f"""
SELECT portal, count(*) AS total_posts, 100 * count({text("area")}) / count(*) AS has_area_pct,
       100 * count({text("bedrooms")}) / count(*) AS has_bedroom_pct
FROM raw_listings JOIN portals ON source_file = export_file GROUP BY portal
"""

MISSING_RATE_MATRIX = " UNION ALL ".join(f"""
    SELECT portal, '{field}' AS field, '{label}' AS field_label,
           count(row_id) - count({text(field)}) AS missing_rows,
           100 * missing_rows / greatest(count(row_id), 1) AS missing_pct
    FROM portals LEFT JOIN raw_listings ON source_file = export_file GROUP BY portal
    """ for field, label in CORE_FIELDS.items())

COLUMN_FILL_REPORT = " UNION ALL ".join(f"""
    SELECT source_file, '{field}' AS field, count(*) AS n_rows, count(*) - count({text(field)}) AS n_missing,
           n_rows - n_missing AS n_filled, 100 * n_filled / n_rows AS filled_pct
    FROM raw_listings GROUP BY source_file
    """ for field in LISTING_FIELDS)

CLEAN_DISTRICT_MEDIANS = f"""
WITH {CLEANING_CTES}
SELECT district, count(*) AS listings, median(unit_price) AS median_price_per_m2, median(area) AS median_area,
       median(price * 1e6) AS median_price_vnd,
       (row_number() OVER (ORDER BY median(unit_price) DESC, district))::int AS price_rank
FROM kept GROUP BY district
"""

DISTRICT_PRICE_HISTOGRAM = """
WITH ranges AS (
    SELECT district, if(min(price_vnd) = max(price_vnd), 5e8, 0) AS margin,
           min(price_vnd) - margin AS lo, max(price_vnd) + margin AS hi
    FROM model_listings GROUP BY district
),
counts AS (
    SELECT district, least(floor(40 * (price_vnd - lo) / (hi - lo)), 39)::int AS bin, count(*) AS listings
    FROM model_listings JOIN ranges USING (district) GROUP BY ALL
)
SELECT district, bin, (lo + (hi - lo) * bin / 40) / 1e9 AS bin_low,
       (lo + (hi - lo) * (bin + 1) / 40) / 1e9 AS bin_high, coalesce(listings, 0) AS listings
FROM (SELECT *, unnest(range(40))::int AS bin FROM ranges) LEFT JOIN counts USING (district, bin)
"""
