"""DuckDB SQL reference implementations of the cleaning queries."""

from rooftally.plans.cleaning import (
    DEFAULTED_BOOLEAN_COLUMNS,
    DEFAULTED_NUMERIC_COLUMNS,
    DEFAULTED_STRING_COLUMNS,
)
from rooftally.queries.shared_sql import CLEANING_CTES, number, text
from rooftally.schema import LISTING_FIELDS, LISTING_TYPES, MODEL_INPUT_TYPES


def _cast_sql(column: str, dtype: str) -> str:
    return {
        "string": text(column),
        "double": number(column),
        "int": f"try_cast(trunc({number(column)}) AS int)",
        "boolean": f"(CASE lower({column}) WHEN 'true' THEN true WHEN 'false' THEN false END)",
    }[dtype]


_ALL_TEXT_COLUMNS = ", ".join(text(name) for name in LISTING_FIELDS)
_BAD_CELL_COUNT = " + ".join(
    f"({text(f'r.{name}')} IS NOT NULL AND {_cast_sql(f'r.{name}', dtype)} IS NULL)::int"
    for name, dtype in LISTING_TYPES.items()
)

LISTING_FILE_CHECKSUMS = "SELECT file_name, strlen(content) AS n_bytes, md5(content) AS checksum FROM listing_files"

CONFORM_LISTINGS = rf"""
SELECT row_id, {", ".join(f"{_cast_sql(f'r.{name}', dtype)} AS {name}" for name, dtype in LISTING_TYPES.items())},
       CASE WHEN regexp_full_match(r.post_date, '\d\d/\d\d/\d\d\d\d')
            THEN try_strptime(r.post_date, '%d/%m/%Y')::date END AS posted_on,
       CASE WHEN regexp_full_match(r.crawled_at, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(r.crawled_at, '%Y-%m-%d %H:%M:%S') END AS crawled_ts,
       {_BAD_CELL_COUNT} AS bad_cells
FROM raw_listings r
"""

DROP_REPEATED_ROWS = f"""
SELECT min(row_id) AS row_id, source_file, any_value({text("url")}) AS url, count(*) AS copies
FROM raw_listings GROUP BY source_file, {_ALL_TEXT_COLUMNS}
"""

DEDUPE_ACROSS_SOURCES = f"""
WITH {CLEANING_CTES}
SELECT min(row_id) AS row_id, arg_min(source_file, row_id) AS source_file, property_type, district, price, area,
       count(*) AS copies, count(DISTINCT source_file) AS n_files
FROM keyed GROUP BY property_type, district, price, area
"""

SOURCE_OVERLAP = f"""
WITH {CLEANING_CTES},
held AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS properties
    FROM (SELECT DISTINCT * EXCLUDE row_id FROM keyed WHERE COLUMNS(*) IS NOT NULL)
)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_properties,
       100 * count(*) / any_value(a.properties) AS share_of_a_pct
FROM held a JOIN held b USING (property_type, district, price, area)
WHERE a.source_file <> b.source_file GROUP BY ALL
"""

CLEANING_FUNNEL = f"""
WITH {CLEANING_CTES}
SELECT source_file,
       CASE WHEN row_id NOT IN (SELECT row_id FROM ({DROP_REPEATED_ROWS})) THEN 'repeated'
            WHEN row_id NOT IN (SELECT row_id FROM first_ads) THEN 'duplicate'
            WHEN property_type IS NULL OR district IS NULL OR price IS NULL OR area IS NULL THEN 'incomplete'
            WHEN row_id NOT IN (SELECT row_id FROM valid) THEN 'out_of_range'
            WHEN row_id NOT IN (SELECT row_id FROM kept) THEN 'outlier'
            ELSE 'kept' END AS outcome,
       count(*) AS n_rows
FROM keyed GROUP BY 1, 2
"""

PRICE_OUTLIER_BOUNDS = f"""
WITH {CLEANING_CTES}
SELECT (SELECT count(*) FROM valid) AS n_valid, *,
       (SELECT count(*) FROM valid WHERE unit_price < lower_bound) AS n_below,
       (SELECT count(*) FROM valid WHERE unit_price > upper_bound) AS n_above
FROM fences
"""

DISTRICT_PRICE_OUTLIERS = f"""
WITH {CLEANING_CTES},
quartiles AS (
    SELECT district, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
    FROM valid GROUP BY district
)
SELECT row_id, district, unit_price AS price_per_m2_vnd,
       q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM valid JOIN quartiles USING (district) WHERE unit_price NOT BETWEEN lower_bound AND upper_bound
"""

CLEAN_LISTINGS = f"""
WITH {CLEANING_CTES}
SELECT row_id, kept.source_file, {text("post_id")} AS post_id, {text("url")} AS url, kept.property_type,
       kept.district, kept.price * 1e6 AS price_vnd, kept.area AS area_clean,
       round_even(unit_price, 2) AS price_per_m2_clean,
       {", ".join(f"coalesce({number(name)}, 0) AS {name}" for name in DEFAULTED_NUMERIC_COLUMNS)},
       {", ".join(f"coalesce({text(name)}, 'Không rõ') AS {name}" for name in DEFAULTED_STRING_COLUMNS)},
       {", ".join(f"coalesce(lower({name}) = 'true', false) AS {name}" for name in DEFAULTED_BOOLEAN_COLUMNS)}
FROM kept JOIN raw_listings USING (row_id)
"""

SELECT_MODEL_COLUMNS = f"SELECT {', '.join(MODEL_INPUT_TYPES)} FROM ({CLEAN_LISTINGS})"
