"""DuckDB SQL reference implementations of the feature queries whose results are implementation-independent."""

from rooftally.plans.features import CATEGORIES, FEATURES, STANDARD_FEATURES

_ENCODED_COLUMNS = ", ".join(
    f"dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1 AS {name}_enc"
    for name in CATEGORIES
)

ENGINEER_FEATURES = """
SELECT listing_id, ln(1 + price_vnd) AS log_price, ln(1 + area_clean) AS log_area,
       price_vnd / (area_clean + 1) AS price_per_m2_safe, bedrooms / (area_clean + 1) AS bedroom_per_area,
       bedrooms + bathrooms AS total_rooms
FROM model_listings
"""

PRICE_TIERS = """
SELECT listing_id,
       CASE WHEN price_per_m2_clean <= edges[1] THEN 'binh_dan'
            WHEN price_per_m2_clean <= edges[2] THEN 'trung_cap'
            WHEN price_per_m2_clean <= edges[3] THEN 'cao_cap'
            ELSE 'luxury' END AS price_tier
FROM (SELECT *, (SELECT quantile_cont(price_per_m2_clean, [0.25, 0.5, 0.75]) FROM model_listings) AS edges
      FROM model_listings)
"""

LABEL_DICTIONARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, label, row_number() OVER (ORDER BY label) - 1 AS code, count(*) AS listings
    FROM (SELECT coalesce({name}, 'nan') AS label FROM model_listings JOIN ({PRICE_TIERS}) USING (listing_id))
    GROUP BY label
    """ for name in CATEGORIES)

FEATURE_MATRIX = f"""
SELECT listing_id, log_price, {", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURES)}
FROM (
    SELECT *, {_ENCODED_COLUMNS}
    FROM model_listings JOIN ({PRICE_TIERS}) USING (listing_id) JOIN ({ENGINEER_FEATURES}) USING (listing_id)
)
"""

_STANDARDIZED_COLUMNS = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}"
    for name in STANDARD_FEATURES
)
STANDARDIZE_FEATURES = (
    f"SELECT listing_id, {_STANDARDIZED_COLUMNS} FROM ({FEATURE_MATRIX})"
)

_FEATURE_VALUES_CTE = f"""
feature_values AS (
    SELECT listing_id, log_price, unnest({list(FEATURES)}) AS feature,
           unnest(generate_series(1, {len(FEATURES)}))::int AS feature_no,
           unnest([{", ".join(FEATURES)}]::double[]) AS value
    FROM ({FEATURE_MATRIX})
)"""

FEATURE_CORRELATIONS = f"""
WITH {_FEATURE_VALUES_CTE}
SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(abs(corr(a.value, b.value)), 'nan') AS abs_r
FROM feature_values a JOIN feature_values b ON a.listing_id = b.listing_id AND a.feature_no < b.feature_no
GROUP BY ALL
"""

PRUNE_COLLINEAR_FEATURES = f"""
SELECT feature, list_position({list(FEATURES)}, feature) AS feature_no, max(abs_r) AS max_abs_r,
       coalesce(max(abs_r) > 0.85, false) AS dropped
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN ({FEATURE_CORRELATIONS}) ON feature = feature_b
GROUP BY feature
"""

BINNED_MUTUAL_INFORMATION = f"""
WITH {_FEATURE_VALUES_CTE},
binned AS (
    SELECT feature, count(*) OVER (PARTITION BY feature) AS n,
           32 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1) // n AS x,
           32 * (rank() OVER (PARTITION BY feature ORDER BY log_price) - 1) // n AS y
    FROM feature_values
),
pairs AS (
    SELECT *, sum(nxy) OVER (PARTITION BY feature, x) AS nx, sum(nxy) OVER (PARTITION BY feature, y) AS ny
    FROM (SELECT feature, n, x, y, count(*) AS nxy FROM binned GROUP BY ALL)
)
SELECT feature, mi_score, (row_number() OVER (ORDER BY mi_score DESC, feature))::int AS mi_rank,
       mi_rank <= 10 AS selected
FROM (SELECT feature, sum(nxy / n * ln(nxy * n / (nx * ny))) AS mi_score FROM pairs GROUP BY feature)
"""
