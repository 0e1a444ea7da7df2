"""DuckDB batch queries that give the expected results of the streaming jobs that need no parsing."""

from rooftally.plans.market import CORE_FIELDS
from rooftally.queries.crawl_sql import MERGE_TARGET_SNAPSHOTS
from rooftally.queries.shared_sql import IS_USABLE_FETCH, text

STREAM_INGEST_TOTALS = f"""
SELECT portal, count(DISTINCT fetch_id) AS fetches, count(DISTINCT fetch_id) FILTER (NOT {IS_USABLE_FETCH}) AS rejected,
       count(DISTINCT url) FILTER ({IS_USABLE_FETCH}) AS ads_done
FROM detail_pages GROUP BY portal
"""

STREAM_MERGE_POSTS = f"""
SELECT row_id, target_id, post_id, url, price, area, price_per_m2 FROM ({MERGE_TARGET_SNAPSHOTS})
"""

STREAM_SOURCE_QUALITY = f"""
SELECT source_file, count(*) AS total_posts,
       {", ".join(f"100 * avg(({text(field)} IS NULL)::int) AS missing_{field}_pct" for field in CORE_FIELDS)}
FROM raw_listings GROUP BY source_file
"""
