"""DuckDB SQL reference implementations of the crawl queries that need no HTML parsing."""

from rooftally.queries.shared_sql import IS_FAILED_FETCH, IS_USABLE_FETCH, text

_IS_JSON_OBJECT = (
    "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"
)
_LATEST_STATES = f"""
SELECT target_id, save_id, body ->> 'saved_at' AS saved_at,
       list_distinct(body ->> '$.seen_urls[*]') AS seen, list_distinct(body ->> '$.remaining_queue[*]') AS queued
FROM (
    SELECT target_id, max(save_id) AS save_id, arg_max(body, save_id) AS body
    FROM crawl_progress WHERE {_IS_JSON_OBJECT} GROUP BY target_id
)
"""

SEARCH_PAGE_URLS = """
SELECT target_id, page_no, portal,
       CASE WHEN page_no = 1 THEN concat(base_url, query_string)
            WHEN portal = 'lotus'
                THEN concat(regexp_replace(rtrim(base_url, '/'), '/p[0-9]+$', ''), '/p', page_no, query_string)
            WHEN portal = 'bamboo' THEN concat(base_url, '?cp=', page_no)
            WHEN portal = 'mango' THEN concat(base_url, 'page-', page_no, '/')
            WHEN portal = 'palm' THEN replace(base_url, '.html', concat('/trang--', page_no, '.html'))
            ELSE base_url END AS page_url
FROM (SELECT *, unnest(generate_series(start_page, max_pages))::int AS page_no FROM crawl_targets)
"""

PENDING_SEARCH_PAGES = f"""
SELECT target_id, page_no, page_url, count(DISTINCT fetch_id) AS attempts
FROM ({SEARCH_PAGE_URLS}) LEFT JOIN search_pages ON url = page_url
GROUP BY target_id, page_no, page_url HAVING NOT bool_or({IS_USABLE_FETCH})
"""

FETCH_OUTCOME_REPORT = f"""
SELECT page_kind, portal, count(*) AS fetches, count(*) FILTER ({IS_FAILED_FETCH}) AS failed,
       count(*) FILTER (NOT {IS_FAILED_FETCH} AND NOT {IS_USABLE_FETCH}) AS blocked, count(*) FILTER ({IS_USABLE_FETCH}) AS usable,
       count(DISTINCT url) - count(DISTINCT url) FILTER ({IS_USABLE_FETCH}) AS urls_lost
FROM (SELECT 'search' AS page_kind, * FROM search_pages UNION SELECT 'detail', * FROM detail_pages)
GROUP BY page_kind, portal
"""

LATEST_CRAWL_STATE = f"""
SELECT target_id, save_id, saved_at, coalesce(len(seen), 0) AS n_seen, coalesce(len(queued), 0) AS n_queued,
       coalesce(len(queued) - len(list_intersect(queued, seen)), 0) AS n_pending, invalid_saves
FROM (SELECT target_id, count(*) FILTER (NOT ({_IS_JSON_OBJECT})) AS invalid_saves FROM crawl_progress GROUP BY target_id)
LEFT JOIN ({_LATEST_STATES}) USING (target_id)
"""

VISITED_URLS = f"""
SELECT url, bool_or(place = 1) AS in_store, bool_or(place = 2) AS in_snapshot, bool_or(place = 3) AS in_progress
FROM (
    SELECT {text("url")} AS url, 1 AS place FROM raw_listings
    UNION ALL SELECT nullif(url, ''), 2 FROM saved_listings
    UNION ALL SELECT unnest(seen), 3 FROM ({_LATEST_STATES})
) WHERE url IS NOT NULL GROUP BY url
"""

MERGE_TARGET_SNAPSHOTS = """
SELECT * REPLACE (coalesce(price_per_m2, round_even(price / nullif(area, 0), 4)) AS price_per_m2)
FROM saved_listings QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY target_id, row_id) = 1
"""

EXPORT_LISTINGS_JSON = "SELECT * EXCLUDE target_id FROM saved_listings"
