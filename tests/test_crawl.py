"""Check the crawl queries against reference code that iterates over targets, pages and links."""

import json
from collections import Counter, defaultdict
from contextlib import suppress

from pyspark.sql.functions import col, format_string

from rooftally.plans.crawl import sample_queue
from rooftally.queries import crawl
from rooftally.queries.crawl_sql import SEARCH_PAGE_URLS
from tests.support import slow_pages
from tests.support.compare import assert_rows_equal, load, rows, run_sql


def _get_stored_urls(tables):
    return {row["url"] for row in load(tables, "raw_listings")}


def _get_lotus_targets(tables):
    return {
        row["target_id"]: row["target_name"]
        for row in load(tables, "crawl_targets")
        if row["portal"] == "lotus"
    }


def _group_pages_by_target(tables, first_page_expr="start_page"):
    """Map each target to its pages in order, where a page is a list with one link set per usable fetch."""
    link_sets_by_url = defaultdict(list)
    pages = defaultdict(list)
    for fetch in slow_pages.result_pages(tables):
        link_sets_by_url[fetch["url"]].append(fetch["links"])
    for page in run_sql(
        tables,
        SEARCH_PAGE_URLS.replace("start_page", first_page_expr) + " ORDER BY page_no",
    ):
        pages[page["target_id"]].append(link_sets_by_url[page["page_url"]])
    return pages


def _collect_links(pages):
    return {url for fetches in pages for links in fetches for url in links}


def _get_crawl_states(tables):
    states = defaultdict(lambda: (set(), set()))
    for checkpoint in sorted(
        load(tables, "crawl_progress"), key=lambda row: row["save_id"]
    ):
        with suppress(ValueError, AttributeError):
            body = json.loads(checkpoint["body"])
            states[checkpoint["target_id"]] = set(body.get("seen_urls") or ()), set(
                body.get("remaining_queue") or ()
            )
    return states


def _get_discovered_urls(tables):
    pages = _group_pages_by_target(tables, "1")
    states = _get_crawl_states(tables)
    queues = defaultdict(dict)
    for target in _get_lotus_targets(tables):
        for page_no, fetches in enumerate(pages[target], 1):
            new_urls = (
                fetches and fetches[0] - states[target][0] - queues[target].keys()
            )
            if not new_urls:
                break
            queues[target] |= dict.fromkeys(new_urls, page_no)
    return queues


def _get_unseen_listings(tables):
    stored_urls = _get_stored_urls(tables)
    fetches_by_url = defaultdict(list)
    for fetch in slow_pages.result_pages(tables):
        for url in fetch["links"] - stored_urls:
            fetches_by_url[url].append(fetch)
    return fetches_by_url


def test_listing_links(spark, tables):
    expected = [
        {**fetch, "listing_url": url}
        for fetch in slow_pages.result_pages(tables)
        for url in fetch["links"]
    ]
    assert_rows_equal(crawl.listing_links(spark, tables), expected)


def test_unseen_urls(spark, tables):
    expected = [
        {
            **fetches[0],
            "listing_url": url,
            "sightings": len(fetches),
            "first_fetch_id": fetches[0]["fetch_id"],
        }
        for url, fetches in _get_unseen_listings(tables).items()
    ]
    assert_rows_equal(crawl.unseen_listing_urls(spark, tables), expected)


def test_queue_is_sampled_from_unseen_urls(spark, tables):
    queue = rows(crawl.sample_crawl_queue(spark, tables))
    unseen = _get_unseen_listings(tables)
    assert sorted(row["queue_position"] for row in queue) == list(
        range(1, min(100, len(unseen)) + 1)
    )
    assert len({row["listing_url"] for row in queue} & unseen.keys()) == len(queue)


def test_queue_sampling_is_deterministic_and_uniform(spark):
    links_df = spark.range(4000).select(
        format_string("site%d/%d", col("id") % 4, "id").alias("listing_url")
    )
    queue = rows(sample_queue(links_df, 800))
    assert_rows_equal(sample_queue(links_df.repartition(5), 800), queue)
    assert all(
        160 < count < 240
        for count in Counter(row["listing_url"][:5] for row in queue).values()
    )


def test_queue_discovery(spark, tables):
    expected = [
        {"target_id": target, "listing_url": url, "page_no": page_no}
        for target, queue in _get_discovered_urls(tables).items()
        for url, page_no in queue.items()
    ]
    assert_rows_equal(crawl.discover_crawl_queue(spark, tables), expected)


def test_crawl_coverage(spark, tables):
    pages_by_target = _group_pages_by_target(tables)
    stored = _get_stored_urls(tables)
    fetched = {row["url"] for row in slow_pages.usable_fetches(tables, "detail_pages")}
    expected = []
    for target in load(tables, "crawl_targets"):
        pages = pages_by_target[target["target_id"]]
        links = _collect_links(pages)
        url_sets = {
            "found": links,
            "stored": links & stored,
            "ready": links - stored & fetched,
        }
        counts = {
            f"links_{name}": len(urls)
            for name, urls in {**url_sets, "waiting": links - stored - fetched}.items()
        }
        expected.append(
            {
                **target,
                **counts,
                "pages_planned": len(pages),
                "pages_fetched": sum(map(bool, pages)),
            }
        )
    assert_rows_equal(crawl.target_crawl_coverage(spark, tables), expected)


def test_ingestion(spark, tables):
    new_urls = set().union(
        *map(_collect_links, _group_pages_by_target(tables).values())
    ) - _get_stored_urls(tables)
    expected = [
        row
        for url, row in slow_pages.get_earliest_listings(tables).items()
        if url in new_urls
    ]
    assert_rows_equal(crawl.ingest_all_portals(spark, tables), expected)


def test_snapshot_refresh(spark, tables):
    targets = _get_lotus_targets(tables)
    pages = _group_pages_by_target(tables)
    listings = slow_pages.get_earliest_listings(tables, "lotus")
    existing_rows = [
        {**row, "is_new": False}
        for row in load(tables, "saved_listings")
        if row["target_id"] in targets
    ]
    existing_keys = {(row["target_id"], row["url"]) for row in existing_rows}
    new_rows = [
        {**listings[url], "target_id": target, "source": name, "is_new": True}
        for target, name in targets.items()
        for url in _collect_links(pages[target])
        if url in listings and (target, url) not in existing_keys
    ]
    assert_rows_equal(
        crawl.refresh_target_snapshots(spark, tables), existing_rows + new_rows
    )


def test_resumed_crawls(spark, tables):
    states = _get_crawl_states(tables)
    discovered = _get_discovered_urls(tables)
    listings = slow_pages.get_earliest_listings(tables, "lotus")
    expected = [
        {
            **listings.get(url, {}),
            "target_id": target,
            "url": url,
            "status": "saved" if url in listings else "failed",
        }
        for target in _get_lotus_targets(tables)
        for url in (states[target][1] or discovered[target].keys()) - states[target][0]
    ]
    assert_rows_equal(crawl.resume_saved_crawls(spark, tables), expected)
