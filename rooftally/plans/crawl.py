"""Crawl planning and tracking: planned pages, known listings and pending fetches.

Fetching happens elsewhere; this module reads the fetch logs. A promoted listing can appear on half of all
search pages, so URL lists are aggregated before joins to avoid skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rooftally.functions import cells
from rooftally.functions.text import case_when
from rooftally.operators.dedupe import deduplicate_by_key
from rooftally.operators.joins import lookup_join, materialize_with_size, prefilter
from rooftally.plans.extraction import (
    classify_fetch_outcome,
    extract_page_links,
    usable,
)
from rooftally.portals import PORTALS, lotus
from rooftally.runtime import materialize
from rooftally.sources.progress import is_pending, seen_urls, explode_url_states
from rooftally.sources.tables import CrawlLogs

TARGET_URL_KEY = ("target_id", "url")


def filter_main_portal_targets(targets: DataFrame) -> DataFrame:
    """Return the main portal's targets, which have their own snapshots and progress files."""
    return targets.where(col("portal") == lotus.PORTAL.name)


def generate_planned_pages(targets: DataFrame) -> DataFrame:
    """Return `target_id`, `page_no`, `portal` and `page_url` for each search page from `start_page` to `max_pages`."""
    base_url = col("base_url")
    query = coalesce("query_string", lit(""))
    page_no = col("page_no")
    pagination_cases = (
        (
            col("portal") == portal.name,
            portal.later_page(base_url, query, page_no.cast("string")),
        )
        for portal in PORTALS
    )
    page_url = case_when(
        [(page_no <= 1, concat(base_url, query)), *pagination_cases]
    ).otherwise(base_url)
    return (
        targets.where("start_page <= max_pages")
        .withColumn("page_no", explode(sequence("start_page", "max_pages")))
        .select("target_id", "page_no", "portal", page_url.alias("page_url"))
    )


def find_pending_pages(targets: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Return the planned pages that have no usable fetch, with the number of `attempts` so far."""
    fetch_status = search_pages.groupBy(col("url").alias("page_url")).agg(
        count_distinct("fetch_id").alias("attempts"),
        bool_or(classify_fetch_outcome() == "usable").alias("done"),
    )
    return (
        lookup_join(generate_planned_pages(targets), fetch_status, ["page_url"], "left")
        .where("done IS NOT TRUE")
        .select(
            "target_id",
            "page_no",
            "page_url",
            coalesce("attempts", lit(0)).alias("attempts"),
        )
    )


def summarize_fetch_outcomes(
    search_pages: DataFrame, detail_pages: DataFrame
) -> DataFrame:
    """Count fetches by outcome and URLs with no usable fetch (`urls_lost`) per `page_kind` and portal."""
    search_fetches, detail_fetches = (
        fetch_log.select(
            lit(page_kind).alias("page_kind"),
            "portal",
            "url",
            "fetch_id",
            classify_fetch_outcome().alias("outcome"),
        )
        for page_kind, fetch_log in (("search", search_pages), ("detail", detail_pages))
    )
    outcomes = ("failed", "blocked", "usable")
    return (
        search_fetches.unionByName(detail_fetches)
        .distinct()
        .groupBy("page_kind", "portal", "url")
        .agg(
            count("*").alias("fetches"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
        )
        .groupBy("page_kind", "portal")
        .agg(
            *(F.sum(name).alias(name) for name in ("fetches", *outcomes)),
            count_if(col("usable") == 0).alias("urls_lost"),
        )
    )


def extract_listing_links(search_pages: DataFrame, portals: DataFrame) -> DataFrame:
    """Return one (`fetch_id`, `listing_url`, `portal`) row for each listing on a usable search page."""
    pages = extract_page_links(search_pages, portals)
    # With plain explode, the optimizer adds an empty-array filter that evaluates the link rules a second time.
    links = pages.select(
        "fetch_id", explode_outer("links").alias("listing_url"), "portal"
    )
    return links.dropna(subset="listing_url").distinct()


def find_unseen_links(links: DataFrame, stored_listings: DataFrame) -> DataFrame:
    """Return the URLs from `extract_listing_links` that are not yet stored, with their `sightings` and first fetch."""
    link_stats = links.groupBy("listing_url").agg(
        min_by("portal", "fetch_id").alias("portal"),
        count("*").alias("sightings"),
        F.min("fetch_id").alias("first_fetch_id"),
    )
    return link_stats.join(
        stored_listings.select(col("url").alias("listing_url")).distinct(),
        "listing_url",
        "left_anti",
    )


def sample_queue(links: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """Take a deterministic uniform sample of `size` rows from distinct `listing_url` rows, numbered in random order."""
    hashed_links = links.select(
        xxhash64("listing_url", lit(seed)).alias("draw"), "listing_url"
    )
    return (
        hashed_links.orderBy("draw", "listing_url")
        .limit(size)
        .agg(sort_array(collect_list(struct("draw", "listing_url"))).alias("queue"))
        .select(posexplode("queue.listing_url").alias("index", "listing_url"))
        .select((col("index") + 1).alias("queue_position"), "listing_url")
    )


def build_skip_list(
    store: DataFrame, snapshots: DataFrame, states: DataFrame
) -> DataFrame:
    """Return the URLs the crawler can skip, with flags for the sources that contain them."""
    sources = {
        "in_store": store.where(cells.text("url").isNotNull()),
        "in_snapshot": snapshots.where("url != ''"),
        "in_progress": seen_urls(states),
    }
    store_urls, snapshot_urls, progress_urls = (
        df.select("url", lit(source).alias("place")) for source, df in sources.items()
    )
    flags = (bool_or(col("place") == source).alias(source) for source in sources)
    return (
        store_urls.union(snapshot_urls).union(progress_urls).groupBy("url").agg(*flags)
    )


def discover_queue(
    targets: DataFrame, search_pages: DataFrame, portals: DataFrame, states: DataFrame
) -> DataFrame:
    """Return the `target_id`, `url` and `page_no` of new listings found by paginating from page 1.

    This needs no sequential scan: a listing is new on the lowest-numbered page it appears on, unless the
    target's state marks it as seen, and pagination stops at the first page with no new listings.
    """
    pages = materialize_with_size(
        generate_planned_pages(
            targets.withColumn("start_page", lit(1))
        ).withColumnRenamed("page_url", "url")
    )
    page_links = extract_page_links(prefilter(search_pages, pages, ["url"]), portals)
    first_fetches = deduplicate_by_key(
        page_links.select("url", "fetch_id", "links"), ["url"], ["fetch_id"]
    )
    fetched_pages = lookup_join(pages.frame, first_fetches, ["url"])
    occurrences = fetched_pages.select(
        "target_id", explode("links").alias("url"), "page_no"
    )
    # Assign seen URLs to page 0 so that the filter on the minimum page number excludes them.
    new_links = materialize(
        occurrences.unionByName(seen_urls(states).withColumn("page_no", lit(0)))
        .groupBy(*TARGET_URL_KEY)
        .agg(F.min("page_no").alias("page_no"))
        .where("page_no > 0")
    )
    pages_without_new_links = pages.frame.join(
        new_links, ["target_id", "page_no"], "left_anti"
    )
    end_pages = pages_without_new_links.groupBy("target_id").agg(
        F.min("page_no").alias("end_page")
    )
    return (
        lookup_join(new_links, end_pages, ["target_id"], "left")
        .where("end_page IS NULL OR page_no < end_page")
        .drop("end_page")
    )


def resume_queue(logs: CrawlLogs, states: DataFrame) -> DataFrame:
    """Return pending (`target_id`, `url`) rows from each target's saved queue, or discover a queue if it is empty."""
    resumed_states = states.where(F.size("queued") > 0).join(
        logs.targets, "target_id", "left_semi"
    )
    targets_without_queue = logs.targets.join(resumed_states, "target_id", "left_anti")
    pending_urls = (
        explode_url_states(resumed_states.select("target_id", "seen", "queued"))
        .where(is_pending())
        .select(*TARGET_URL_KEY)
    )
    return pending_urls.unionByName(
        discover_queue(
            targets_without_queue, logs.search_pages, logs.portals, states
        ).drop("page_no")
    )


def get_target_links(logs: CrawlLogs) -> DataFrame:
    """Return distinct (`target_id`, `url`) rows for the listings in any usable fetch of a target's planned pages."""
    return (
        _count_target_url_occurrences(logs).dropna(subset="url").select(*TARGET_URL_KEY)
    )


def compute_coverage(logs: CrawlLogs, stored_listings: DataFrame) -> DataFrame:
    """Count each target's pages (planned, fetched) and links (found, stored, ready to extract, awaiting fetch)."""
    known_urls = (
        stored_listings.select("url", lit(True).alias("stored"))
        .union(usable(logs.detail_pages).select("url", lit(False)))
        .groupBy("url")
        .agg(bool_or("stored").alias("stored"))
    )
    is_link = col("url").isNotNull()
    counts = (
        lookup_join(
            materialize(_count_target_url_occurrences(logs)),
            known_urls,
            ["url"],
            "left",
        )
        .groupBy("target_id")
        .agg(
            F.sum(when(~is_link, col("pages"))).alias("pages_fetched"),
            count_if(is_link).alias("links_found"),
            count_if("stored").alias("links_stored"),
            count_if(~col("stored")).alias("links_ready"),
            count_if(is_link & col("stored").isNull()).alias("links_waiting"),
        )
    )
    pages_planned = greatest(
        col("max_pages").cast("bigint") - col("start_page") + 1, lit(0)
    )
    return (
        logs.targets.select("target_id", pages_planned.alias("pages_planned"))
        .join(counts, "target_id", "left")
        .fillna(0)
    )


def _count_target_url_occurrences(logs: CrawlLogs) -> DataFrame:
    """Count the `pages` linking to each `url` per target. A null sentinel URL counts all pages with a usable fetch."""
    page_urls = generate_planned_pages(logs.targets).select(
        "target_id", col("page_url").alias("url")
    )
    planned_pages = materialize_with_size(
        page_urls.groupBy(*TARGET_URL_KEY).agg(count("*").alias("pages"))
    )
    page_links = (
        extract_page_links(
            prefilter(logs.search_pages, planned_pages, ["url"]), logs.portals
        )
        .select("url", explode_outer(array_append("links", lit(None))).alias("link"))
        .distinct()
    )
    return (
        lookup_join(materialize(page_links), planned_pages, ["url"])
        .groupBy("target_id", col("link").alias("url"))
        .agg(F.sum("pages").alias("pages"))
    )
