"""Extract links and listing records from fetch logs.

Pages are parsed within their input partitions, so HTML is never shuffled. Duplicate log rows and repeated
fetches are deduplicated afterwards, on the much smaller extracted records.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    size,
    when,
)

from rooftally.functions.markup import parse_html
from rooftally.functions.text import contains_any, case_when, format_time
from rooftally.functions.values import price_per_m2
from rooftally.operators.dedupe import deduplicate_by_key
from rooftally.operators.joins import lookup_join, materialize_with_size, prefilter
from rooftally.portals import PORTALS, lotus
from rooftally.portals.rules import Fragment, PageRules, Portal, tight_texts
from rooftally.runtime import arrow_schema
from rooftally.schema import LISTING_FIELDS, to_ddl

# Substrings that identify a bot-challenge page served instead of the requested content.
CHALLENGE_MARKERS = (
    "cf-turnstile",
    "Just a moment",
    "challenge-platform",
    "Performing security",
    "Checking your browser",
)

# Parsing uses many times the page size in memory, so slices are limited by bytes of HTML.
_HTML_SLICE_BYTES = 2**20
_FETCH_COLUMNS = ("fetch_id", "portal", "url", "fetched_at")


def classify_fetch_outcome() -> Column:
    """Classify a fetch as `failed` (no content), `blocked` (challenge page) or `usable`."""
    html = col("html")
    return (
        when(html.isNull() | (html == ""), "failed")
        .when(contains_any(html, CHALLENGE_MARKERS), "blocked")
        .otherwise("usable")
    )


def usable(pages: DataFrame) -> DataFrame:
    return pages.where(classify_fetch_outcome() == "usable")


def extract_fragments(
    pages: DataFrame,
    layouts: Mapping[str, Mapping[str, Fragment]],
    by: str = "portal",
    skip_refetches: bool = False,
) -> DataFrame:
    """Replace `html` with one struct of fragments per layout, populated where the `by` column matches the layout name.

    With `skip_refetches`, drop a fetch if the same Arrow batch contains an earlier fetch of its URL.
    """
    passthrough_types = {name: dtype for name, dtype in pages.dtypes if name != "html"}
    layout_types = {
        layout: f"struct<{to_ddl({name: fragment.type for name, fragment in fragments.items()})}>"
        for layout, fragments in layouts.items()
    }
    layout_schema = arrow_schema(to_ddl(layout_types))

    def parse_slice(page_slice: pa.RecordBatch) -> pa.RecordBatch:
        parsed = parse_html(page_slice["html"])
        columns = {name: page_slice[name] for name in passthrough_types}
        for layout, fragments in layouts.items():
            matches_layout = np.asarray(pc.is_in(page_slice[by], pa.array([layout])))
            fragment_arrays = [
                fragment.read(parsed.where(matches_layout))
                for fragment in fragments.values()
            ]
            struct = pa.StructArray.from_arrays(
                fragment_arrays, list(fragments), mask=pa.array(~matches_layout)
            )
            columns[layout] = struct.cast(layout_schema.field(layout).type)
        return pa.record_batch(columns)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Slicing limits memory use and lets the JVM convert fields while the next pages are parsed.
            yield from map(
                parse_slice,
                (
                    iter_first_fetch_slices(batch)
                    if skip_refetches
                    else iter_page_slices(batch)
                ),
            )
            # Arrow's allocator would otherwise retain the freed memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    return pages.mapInArrow(parse_batches, to_ddl(passthrough_types | layout_types))


def iter_page_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split the batch into consecutive slices of about 1 MiB of `html`, without splitting any page."""
    sizes = pc.binary_length(batch["html"]).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // _HTML_SLICE_BYTES, prepend=-1)
    ).tolist()
    return (
        batch.slice(start, end - start)
        for start, end in zip(starts, [*starts[1:], len(batch)])
    )


def iter_first_fetch_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Filter `iter_page_slices` to each URL's earliest fetch in the batch. Pages are copied one slice at a time."""
    by_url = pa.table(batch.select(["url", "fetch_id"])).group_by(
        "url", use_threads=False
    )
    first_fetch_ids = by_url.aggregate([("fetch_id", "min")])["fetch_id_min"]
    return filter(
        len,
        (
            page_slice.filter(pc.is_in(page_slice["fetch_id"], first_fetch_ids))
            for page_slice in iter_page_slices(batch)
        ),
    )


def count_element_texts(pages: DataFrame, selector: str) -> DataFrame:
    """Count the `occurrences` of each `text` (see `tight_texts`) of elements matching `selector` in usable fetches."""
    layouts = {"page": {"texts": tight_texts(lambda page: page.find(selector))}}
    fragments = extract_fragments(
        usable(pages).select("fetch_id", "html", lit("page").alias("layout")),
        layouts,
        by="layout",
    )
    distinct_fetches = (
        fragments.select("fetch_id", "page.texts").where(size("texts") > 0).distinct()
    )
    return (
        distinct_fetches.select(explode("texts").alias("text"))
        .groupBy("text")
        .agg(count("*").alias("occurrences"))
    )


def extract_page_links(search_pages: DataFrame, portals: DataFrame) -> DataFrame:
    """Return the fetch columns and distinct listing `links` of each usable log row, including rows with no links."""
    layouts = {portal.name: portal.link_fragments for portal in PORTALS}
    pages = usable(search_pages).select(*_FETCH_COLUMNS, "html")
    fragments = extract_fragments(pages, layouts).join(
        portals.select("portal", "base_url"), "portal", "left"
    )
    links = case_when(
        (
            col("portal") == portal.name,
            portal.ad_urls(col(portal.name), col("base_url")),
        )
        for portal in PORTALS
    )
    distinct_links = array_distinct(array_compact(links.otherwise(array())))
    return fragments.select(*_FETCH_COLUMNS, distinct_links.alias("links"))


def extract_fields(
    pages: DataFrame,
    rules: Mapping[str, PageRules],
    fields: Sequence[str],
    skip_refetches: bool = False,
) -> DataFrame:
    """Return the fetch columns and extracted `fields` of each usable log row for the portals in `rules`."""
    fetches = usable(pages.where(col("portal").isin(*rules))).select(
        *_FETCH_COLUMNS, "html"
    )
    layouts = {portal: page_rules.fragments for portal, page_rules in rules.items()}
    fragments = extract_fragments(fetches, layouts, skip_refetches=skip_refetches)
    record = case_when(
        (
            col("portal") == portal,
            _build_record_column(portal, page_rules, tuple(fields)),
        )
        for portal, page_rules in rules.items()
    )
    return fragments.select(*_FETCH_COLUMNS, record.alias("record")).select(
        *_FETCH_COLUMNS, "record.*"
    )


def extract_listings(
    pages: DataFrame,
    portals: Sequence[Portal] = PORTALS,
    fields: Sequence[str] = LISTING_FIELDS,
    skip_refetches: bool = False,
) -> DataFrame:
    """Return `fetch_id`, `portal` and the listing `fields` of each usable log row. Supports streaming DataFrames."""
    page_fields = [
        name
        for name in dict.fromkeys(("price", "area", "price_per_m2", *fields))
        if name != "url"
    ]
    records = extract_fields(
        pages,
        {portal.name: portal.ad for portal in portals},
        page_fields,
        skip_refetches,
    )
    price, area = col("price"), col("area")
    enriched = records.withColumns(
        {
            "price_per_m2": coalesce(
                "price_per_m2", when(price > 0, price_per_m2(price, area))
            ),
            "crawled_at": format_time(col("fetched_at")),
        }
    )
    return enriched.selectExpr("fetch_id", "portal", *fields)


def deduplicate_fetches(records: DataFrame) -> DataFrame:
    """Deduplicate records by `fetch_id` to handle redelivered log rows."""
    return deduplicate_by_key(records, ["fetch_id"], ["fetch_id"])


def with_source(listings: DataFrame) -> DataFrame:
    """Set `source` to `portal`, or to null for main-portal listings, whose source comes from the crawl target."""
    return listings.withColumn("source", nullif("portal", lit(lotus.PORTAL.name)))


def once_per_url(records: DataFrame) -> DataFrame:
    """Deduplicate records by URL, keeping the earliest fetch."""
    return deduplicate_by_key(records, ["url"], ["fetch_id"])


def extract_earliest_listings(
    pages: DataFrame,
    portals: Sequence[Portal] = PORTALS,
    fields: Sequence[str] = LISTING_FIELDS,
) -> DataFrame:
    """Extract the listing from each URL's earliest usable fetch. A frequently fetched URL is parsed once per batch."""
    return once_per_url(extract_listings(pages, portals, fields, skip_refetches=True))


def join_listings(
    requested_urls: DataFrame, pages: DataFrame, portals: Sequence[Portal] = PORTALS
) -> DataFrame:
    """Join distinct rows to the listing from the earliest usable fetch of their `url`, dropping unmatched rows.

    When few URLs are requested, as in an incremental run, the other pages are filtered out before parsing.
    """
    sized_urls = materialize_with_size(requested_urls)
    return lookup_join(
        sized_urls.frame,
        extract_earliest_listings(prefilter(pages, sized_urls, ["url"]), portals),
        ["url"],
    )


@lru_cache(maxsize=64)
def _build_record_column(
    portal: str, rules: PageRules, fields: tuple[str, ...]
) -> Column:
    """Build the large record expression. Caching is safe because Columns are immutable and not bound to a DataFrame."""
    return rules.record(col(portal), fields)
