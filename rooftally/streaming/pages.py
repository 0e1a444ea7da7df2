"""Streaming jobs for fetch logs. Late data is never dropped, and results are independent of batch boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline_outer,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rooftally.plans.extraction import (
    classify_fetch_outcome,
    once_per_url,
    extract_page_links,
    extract_listings,
    with_source,
)
from rooftally.schema import LISTING_SCHEMA
from rooftally.streaming.arrivals import Arrivals, state_on_disk
from rooftally.streaming.index import KeyIndex
from rooftally.streaming.sinks import BatchTable

_TOTAL_COLUMNS = ("fetches", "rejected", "ads_done")
_SHARDS_PER_KEY = 4096


def listing_table(spark: SparkSession, location: str) -> BatchTable:
    """Return the table of listings deduplicated by URL, keeping the earliest usable fetch across all batches."""
    return BatchTable(
        spark,
        location,
        f"fetch_id bigint, portal string, {LISTING_SCHEMA}",
        once_per_url,
        "url",
    )


def queue_table(spark: SparkSession, location: str) -> BatchTable:
    """Return the fetch queue table: one row per ad `url`, with first-seen and last-seen timestamps."""
    return BatchTable(
        spark,
        location,
        "url string, first_seen timestamp_ntz, last_seen timestamp_ntz",
        _aggregate_first_last_seen,
    )


def totals_table(spark: SparkSession, location: str) -> BatchTable:
    """Return the table of running totals per portal, overwritten after every batch."""

    def sum_by_portal(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("portal").agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        )

    schema = "portal string, fetches bigint, rejected bigint, ads_done bigint"
    return BatchTable(spark, location, schema, sum_by_portal, snapshot_every=1)


def ingest_listings(
    source: Arrivals, existing_df: DataFrame, location: str
) -> DataFrame:
    """Upsert listings from incoming ad pages into `listing_table` and return it. Skip URLs in `existing_df`."""
    spark = existing_df.sparkSession
    table = listing_table(spark, location)
    url_index = KeyIndex(existing_df, "url")
    listings_df = with_source(
        extract_listings(source.rows(spark, "detail_pages"), skip_refetches=True)
    )
    source.run(
        listings_df,
        location,
        lambda df, batch_id: table.write(url_index.absent(once_per_url(df)), batch_id),
    )
    return table.read()


def discover_links(
    source: Arrivals, portals_df: DataFrame, existing_df: DataFrame, location: str
) -> DataFrame:
    """Upsert ad links from incoming search pages into `queue_table` and return it. Skip URLs in `existing_df`."""
    spark = existing_df.sparkSession
    table = queue_table(spark, location)
    url_index = KeyIndex(existing_df, "url")
    links_df = extract_page_links(
        source.rows(spark, "search_pages"), portals_df
    ).selectExpr(
        "explode_outer(links) AS url",
        "fetched_at AS first_seen",
        "fetched_at AS last_seen",
    )
    source.run(
        links_df.dropna(subset="url"),
        location,
        lambda df, batch_id: table.write(
            url_index.absent(_aggregate_first_last_seen(df)), batch_id
        ),
    )
    return table.read()


def track_ingestion_totals(
    spark: SparkSession, source: Arrivals, location: str
) -> DataFrame:
    """Maintain exact distinct counts of fetches, rejected fetches and ads with a usable fetch in `totals_table`.

    The deduplication state holds every counted fetch and ad, so it is stored in RocksDB rather than on the heap.
    Rows are first deduplicated within salted shards so that the fetches of a hot URL do not all go to one task.
    """
    is_usable = classify_fetch_outcome() == "usable"
    fetch_key = struct(
        when(is_usable, "accepted").otherwise("rejected").alias("kind"),
        expr("string(fetch_id) id"),
    )
    ad_key = when(is_usable, expr("struct('ad' AS kind, url AS id)"))
    shard = pmod(xxhash64("fetch_id"), lit(_SHARDS_PER_KEY)).alias("shard")
    deduped_df = (
        source.rows(spark, "detail_pages")
        .select("portal", shard, inline_outer(array_compact(array(fetch_key, ad_key))))
        .dropDuplicates()
        .dropDuplicates(["portal", "kind", "id"])
    )
    kind = col("kind")
    metrics = zip(_TOTAL_COLUMNS, (kind != "ad", kind == "rejected", kind == "ad"))
    increments_df = deduped_df.select(
        "portal", *(condition.cast("bigint").alias(name) for name, condition in metrics)
    )
    table = totals_table(spark, location)
    with state_on_disk(spark):
        source.run(increments_df, location, table.write)
    return table.read()


def _aggregate_first_last_seen(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("url").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
