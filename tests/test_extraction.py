"""Check listing extraction against page-by-page reference code that uses a full HTML parser."""

from collections import Counter
from datetime import datetime

import pandas as pd
import pytest

from rooftally.plans.cleaning import PROPERTY_KEY
from rooftally.plans.extraction import extract_listings
from rooftally.portals import bamboo, lotus
from rooftally.queries import extraction
from rooftally.schema import LISTING_FIELDS
from tests.support import slow_pages, slow_stats
from tests.support.compare import assert_rows_equal


def _extract_texts(tables, selector):
    return [
        text
        for row in slow_pages.usable_fetches(tables, "detail_pages")
        for text in row["page"].texts(selector)
    ]


def _parse_date(text):
    try:
        return datetime.strptime(text or "", "%d/%m/%Y").date()
    except ValueError:
        return None


@pytest.mark.parametrize("portal", ["lotus", "bamboo", "mango", "palm", "reed"])
def test_portal_listings_match_reference(spark, tables, portal):
    expected = [row for row in slow_pages.listings(tables) if row["portal"] == portal]
    assert expected
    assert_rows_equal(
        getattr(extraction, f"extract_{portal}_listings")(spark, tables), expected
    )


@pytest.mark.parametrize(
    ("query", "read"),
    [
        (extraction.lotus_spec_fields, slow_pages.lotus_specs),
        (extraction.lotus_headline_fields, slow_pages.lotus_headline),
        (extraction.lotus_post_details, slow_pages.lotus_post),
        (extraction.lotus_locations, slow_pages.lotus_location),
        (extraction.lotus_amenity_flags, slow_pages.lotus_amenities),
        (extraction.lotus_text_fallbacks, slow_pages.lotus_running_text),
    ],
)
def test_lotus_field_groups_match_reference(spark, tables, query, read):
    fetches = [
        row
        for row in slow_pages.usable_fetches(tables, "detail_pages")
        if row["portal"] == "lotus"
    ]
    records = [
        {"fetch_id": row["fetch_id"], **read(row["page"], row["url"])}
        for row in fetches
    ]
    assert_rows_equal(
        query(spark, tables),
        [{**row, "posted_on": _parse_date(row.get("post_date"))} for row in records],
    )


def test_lotus_listing_matches_known_values(spark, built):
    listing = (
        extraction.extract_lotus_listings(spark, built)
        .where("fetch_id = 2")
        .first()
        .asDict()
    )
    assert {
        name: value for name, value in listing.items() if value not in (None, False)
    } == {
        "fetch_id": 2,
        "post_id": "10001",
        "url": "https://lotus.example/a-pr10001",
        "post_date": "31/02/2026",
        "post_type": "HOT",
        "is_urgent": True,
        "seller_type": "Sàn Thử",
        "property_type": "Nhà & vườn",
        "project_name": "VườnMây",
        "price": 5200.0,
        "price_per_m2": 45.2,
        "area": 752.0,
        "floors": 3,
        "bedrooms": 2,
        "frontage": 4.0,
        "address_full": "Ngắn, VườnMây, Hà Nội",
        "ward": "Ngắn",
        "district": "VườnMây",
        "city": "Hà Nội",
        "legal_status": "",
        "has_pool": True,
        "has_swimming_pool": True,
        "has_supermarket": True,
        "management_fee": 12.5,
        "building_density": 35.5,
        "crawled_at": "2026-03-29 02:28:00",
    }


def test_invalid_utf8_is_replaced_without_dropping_page(spark):
    # Intentionally corrupted: 0xFF is not valid UTF-8.
    html_expr = "string(concat(binary('<title>a'), X'FF', binary('</title><p class=price>2 tỷ</p>'))) AS html"
    fetch_exprs = (
        "id AS fetch_id",
        "'bamboo' AS portal",
        "string(id) AS url",
        "localtimestamp() AS fetched_at",
    )
    listings_df = extract_listings(
        spark.range(3, numPartitions=1).selectExpr(*fetch_exprs, html_expr),
        [bamboo.PORTAL],
    )
    assert (
        listings_df.select("property_type", "price").collect()
        == [("a\ufffd", 2000)] * 3
    )


def test_parses_price_texts(spark, tables):
    counts = Counter(_extract_texts(tables, ".price"))
    expected = [
        {"price_text": text, "occurrences": n, "price": slow_pages.price(text)}
        for text, n in counts.items()
    ]
    assert_rows_equal(extraction.parse_price_texts(spark, tables), expected)


def test_parses_specification_values(spark, tables):
    parsers = {
        "as_number": slow_pages.number,
        "as_integer": slow_pages.integer,
        "as_flag": slow_pages.flag,
    }
    expected = [
        {
            "value_text": text,
            "occurrences": n,
            **{name: parser(text) for name, parser in parsers.items()},
        }
        for text, n in Counter(_extract_texts(tables, lotus.SPEC_VALUE)).items()
    ]
    assert_rows_equal(extraction.parse_spec_values(spark, tables), expected)


def test_maps_specification_labels_to_fields(spark, tables):
    expected = [
        {
            "label": label,
            "occurrences": n,
            "field": slow_pages.kind(label, lotus.SPEC_KEYWORDS),
        }
        for label, n in Counter(
            text.lower().rstrip(":")
            for text in _extract_texts(tables, lotus.SPEC_LABEL)
        ).items()
    ]
    assert_rows_equal(extraction.route_spec_labels(spark, tables), expected)


def test_fill_report(spark, tables):
    listings = slow_pages.get_earliest_listings(tables).values()
    totals = Counter(row["portal"] for row in listings)
    non_null_counts = Counter(
        (row["portal"], name)
        for row in listings
        for name in LISTING_FIELDS
        if row.get(name) is not None
    )
    expected = [
        {
            "portal": portal,
            "field": name,
            "filled": n,
            "records": totals[portal],
            "filled_pct": 100 * n / totals[portal],
        }
        for (portal, name), n in non_null_counts.items()
    ]
    assert_rows_equal(extraction.extraction_fill_report(spark, tables), expected)


def test_district_prices_from_pages(spark, tables):
    df = (
        pd.DataFrame(slow_pages.get_earliest_listings(tables).values())[
            list(PROPERTY_KEY)
        ]
        .drop_duplicates()
        .dropna()
    )
    df = df.query(
        "property_type != '' and district != '' and 5 <= area <= 1000 and 100 <= price <= 500000"
    )
    df = df.assign(unit=df.price * 1e6 / df.area)
    by_district = df[slow_stats.within_iqr_fences(df.unit)].groupby(
        "district", as_index=False
    )
    expected = by_district.agg(
        listings=("unit", "size"),
        median_price_per_m2=("unit", "median"),
        median_area=("area", "median"),
    )
    assert_rows_equal(
        extraction.pages_to_district_prices(spark, tables), expected.to_dict("records")
    )
