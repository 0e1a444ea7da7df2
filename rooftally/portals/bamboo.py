"""Parsing rules for Bamboo. Listings have a price, an address, and attribute elements with a keyword and value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, substring_index, transform

from rooftally.functions.arrays import find_last
from rooftally.functions.places import parse_address
from rooftally.functions.text import (
    NUMERIC_TOKEN_PATTERN,
    extract_first_group,
    matches,
    strip,
)
from rooftally.functions.urls import prepend_base_url_if_relative
from rooftally.functions.values import parse_integer, parse_number, parse_price
from rooftally.portals.rules import (
    Fields,
    PageRules,
    Portal,
    make_fragment_classifier,
    first_text,
    hrefs,
    spaced_texts,
)

# Keywords used to classify attribute elements. The first match takes precedence.
ATTRIBUTE_KEYWORDS = {
    "area": ("diện tích",),
    "bedrooms": ("phòng ngủ",),
    "bathrooms": ("nhà tắm", "phòng tắm", "toilet"),
    "legal_status": ("pháp lý",),
}


def _extract_ad_urls(page: Column, base: Column) -> Column:
    ad_links = F.filter(
        page["links"], lambda href: href.contains("id") & ~href.contains("/news/")
    )
    return transform(ad_links, lambda href: prepend_base_url_if_relative(base, href))


def _parse_fields(page: Column) -> Fields:
    def extract_attribute(kind: str, pattern: str) -> Column:
        attribute = find_last(
            page["attributes"],
            lambda item: (item["kind"] == kind) & matches(item["lowered"], pattern),
        )
        return extract_first_group(attribute["lowered"], pattern)

    def parse_room_count(kind: str) -> Column:
        return parse_integer(
            extract_attribute(
                kind, rf"(?:{'|'.join(ATTRIBUTE_KEYWORDS[kind])})\s*([0-9]+)"
            )
        )

    legal_attribute = find_last(
        page["attributes"], lambda item: item["kind"] == "legal_status"
    )
    return {
        "property_type": page["title"],
        "price": parse_price(page["price"]),
        "area": parse_number(
            extract_attribute("area", rf"({NUMERIC_TOKEN_PATTERN})\s*m\s*2")
        ),
        "bedrooms": parse_room_count("bedrooms"),
        "bathrooms": parse_room_count("bathrooms"),
        "legal_status": strip(substring_index(legal_attribute["text"], "Pháp lý", -1)),
        **parse_address(page["address"]),
    }


PORTAL = Portal(
    name="bamboo",
    later_page=lambda base_url, query, number: concat(base_url, lit("?cp="), number),
    link_fragments={"links": hrefs(lambda page: page.find("a", ".link-overlay"))},
    ad_urls=_extract_ad_urls,
    ad=PageRules(
        fragments={
            "title": first_text("title"),
            "price": first_text(".price"),
            "address": first_text(".address"),
            "attributes": spaced_texts(lambda page: page.find("div", ".info-attr")),
        },
        prepare=(make_fragment_classifier("attributes", ATTRIBUTE_KEYWORDS),),
        fields=_parse_fields,
    ),
)
