"""Parsing rules for Mango. Unlabelled values are classified by unit, with the page text as a fallback."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower, transform, when

from rooftally.functions.arrays import ColumnFunction, bind, find_last
from rooftally.functions.places import parse_address
from rooftally.functions.text import (
    contains_any,
    extract_first_group,
    matches,
    strip,
    without,
)
from rooftally.functions.urls import prepend_base_url_if_relative
from rooftally.functions.values import parse_integer, parse_number, parse_price
from rooftally.portals.rules import (
    PAGE_TEXT,
    Fields,
    PageRules,
    Portal,
    make_fragment_classifier,
    first_text,
    hrefs,
    tight_texts,
)

# Units used to classify values, in priority order, and URL substrings that identify non-listing pages.
UNITS = {
    "price": ("tỷ", "triệu", "tỉ"),
    "area": ("m2", "m²"),
    "bedrooms": ("pn", "phòng"),
}
SERVICE_PAGES = ("dang-tin", "moi-gioi", "ho-tro")


def _extract_ad_urls(page: Column, base: Column) -> Column:
    ad_links = F.filter(
        page["links"],
        lambda href: href.rlike(r"-[0-9]+\.html\z")
        & ~contains_any(href, SERVICE_PAGES),
    )
    return transform(ad_links, lambda href: prepend_base_url_if_relative(base, href))


def _parse_fields(page: Column) -> Fields:
    text = page["text"]

    def get_last_value(kind: str) -> Column:
        return find_last(page["values"], lambda item: item["kind"] == kind)["lowered"]

    def with_text_fallback(
        primary: Column, pattern: str, parse: ColumnFunction
    ) -> Column:
        has_match = matches(text, pattern)
        fallback = parse(extract_first_group(text, pattern))
        return bind(
            primary,
            lambda value: when(
                (value.isNull() | (value == 0)) & has_match, fallback
            ).otherwise(value),
        )

    price = parse_price(get_last_value("price"))
    area = parse_number(without(get_last_value("area"), *UNITS["area"]))
    return {
        "property_type": page["title"],
        "price": with_text_fallback(
            price, r"giá\s*:\s*([0-9,.]+\s*(?:tỷ|triệu))", parse_price
        ),
        "area": with_text_fallback(
            area, r"diện tích\s*:\s*([0-9,.]+)\s*m2", parse_number
        ),
        "bedrooms": parse_integer(get_last_value("bedrooms")),
        **parse_address(
            strip(extract_first_group(text, r"địa chỉ\s*:\s*([^,]++,[^,]++,[^,]++)"))
        ),
    }


PORTAL = Portal(
    name="mango",
    later_page=lambda base_url, query, number: concat(
        base_url, lit("page-"), number, lit("/")
    ),
    link_fragments={"links": hrefs(lambda page: page.find("a"))},
    ad_urls=_extract_ad_urls,
    ad=PageRules(
        fragments={
            "title": first_text("h1"),
            "values": tight_texts(
                lambda page: page.find("div", class_part="infor-data")
            ),
            "text": PAGE_TEXT,
        },
        prepare=(
            make_fragment_classifier("values", UNITS),
            lambda page: {"text": lower(page["text"])},
        ),
        fields=_parse_fields,
    ),
)
