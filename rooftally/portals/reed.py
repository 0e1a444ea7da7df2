"""Extraction rules for Reed, which uses a price/area block and a feature list. Its search pages share one URL."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lower, transform

from rooftally.functions.arrays import find_last
from rooftally.functions.markup import Elements
from rooftally.functions.places import parse_address
from rooftally.functions.text import contains_any, strip, without
from rooftally.functions.urls import prepend_base_url
from rooftally.functions.values import parse_integer, parse_number, parse_price
from rooftally.portals.rules import (
    PAIRS_TYPE,
    Fields,
    Fragment,
    PageRules,
    Portal,
    first_text,
    hrefs,
    get_value_by_label,
    make_pair,
    tight_texts,
)


def _select_result_links(page: Elements) -> Elements:
    return (
        page.find("ul", ".list-box")
        .find("li")
        .find("div", ".info")
        .find("h3")
        .find("a")
    )


def _extract_feature_pairs(page: Elements) -> pa.Array:
    items = page.find("ul", ".pd-tien-ich").find("li")
    return items.each(
        lambda item: make_pair(
            item.find("span", ".lbl").tight(), item.find("span", ".val").tight()
        )
    )


def _parse_fields(page: Column) -> Fields:
    price_area_texts = transform(page["figures"], lower)
    features = page["features"]
    address = parse_address(strip(without(page["location"], "Địa chỉ:")))
    return {
        "property_type": page["title"],
        "price": parse_price(
            find_last(
                price_area_texts, lambda text: contains_any(text, ("tỷ", "triệu"))
            )
        ),
        "area": parse_number(
            without(find_last(price_area_texts, lambda text: text.contains("m2")), "m2")
        ),
        "bedrooms": parse_integer(get_value_by_label(features, "phòng ngủ")),
        "floors": parse_integer(get_value_by_label(features, "số tầng")),
        "house_direction": get_value_by_label(features, "hướng", unless="ban công"),
        "legal_status": get_value_by_label(features, "pháp lý"),
        **{name: address[name] for name in ("address_full", "district", "city")},
    }


PORTAL = Portal(
    name="reed",
    later_page=lambda base_url, query, number: base_url,
    link_fragments={"links": hrefs(_select_result_links)},
    ad_urls=lambda page, base_url: transform(
        page["links"], lambda href: prepend_base_url(base_url, href)
    ),
    ad=PageRules(
        fragments={
            "title": first_text("h1"),
            "figures": tight_texts(
                lambda page: page.find("div", ".price-area").find("span")
            ),
            "location": first_text("div", ".location"),
            "features": Fragment(PAIRS_TYPE, _extract_feature_pairs),
        },
        fields=_parse_fields,
    ),
)
