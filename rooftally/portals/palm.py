"""Extraction rules for Palm, which uses CSS-classed elements and a table with one or two label-value pairs per row."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    get,
    lit,
    lower,
    replace,
    struct,
    transform,
)

from rooftally.functions.markup import Elements
from rooftally.functions.places import parse_address
from rooftally.functions.text import without
from rooftally.functions.urls import prepend_base_url
from rooftally.functions.values import parse_integer, parse_number, parse_price
from rooftally.portals.rules import (
    Fields,
    Fragment,
    PageRules,
    Portal,
    first_text,
    hrefs,
    get_value_by_label,
)


def _build_page_url(base_url: Column, query: Column, number: Column) -> Column:
    return replace(
        base_url, lit(".html"), concat(lit("/trang--"), number, lit(".html"))
    )


def _extract_table_cells(page: Elements) -> pa.Array:
    return (
        page.find("table")
        .find("tr")
        .each(lambda row: row.find("td").each(Elements.tight))
    )


def _pair_cells(page: Column) -> Fields:
    def row_to_pairs(cells: Column) -> Column:
        pairs = (
            struct(get(cells, i).alias("label"), get(cells, i + 1).alias("value"))
            for i in (0, 2)
        )
        return F.filter(array(*pairs), lambda pair: pair["value"].isNotNull())

    return {"table": flatten(transform(page["table"], row_to_pairs))}


def _parse_fields(page: Column) -> Fields:
    table = page["table"]
    return {
        "property_type": page["title"],
        "price": parse_price(page["price"]),
        "area": parse_number(without(lower(page["area"]), "m2")),
        "bedrooms": parse_integer(get_value_by_label(table, "phòng ngủ")),
        "floors": parse_integer(get_value_by_label(table, "tầng")),
        "house_direction": get_value_by_label(table, "hướng", unless="ban công"),
        "legal_status": get_value_by_label(table, "pháp lý"),
        **parse_address(page["address"]),
    }


PORTAL = Portal(
    name="palm",
    later_page=_build_page_url,
    link_fragments={
        "links": hrefs(
            lambda page: page.find("article", ".property-item").find("a", ".link")
        )
    },
    ad_urls=lambda page, base_url: transform(
        page["links"], lambda href: prepend_base_url(base_url, href)
    ),
    ad=PageRules(
        fragments={
            "title": first_text("h1"),
            "price": first_text("span", ".price"),
            "area": first_text("span", ".area"),
            "address": first_text(".current-address"),
            "table": Fragment("array<array<string>>", _extract_table_cells),
        },
        prepare=(_pair_cells,),
        fields=_parse_fields,
    ),
)
