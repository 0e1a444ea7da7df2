"""Parsing rules for Lotus, the main portal. Each page section has its own rules; `AD_RULES` sets their precedence."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    substring_index,
    transform,
    when,
)

from rooftally.functions.arrays import bind, find_first, element_from_end, find_last
from rooftally.functions.markup import Elements
from rooftally.functions.places import extract_admin_levels
from rooftally.functions.text import (
    NUMERIC_TOKEN_PATTERN,
    WORD_CHARACTERS,
    classify_by_keywords,
    contains_any,
    extract_first_group,
    matches,
    strip,
    without,
)
from rooftally.functions.urls import resolve_url
from rooftally.functions.values import (
    parse_flag,
    parse_integer,
    parse_number,
    parse_price,
)
from rooftally.portals.rules import (
    PAGE_TEXT,
    PAIRS_TYPE,
    Fields,
    Fragment,
    PageRules,
    Portal,
    make_fragment_classifier,
    first_text,
    hrefs,
    make_pair,
    spaced_texts,
    tight_texts,
)
from rooftally.schema import LISTING_TYPES

SPEC_LABEL = ".re__pr-specs-content-item-title"
SPEC_VALUE = ".re__pr-specs-content-item-value"

# Keywords that map a specification label to a field. The first matching field takes precedence.
SPEC_KEYWORDS = {
    "area": ("diện tích",),
    "area_used": ("dt sử dụng",),
    "price": ("mức giá",),
    "price_per_m2": ("giá/m²", "giá trên m²"),
    "floors": ("số tầng",),
    "floors_apartment": ("tầng",),
    "bedrooms": ("phòng ngủ",),
    "bathrooms": ("toilet", "phòng tắm"),
    "frontage": ("mặt tiền",),
    "acces_road": ("đường vào",),
    "house_direction": ("hướng nhà", "hướng cửa chính"),
    "balcony_direction": ("hướng ban công",),
    "year_built": ("năm xây dựng",),
    "legal_status": ("pháp lý",),
    "furniture_state": ("nội thất",),
    "has_garage": ("gara", "chỗ để xe hơi"),
    "has_pool": ("hồ bơi",),
    "has_elevator": ("thang máy",),
    "has_security": ("bảo vệ", "an ninh"),
    "has_parking": ("chỗ để xe", "bãi đậu xe"),
    "management_fee": ("phí quản lý",),
    "has_gym": ("gym",),
    "has_supermarket": ("siêu thị", "trung tâm thương mại"),
    "building_density": ("mật độ xây dựng",),
    "project_name": ("tên dự án",),
}

# Amenity keywords, matched against the description and the full page text respectively.
DESCRIPTION_AMENITIES = {
    "has_garage": ("hầm để xe", "gara", "ô tô vào nhà", "ô tô đỗ cửa"),
    "has_pool": ("hồ bơi", "bể bơi", "swimming pool"),
    "has_elevator": ("thang máy", "thang may", "elevator"),
    "has_security": ("bảo vệ 24", "an ninh 24", "security", "bảo vệ tòa nhà"),
    "has_parking": ("chỗ để xe", "bãi đỗ xe", "parking", "bãi xe", "để xe máy"),
}
PAGE_AMENITIES = {
    "has_swimming_pool": ("hồ bơi", "bể bơi"),
    "has_gym": ("gym", "fitness", "phòng tập"),
    "has_supermarket": ("siêu thị", "trung tâm thương mại", "shophouse"),
}

# Keywords that classify the info elements below the title, and keywords that mark an ad type as urgent.
HEADLINE_KEYWORDS = {"price": ("giá", "tỷ", "triệu")}
DETAIL_KEYWORDS = {"date": ("ngày đăng",), "type": ("loại tin",), "id": ("mã tin",)}
URGENT_WORDS = ("gấp", "hot", "urgent")

# Breadcrumbs excluded from locations, breadcrumbs excluded from project names, and URL substrings of project pages.
NAVIGATION_BREADCRUMBS = ("trang chủ", "mua bán", "cho thuê", "lotus.example")
GENERIC_BREADCRUMBS = (
    "Trang chủ",
    "Mua bán",
    "Cho thuê",
    "Hà Nội",
    "Hồ Chí Minh",
    "Đà Nẵng",
)
PROJECT_LINKS = ("/du-an-", "/project")

_DATE_PATTERN = "([0-9]{2}/[0-9]{2}/[0-9]{4})"
_PROJECT_IN_TITLE_PATTERN = rf"(?i)(?:dự án|chung cư|khu đô thị)\s+([A-Za-z][{WORD_CHARACTERS}\s]+?)(?:\s*[,-]|\z)"
_PARSERS = {
    "double": parse_number,
    "int": parse_integer,
    "boolean": parse_flag,
    "string": lambda value: value,
}


def _build_page_url(base_url: Column, query: Column, number: Column) -> Column:
    return concat(
        regexp_replace(base_url, r"(?:/p[0-9]+)?/*\z", ""), lit("/p"), number, query
    )


def _extract_ad_urls(page: Column, base: Column) -> Column:
    """Extract ad URLs from the result cards, falling back to all links on the page if none are found."""

    def resolve_ad_urls(links: Column) -> Column:
        return F.filter(
            transform(links, lambda href: resolve_url(base, href)),
            lambda url: url.rlike(r"pr[0-9]{5,}\z"),
        )

    return bind(
        resolve_ad_urls(page["cards"]),
        lambda card_urls: when(size(card_urls) > 0, card_urls).otherwise(
            resolve_ad_urls(page["links"])
        ),
    )


def _extract_card_links(page: Elements) -> pa.Array:
    return page.find("div", class_part="card-full").each(
        lambda card: card.find("a", "[href]").href()
    )


def _extract_spec_pairs(page: Elements) -> pa.Array:
    def extract_pair(item: Elements) -> pa.Array:
        selector_pair = make_pair(
            item.find(SPEC_LABEL).tight(), item.find(SPEC_VALUE).tight()
        )
        children = item.children()
        return pc.coalesce(
            selector_pair, make_pair(children.nth(0).tight(), children.nth(1).tight())
        )

    return page.find("div", ".re__pr-specs-content-item").each(extract_pair)


def _map_specs_to_fields(page: Column) -> Fields:
    def assign_field(item: Column) -> Column:
        return item.withField(
            "field",
            bind(
                lower(item["label"]),
                lambda label: classify_by_keywords(label, SPEC_KEYWORDS),
            ),
        )

    return {"specs": transform(page["specs"], assign_field)}


def _parse_spec_fields(page: Column) -> Fields:
    specs = page["specs"]

    def parse_last_valid_value(field: str) -> Column:
        parse = (
            parse_price
            if field in ("price", "price_per_m2")
            else _PARSERS[LISTING_TYPES[field]]
        )
        values = F.filter(specs, lambda item: item["field"] == field)["value"]
        return element_from_end(array_compact(transform(values, parse)))

    return {field: parse_last_valid_value(field) for field in SPEC_KEYWORDS}


def _parse_headline_fields(page: Column) -> Fields:
    def extract_headline_value(is_price: bool, pattern: str) -> Column:
        headline = find_last(
            page["headlines"],
            lambda item: (item["kind"].isNotNull() == is_price)
            & matches(item["text"], pattern),
        )
        return extract_first_group(headline["text"], pattern)

    return {
        "property_type": page["title"],
        "seller_type": strip(substring_index(page["seller"], "Xem thêm", 1)),
        # Skip the first two words of the price element, which are its label.
        "price": parse_price(
            extract_headline_value(True, r"(?s)\A\S++\s++\S++\s++(.+)")
        ),
        "area": parse_number(
            extract_headline_value(False, rf"({NUMERIC_TOKEN_PATTERN})\s*m²")
        ),
    }


def _parse_post_fields(page: Column) -> Fields:
    def filter_details(kind: str) -> Column:
        return F.filter(page["details"], lambda item: item["kind"] == kind)

    def extract_matches(kind: str, pattern: str) -> Column:
        return array_compact(
            transform(
                filter_details(kind),
                lambda item: extract_first_group(item["text"], pattern),
            )
        )

    ad_type = element_from_end(filter_details("type"))
    return {
        "post_id": coalesce(
            extract_first_group(col("url"), r"pr([0-9]+)\z"),
            get(extract_matches("id", "([0-9]{5,})"), 0),
        ),
        "post_date": element_from_end(extract_matches("date", _DATE_PATTERN)),
        "post_type": strip(without(ad_type["text"], "Loại tin")),
        "is_urgent": coalesce(
            ad_type["lowered"].rlike("|".join(URGENT_WORDS)), lit(False)
        ),
    }


def _extract_breadcrumb_links(page: Elements) -> pa.Array:
    breadcrumbs = page.find(".re__breadcrumb").find("li")
    return breadcrumbs.each(
        lambda breadcrumb: make_pair(
            breadcrumb.tight(), breadcrumb.find("a", "[href]").href()
        )
    )


def _filter_location_breadcrumbs(page: Column) -> Fields:
    return {
        "crumbs": F.filter(
            page["crumbs"], lambda text: ~lower(text).isin("", *NAVIGATION_BREADCRUMBS)
        )
    }


def _parse_location_fields(page: Column) -> Fields:
    def is_project(breadcrumb: Column) -> Column:
        has_valid_name = length(breadcrumb["label"]).between(6, 79) & ~breadcrumb[
            "label"
        ].isin(*GENERIC_BREADCRUMBS)
        return contains_any(breadcrumb["value"], PROJECT_LINKS) & has_valid_name

    breadcrumbs = page["crumbs"]
    breadcrumb_address = when(
        size(breadcrumbs) >= 3, array_join(F.slice(breadcrumbs, -3, 3), ", ")
    )
    linked_project = find_first(page["crumb_links"], is_project)["label"]
    return {
        **extract_admin_levels(breadcrumbs),
        "address_full": coalesce(page["address"], breadcrumb_address),
        "project_name": coalesce(
            linked_project,
            strip(extract_first_group(page["title"], _PROJECT_IN_TITLE_PATTERN)),
        ),
    }


def _extract_description(page: Elements) -> pa.Array:
    return (
        (page.find(".re__pr-description") | page.find(class_part="detail-content"))
        .spaced()
        .fill_null("")
    )


def _lowercase_texts(page: Column) -> Fields:
    return {"lowered": lower(page["text"]), "description": lower(page["description"])}


def _parse_amenity_fields(page: Column) -> Fields:
    description = page["description"]
    text = page["lowered"]
    flags = {
        name: contains_any(description, keywords)
        for name, keywords in DESCRIPTION_AMENITIES.items()
    }
    flags |= {
        name: contains_any(text, keywords) for name, keywords in PAGE_AMENITIES.items()
    }
    return {
        **flags,
        "has_swimming_pool": flags["has_swimming_pool"] | flags["has_pool"],
    }


def _parse_free_text_fields(page: Column) -> Fields:
    text = page["text"]
    lowercase_text = page["lowered"]
    fee = extract_first_group(
        page["description"], r"(?:phí quản lý|phi quan ly)[:\s]*([0-9.,]+)"
    )
    return {
        "price": parse_price(
            extract_first_group(text, rf"({NUMERIC_TOKEN_PATTERN}\s*t[ỷỉy])")
        ),
        "area": parse_number(
            extract_first_group(text, rf"({NUMERIC_TOKEN_PATTERN})\s*m[²2]")
        ),
        "bedrooms": parse_integer(
            extract_first_group(lowercase_text, r"(?<![0-9])([0-9]++)\s*phòng ngủ")
        ),
        "management_fee": parse_number(fee),
        "building_density": parse_number(
            extract_first_group(
                lowercase_text, rf"mật độ[\s{WORD_CHARACTERS}]*?([0-9.,]++)\s*%"
            )
        ),
    }


_TITLE_FRAGMENTS = {"title": first_text("h1")}
_TEXT_FRAGMENTS = {
    "text": PAGE_TEXT,
    "description": Fragment("string", _extract_description),
}

SPEC_RULES = PageRules(
    {"specs": Fragment(PAIRS_TYPE, _extract_spec_pairs)},
    _parse_spec_fields,
    (_map_specs_to_fields,),
)
HEADLINE_RULES = PageRules(
    {
        **_TITLE_FRAGMENTS,
        "seller": first_text("div", ".re__agent-infor", ".re__agent-name"),
        "headlines": spaced_texts(
            lambda page: page.find(
                "div", ".re__pr-short-info-item", ".js__pr-short-info-item"
            )
        ),
    },
    _parse_headline_fields,
    (make_fragment_classifier("headlines", HEADLINE_KEYWORDS),),
)
POST_DETAIL_RULES = PageRules(
    {
        "details": spaced_texts(
            lambda page: page.find(
                "div", ".re__pr-short-info-item", ".js__pr-config-item"
            )
        )
    },
    _parse_post_fields,
    (make_fragment_classifier("details", DETAIL_KEYWORDS),),
)
LOCATION_RULES = PageRules(
    {
        **_TITLE_FRAGMENTS,
        "crumbs": tight_texts(lambda page: page.find(".re__breadcrumb").find("a")),
        "crumb_links": Fragment(PAIRS_TYPE, _extract_breadcrumb_links),
        "address": first_text(class_part="address-value"),
    },
    _parse_location_fields,
    (_filter_location_breadcrumbs,),
)
AMENITY_RULES = PageRules(_TEXT_FRAGMENTS, _parse_amenity_fields, (_lowercase_texts,))
FREE_TEXT_RULES = PageRules(
    _TEXT_FRAGMENTS, _parse_free_text_fields, (_lowercase_texts,)
)

# Amenity keyword flags are never null, so they always override the specification table.
AD_RULES = PageRules.ranked(
    AMENITY_RULES,
    SPEC_RULES,
    HEADLINE_RULES,
    POST_DETAIL_RULES,
    LOCATION_RULES,
    FREE_TEXT_RULES,
)

PORTAL = Portal(
    name="lotus",
    later_page=_build_page_url,
    link_fragments={
        "cards": Fragment("array<string>", _extract_card_links),
        "links": hrefs(lambda page: page.find("a")),
    },
    ad_urls=_extract_ad_urls,
    ad=AD_RULES,
)
