"""Reference parsers that process one page at a time, using a full element tree from the standard HTML parser."""

import re
from decimal import ROUND_HALF_EVEN, Decimal
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin

from rooftally.portals import bamboo, lotus, mango
from rooftally.schema import LISTING_TYPES
from tests.support.compare import load


class Node:
    def __init__(self, tag="", attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def text(self, glue=""):
        return glue.join(
            part.strip()
            for part in self.walk()
            if isinstance(part, str) and part.strip()
        )

    def fits(self, steps):
        """Match a descendant selector. Each step is `tag.class.class`, optionally with `~` and a class substring."""
        selector, _, substring = steps[-1].partition("~")
        (tag, *classes), class_attr = (
            selector.split("."),
            self.attributes.get("class") or "",
        )
        if (
            tag not in ("", self.tag)
            or substring not in class_attr
            or not set(classes) <= set(class_attr.split())
        ):
            return False
        ancestor = self.parent
        while steps[:-1] and ancestor and not ancestor.fits(steps[:-1]):
            ancestor = ancestor.parent
        return ancestor is not None

    def all(self, *selectors):
        alternatives = [selector.split() for selector in selectors]
        return [
            node
            for node in self.walk()
            if isinstance(node, Node) and any(map(node.fits, alternatives))
        ]

    def texts(self, *selectors, glue=""):
        return [node.text(glue) for node in self.all(*selectors)]

    def hrefs(self, selector="a"):
        return [
            node.attributes["href"] or ""
            for node in self.all(selector)
            if "href" in node.attributes
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Node()

    def handle_starttag(self, tag, attributes):
        self.open.children.append(Node(tag, attributes, self.open))
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.open = self.open.children[-1]

    def handle_endtag(self, tag):
        if tag == self.open.tag:
            self.open = self.open.parent

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            self.open.children.append(data)


def tree(html):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def first(values):
    return next((value for value in values if value is not None), None)


def last(values):
    return [None, *values][-1]


def regex_extract(pattern, text):
    return first(re.findall(pattern, text or ""))


def kind(text, keywords):
    return first(
        name
        for name, words in keywords.items()
        for word in words
        if word in text.lower()
    )


def number(text):
    digits = "".join(
        char for char in (text or "").replace(",", ".") if char in "0123456789."
    )
    return float(digits) if digits.count(".") < 2 and digits.strip(".") else None


def integer(text):
    value = number(text)
    return None if value is None or value >= 2**31 else int(value)


def flag(text):
    return kind(
        text, {True: ("có", "co ", "yes", "✓", "x"), False: ("không", "khong", "no")}
    )


def price(text):
    matches = re.findall(
        r"([0-9.]+)\s*(tỷ|ty|triệu)?", (text or "").lower().replace(",", ".")
    )
    for units, factor in ((("tỷ", "ty"), 1000), (("triệu",), 1)):
        amount = first(amount for amount, unit in matches if unit in units)
        if amount not in (None, "."):
            return number(amount) and float(
                (Decimal(amount) * factor).quantize(Decimal("0.1"), ROUND_HALF_EVEN)
            )
    return number(first(amount for amount, _ in matches))


def _parse_address_levels(parts, levels=("city", "district", "ward")):
    return dict(zip(levels, (part.strip() for part in reversed(parts))))


def _parse_address(text, *levels):
    return (
        {}
        if text is None
        else {"address_full": text, **_parse_address_levels(text.split(","), *levels)}
    )


def _strip_area_unit(text):
    return (text or "").lower().replace("m2", "")


def _parse_building_attributes(pairs, floors_keyword):
    def get_value(keyword, exclude="\0"):
        return last(
            value
            for label, value in pairs
            if keyword in label.lower() and exclude not in label.lower()
        )

    counts = {
        "bedrooms": integer(get_value("phòng ngủ")),
        "floors": integer(get_value(floors_keyword)),
    }
    return {
        **counts,
        "house_direction": get_value("hướng", "ban công"),
        "legal_status": get_value("pháp lý"),
    }


def lotus_specs(page, url):
    specs = {}
    for item in page.all("div.re__pr-specs-content-item"):
        pair = [
            first(item.texts(lotus.SPEC_LABEL)),
            first(item.texts(lotus.SPEC_VALUE)),
        ]
        if None in pair:
            pair = list(
                filter(
                    None,
                    (
                        c.strip() if isinstance(c, str) else c.text()
                        for c in item.children
                    ),
                )
            )
        if len(pair) > 1 and (field := kind(pair[0], lotus.SPEC_KEYWORDS)):
            parsers = {
                "double": price if "price" in field else number,
                "int": integer,
                "boolean": flag,
                "string": str,
            }
            specs[field] = first(
                [parsers[LISTING_TYPES[field]](pair[1]), specs.get(field)]
            )
    return specs


def lotus_headline(page, url):
    items = page.texts("div.re__pr-short-info-item.js__pr-short-info-item", glue=" ")
    prices = [item for item in items if kind(item, lotus.HEADLINE_KEYWORDS)]
    seller = first(page.texts("div.re__agent-infor.re__agent-name"))
    return {
        "property_type": first(page.texts("h1")),
        "seller_type": seller and seller.partition("Xem thêm")[0].strip(),
        "price": price(
            last(filter(None, (" ".join(item.split()[2:]) for item in prices)))
        ),
        "area": number(
            last(
                filter(
                    None,
                    (
                        regex_extract(r"([0-9,.]+)\s*m²", item)
                        for item in items
                        if item not in prices
                    ),
                )
            )
        ),
    }


def lotus_post(page, url):
    items = page.texts("div.re__pr-short-info-item.js__pr-config-item", glue=" ")
    dates, types, ids = (
        [x for x in items if kind(x, lotus.DETAIL_KEYWORDS) == key]
        for key in lotus.DETAIL_KEYWORDS
    )
    return {
        "post_id": regex_extract(r"pr([0-9]+)\Z", url)
        or regex_extract("[0-9]{5,}", " ".join(ids)),
        "post_date": first(
            regex_extract("[0-9][0-9]/[0-9][0-9]/[0-9]{4}", item)
            for item in reversed(dates)
        ),
        "post_type": last("".join(item.split("Loại tin")).strip() for item in types),
        "is_urgent": bool(kind(last(types) or "", {True: lotus.URGENT_WORDS})),
    }


def lotus_location(page, url):
    breadcrumbs = [
        text
        for text in page.texts(".re__breadcrumb a")
        if text.lower() not in ("", *lotus.NAVIGATION_BREADCRUMBS)
    ]
    project_items = [
        li
        for li in page.all(".re__breadcrumb li")
        if regex_extract("/du-an-|/project", first(li.hrefs()))
    ]
    names = [
        li.text()
        for li in project_items
        if len(li.text()) in range(6, 80) and li.text() not in lotus.GENERIC_BREADCRUMBS
    ]
    name_from_title = regex_extract(
        r"(?i)(?:dự án|chung cư|khu đô thị)\s+([A-Z][\w\s]+?)(?:\s*[,-]|$)",
        first(page.texts("h1")),
    )
    return {
        **_parse_address_levels(breadcrumbs),
        "address_full": first(
            [
                *page.texts("~address-value"),
                ", ".join(breadcrumbs[-3:]) if breadcrumbs[2:] else None,
            ]
        ),
        "project_name": first([*names, name_from_title and name_from_title.strip()]),
    }


def _extract_description(page):
    return first(
        [*page.texts(".re__pr-description", "~detail-content", glue=" "), ""]
    ).lower()


def lotus_amenities(page, url):
    sources = (
        (lotus.DESCRIPTION_AMENITIES, _extract_description(page)),
        (lotus.PAGE_AMENITIES, page.text(" ")),
    )
    flags = {
        name: bool(kind(text, {name: words}))
        for keywords, text in sources
        for name, words in keywords.items()
    }
    return flags | ({"has_swimming_pool": True} if flags["has_pool"] else {})


def lotus_running_text(page, url):
    text = page.text(" ")
    return {
        "price": price(regex_extract(r"[0-9.,]+\s*t[ỷỉy]", text)),
        "area": number(regex_extract(r"([0-9.,]+)\s*m[²2]", text)),
        "bedrooms": integer(regex_extract(r"([0-9]+)\s*phòng ngủ", text.lower())),
        "building_density": number(
            regex_extract(r"mật độ[\s\w]*?([0-9.,]+)\s*%", text.lower())
        ),
        "management_fee": number(
            regex_extract(
                r"(?:phí quản lý|phi quan ly)[:\s]*([0-9.,]+)",
                _extract_description(page),
            )
        ),
    }


def _parse_lotus(page, url):
    parsers_by_ascending_priority = (
        lotus_running_text,
        lotus_location,
        lotus_post,
        lotus_headline,
        lotus_specs,
        lotus_amenities,
    )
    return {
        name: value
        for parser in parsers_by_ascending_priority
        for name, value in parser(page, url).items()
        if value is not None
    }


def _parse_bamboo(page, url):
    items = page.texts("div.info-attr", glue=" ")
    keywords = bamboo.ATTRIBUTE_KEYWORDS
    items_by_field = {
        field: [item for item in items if kind(item, keywords) == field]
        for field in keywords
    }

    def extract_attribute(field, pattern):
        return first(
            regex_extract(pattern, item.lower())
            for item in reversed(items_by_field[field])
        )

    return {
        "property_type": first(page.texts("title")),
        "price": price(first(page.texts(".price"))),
        "area": number(extract_attribute("area", r"([0-9,.]+)\s*m\s*2")),
        "bedrooms": integer(extract_attribute("bedrooms", r"phòng ngủ\s*([0-9]+)")),
        "bathrooms": integer(
            extract_attribute("bathrooms", r"(?:nhà tắm|phòng tắm|toilet)\s*([0-9]+)")
        ),
        "legal_status": last(
            item.rpartition("Pháp lý")[2].strip()
            for item in items_by_field["legal_status"]
        ),
        **_parse_address(first(page.texts(".address"))),
    }


def _parse_mango(page, url):
    raw_values = {
        kind(item, mango.UNITS): item for item in page.texts("div~infor-data")
    }
    text = page.text(" ").lower()
    fields = {
        "price": price(raw_values.get("price")),
        "area": number(_strip_area_unit(raw_values.get("area"))),
    }
    fallbacks = (
        ("price", price, r"giá\s*:\s*([0-9,.]+\s*(?:tỷ|triệu))"),
        ("area", number, r"diện tích\s*:\s*([0-9,.]+)\s*m2"),
    )
    fields |= {
        name: parser(match)
        for name, parser, pattern in fallbacks
        if not fields[name] and (match := regex_extract(pattern, text))
    }
    address = regex_extract(r"địa chỉ\s*:\s*([^,]+,[^,]+,[^,]+)", text)
    other_fields = {
        "property_type": first(page.texts("h1")),
        "bedrooms": integer(raw_values.get("bedrooms")),
    }
    return fields | other_fields | _parse_address(address and address.strip())


def _parse_palm(page, url):
    rows = [row.texts("td") for row in page.all("table tr")]
    return {
        "property_type": first(page.texts("h1")),
        "price": price(first(page.texts("span.price"))),
        "area": number(_strip_area_unit(first(page.texts("span.area")))),
        **_parse_building_attributes(
            [row[i : i + 2] for row in rows for i in (0, 2) if len(row) >= i + 2],
            "tầng",
        ),
        **_parse_address(first(page.texts(".current-address"))),
    }


def _parse_reed(page, url):
    price_area_texts = [text.lower() for text in page.texts("div.price-area span")]
    pairs = [
        first(zip(li.texts("span.lbl"), li.texts("span.val")))
        for li in page.all("ul.pd-tien-ich li")
    ]
    address = first(
        text.replace("Địa chỉ:", "").strip() for text in page.texts("div.location")
    )
    return {
        "property_type": first(page.texts("h1")),
        "price": price(
            last(text for text in price_area_texts if regex_extract("tỷ|triệu", text))
        ),
        "area": number(
            _strip_area_unit(last(text for text in price_area_texts if "m2" in text))
        ),
        **_parse_building_attributes(list(filter(None, pairs)), "số tầng"),
        **_parse_address(address, ("city", "district")),
    }


_PORTAL_PARSERS = {
    "lotus": _parse_lotus,
    "bamboo": _parse_bamboo,
    "mango": _parse_mango,
    "palm": _parse_palm,
    "reed": _parse_reed,
}


def _links(page, portal, base_url):
    def to_absolute_urls(hrefs, absolute_prefix="\0"):
        return {
            (
                href
                if href.startswith(absolute_prefix)
                else f"{base_url}/{href.lstrip('/')}"
            )
            for href in hrefs
            if href
        }

    def get_listing_urls(hrefs):
        urls = (re.split("[?#]", urljoin(base_url, href))[0] for href in hrefs if href)
        return {url for url in urls if regex_extract(r"pr[0-9]{5,}\Z", url)}

    extractors = {
        "lotus": lambda: get_listing_urls(
            first(card.hrefs()) for card in page.all("div~card-full")
        )
        or get_listing_urls(page.hrefs()),
        "bamboo": lambda: to_absolute_urls(
            (
                h
                for h in page.hrefs("a.link-overlay")
                if regex_extract("^(?!.*/news/).*id", h)
            ),
            "http",
        ),
        "mango": lambda: to_absolute_urls(
            (
                h
                for h in page.hrefs()
                if regex_extract(
                    r"^(?!.*(?:dang-tin|moi-gioi|ho-tro)).*-[0-9]+\.html\Z", h
                )
            ),
            "http",
        ),
        "palm": lambda: to_absolute_urls(page.hrefs("article.property-item a.link")),
        "reed": lambda: to_absolute_urls(page.hrefs("ul.list-box li div.info h3 a")),
    }
    return extractors.get(portal, set)()


@cache
def usable_fetches(tables, log):
    """Return a log's deduplicated usable fetches in arrival order, each with its parsed `page`."""
    markers = "cf-turnstile|Just a moment|challenge-platform|Performing security|Checking your browser"
    fetches = {
        row["fetch_id"]: row
        for row in load(tables, log)
        if row["html"] and not regex_extract(markers, row["html"])
    }
    return [{**row, "page": tree(row["html"])} for _, row in sorted(fetches.items())]


@cache
def result_pages(tables):
    """Return the usable search page fetches, each with its set of `links`."""
    base_urls = {row["portal"]: row["base_url"] for row in load(tables, "portals")}
    fetches = usable_fetches(tables, "search_pages")
    return [
        {**row, "links": _links(row["page"], row["portal"], base_urls[row["portal"]])}
        for row in fetches
    ]


@cache
def listings(tables):
    """Parse one listing per usable detail page fetch from a known portal, in arrival order."""
    records = []
    for row in usable_fetches(tables, "detail_pages"):
        if row["portal"] in _PORTAL_PARSERS:
            record = _PORTAL_PARSERS[row["portal"]](row["page"], row["url"])
            if record.get("price") and record.get("area"):
                record.setdefault(
                    "price_per_m2", round(record["price"] / record["area"], 4)
                )
            fetch = {name: row[name] for name in ("fetch_id", "portal", "url")}
            records.append(
                {
                    **record,
                    **fetch,
                    "crawled_at": row["fetched_at"].isoformat(" ", "seconds"),
                }
            )
    return records


def get_earliest_listings(tables, portal=None):
    """Map each URL to the listing from its earliest usable fetch."""
    return {
        row["url"]: row
        for row in reversed(listings(tables))
        if portal in (None, row["portal"])
    }
