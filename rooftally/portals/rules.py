"""Types and helpers for defining portal extraction rules.

Pages are parsed in two stages. Fragments are raw text and links, extracted from the HTML one Arrow batch at a
time. Fields are Column expressions over those fragments, and handle all type conversion and precedence.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lower, transform, zip_with

from rooftally.functions.arrays import bind, find_last
from rooftally.functions.markup import Elements
from rooftally.functions.text import classify_by_keywords
from rooftally.schema import LISTING_TYPES

Selector = Callable[[Elements], Elements]
Fields = dict[str, Column]
FieldParser = Callable[[Column], Fields]

PAIRS_TYPE = "array<struct<label: string, value: string>>"


@dataclass(frozen=True)
class Fragment:
    """The Spark type and extraction function for one part of a page."""

    type: str
    read: Callable[[Elements], pa.Array]


@dataclass(frozen=True, eq=False)
class PageRules:
    """Rules for extracting fragments from a page and parsing them into fields.

    `fields` receives the fragments as a struct. Preprocessing shared by several fields goes into `prepare`, whose
    results are added to that struct, replacing any fragments of the same name.
    """

    fragments: Mapping[str, Fragment]
    fields: FieldParser
    prepare: tuple[FieldParser, ...] = ()

    @classmethod
    def ranked(cls, *rule_sets: "PageRules") -> "PageRules":
        """Merge `rule_sets` in priority order, taking the first non-null value for each field."""

        def coalesce_fields(page: Column) -> Fields:
            candidates = defaultdict(list)
            for rules in rule_sets:
                for name, value in rules.fields(page).items():
                    candidates[name].append(value)
            return {name: coalesce(*values) for name, values in candidates.items()}

        fragments = {
            name: fragment
            for rules in rule_sets
            for name, fragment in rules.fragments.items()
        }
        return cls(
            fragments,
            coalesce_fields,
            tuple(dict.fromkeys(step for rules in rule_sets for step in rules.prepare)),
        )

    def record(self, page: Column, field_names: Sequence[str]) -> Column:
        """Build a struct of the given listing fields, with nulls for those these rules do not extract."""

        def build_struct(prepared_page: Column) -> Column:
            parsed = self.fields(prepared_page)
            missing = {
                name: expr(f"CAST(NULL AS {LISTING_TYPES[name]})")
                for name in field_names
                if name not in parsed
            }
            return F.struct(
                *((parsed | missing)[name].alias(name) for name in field_names)
            )

        prepared_fields = (
            field for step in self.prepare for field in step(page).items()
        )
        return bind(
            reduce(
                lambda struct, field: struct.withField(*field), prepared_fields, page
            ),
            build_struct,
        )


@dataclass(frozen=True)
class Portal:
    """Pagination and extraction rules for a listing site.

    `later_page(base_url, query, number)` builds the URL of a search page after the first. `ad_urls(page, base_url)`
    converts the `link_fragments` of a search page to an array of listing URLs. `ad` holds the detail page rules.
    """

    name: str
    later_page: Callable[[Column, Column, Column], Column]
    link_fragments: Mapping[str, Fragment]
    ad_urls: Callable[[Column, Column], Column]
    ad: PageRules


PAGE_TEXT = Fragment("string", Elements.spaced)


def first_text(*selectors: str, class_part: str = "") -> Fragment:
    """Return a fragment that extracts the text of the first matching element using `Elements.tight`."""
    return Fragment(
        "string", lambda page: page.find(*selectors, class_part=class_part).tight()
    )


def tight_texts(selector: Selector) -> Fragment:
    """Return a fragment that extracts the text of each selected element using `Elements.tight`."""
    return Fragment("array<string>", lambda page: selector(page).each(Elements.tight))


def spaced_texts(selector: Selector) -> Fragment:
    """Return a fragment that extracts the text of each selected element using `Elements.spaced`."""
    return Fragment("array<string>", lambda page: selector(page).each(Elements.spaced))


def hrefs(selector: Selector) -> Fragment:
    """Return a fragment that extracts the non-empty `href` values of the selected elements."""

    def extract_href(link: Elements) -> pa.Array:
        href = link.href()
        return pc.if_else(pc.equal(href, ""), None, href)

    return Fragment("array<string>", lambda page: selector(page).each(extract_href))


def make_pair(label: pa.Array, value: pa.Array) -> pa.Array:
    """Build label-value structs for a `PAIRS_TYPE` fragment. A struct is null if its label or value is null."""
    null_mask = pc.or_(label.is_null(), value.is_null())
    return pa.StructArray.from_arrays(
        [label, value], ["label", "value"], mask=null_mask
    )


def make_fragment_classifier(
    fragment_name: str, keywords: Mapping[str, Sequence[str]]
) -> FieldParser:
    """Return a `prepare` step that maps each string in an array fragment to a (`text`, `lowered`, `kind`) struct."""

    def classify_text(text: Column, lowered: Column) -> Column:
        return F.struct(
            text.alias("text"),
            lowered.alias("lowered"),
            classify_by_keywords(lowered, keywords).alias("kind"),
        )

    def classify_fragment(page: Column) -> Fields:
        texts = page[fragment_name]
        return {fragment_name: zip_with(texts, transform(texts, lower), classify_text)}

    return classify_fragment


def get_value_by_label(
    pairs: Column, keyword: str, unless: str | None = None
) -> Column:
    """Return the value of the last pair whose lowercased label contains `keyword` but not `unless`."""

    def label_matches(pair: Column) -> Column:
        label = lower(pair["label"])
        return (
            label.contains(keyword) & ~label.contains(unless)
            if unless
            else label.contains(keyword)
        )

    return find_last(pairs, label_matches)["value"]
