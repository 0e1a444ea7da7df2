"""Build absolute URLs from page links. A base URL is a scheme and host with no trailing slash."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from rooftally.functions.arrays import bind

_SCHEME_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATTERN = _SCHEME_PATTERN + "//[^/]*"


def prepend_base_url(base_url: Column, href: Column) -> Column:
    """Join `base_url` and `href` with exactly one slash, even if `href` is already absolute."""
    return concat(base_url, lit("/"), regexp_replace(href, r"\A/+", ""))


def prepend_base_url_if_relative(base_url: Column, href: Column) -> Column:
    """Return `href` unchanged if it starts with `http`, otherwise apply `prepend_base_url`."""
    return when(href.startswith("http"), href).otherwise(
        prepend_base_url(base_url, href)
    )


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve `href` against `base_url` as a browser would, dropping the query string and fragment."""

    def to_absolute_url(link: Column) -> Column:
        return (
            when(link.rlike(_SCHEME_PATTERN), link)
            .when(
                link.startswith("//"),
                concat(regexp_extract(base_url, _SCHEME_PATTERN, 0), link),
            )
            .otherwise(prepend_base_url(base_url, link))
        )

    url = bind(regexp_extract(href, r"\A\s*+([^?#]*+)", 1), to_absolute_url)
    return bind(
        url,
        lambda link: when(link.contains("./"), _remove_dot_segments(link)).otherwise(
            link
        ),
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            when(segment == ".", path)
            .when(segment == "..", regexp_replace(path, r"/[^/]*\z", ""))
            .otherwise(concat(path, lit("/"), segment))
        )

    segments = split(regexp_replace(url, _ORIGIN_PATTERN + "/?", ""), "/")
    return concat(
        regexp_extract(url, _ORIGIN_PATTERN, 0),
        aggregate(segments, lit(""), apply_segment),
    )
