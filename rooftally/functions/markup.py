"""Select elements from an Arrow batch of browser-serialised HTML pages.

Spark has no built-in function for parsing nested HTML, so this step runs as vectorised Python.
Pages are tokenized without building a DOM tree: an element is the span from its opening tag to its
closing tag. The extracted text is interpreted by Column expressions in `rooftally.portals`.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTED_PATTERN = r""""[^"]*"|'[^']*'"""
# Match each comment, script and style block as a single tag, so its contents are ignored.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script[\s>].*?(?:</script\s*>|\z)|style[\s>].*?(?:</style\s*>|\z)"
    rf"|/?[a-z](?:{_QUOTED_PATTERN}|[^>])*(?:>|\z)|[!?][^>]*(?:>|\z))"
)
# Elements with no page text: HTML void elements, plus script and style, which are matched as single tags.
_LEAF_TAGS = (
    "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr|script|style"
)
# A delimiter byte that never occurs in UTF-8, and synthetic root tags that wrap each page.
_SPLIT_MARKER = b"\xff"
_PAGE_START, _PAGE_END = b"<#page>", b"</#page>"


class TagIndex:
    """A flat index of the tags of all pages. Position i refers to the i-th tag and the text that follows it."""

    def __init__(self, html: pa.Array):
        delimited = pc.replace_substring_regex(
            html.cast(pa.binary()), _TAG_PATTERN, _SPLIT_MARKER + rb"\0" + _SPLIT_MARKER
        )
        tokens = pc.split_pattern(
            pc.binary_join_element_wise(
                _PAGE_START, delimited, _PAGE_END, b"", _SPLIT_MARKER
            ),
            _SPLIT_MARKER,
        )
        flat_tokens = tokens.values.view(pa.string())
        tags, texts = (
            flat_tokens.take(np.arange(offset, len(flat_tokens), 2))
            for offset in (0, 1)
        )
        self.page_bounds = tokens.offsets.to_numpy().astype(np.int64) // 2

        stripped = pc.utf8_trim_whitespace(_unescape_html(texts))
        self.text_positions = np.flatnonzero(pc.binary_length(stripped))
        self.texts = stripped.take(self.text_positions)

        # Tags repeat across a portal's pages, so dictionary-encode them and parse each distinct tag once.
        encoded = tags.dictionary_encode()
        self.tags = encoded.dictionary
        self.tag_at = encoded.indices.to_numpy()
        self.names = pc.ascii_lower(_group(self.tags, r"\A</?(?P<name>[^\s/>]*)"))
        self.classes = _extract_attribute(self.tags, "class").fill_null("")
        is_leaf = _matches_regex(
            self.tags, rf"(?i)\A<(?:[!?]|(?:{_LEAF_TAGS})[\s/>])|/>\z"
        )
        depth_deltas = np.select(
            [_matches_regex(self.tags, r"\A</"), is_leaf], [-1, 0], 1
        )
        name_codes = self.names.dictionary_encode().indices.to_numpy()
        self.ends = _find_element_ends(
            depth_deltas[self.tag_at], name_codes[self.tag_at], self.page_bounds
        )

    def positions(self, selectors: tuple[str, ...], class_part: str) -> np.ndarray:
        """Return the positions of opening tags that match all `selectors` and whose class contains `class_part`."""
        mask = ~_matches_regex(self.tags, r"\A</") & _matches_regex(
            self.classes, rf"\Q{class_part}\E"
        )
        for selector in selectors:
            if selector.startswith("."):
                mask &= _matches_regex(
                    self.classes, rf"(?:\A|\s)\Q{selector[1:]}\E(?:\s|\z)"
                )
            elif selector.startswith("["):
                mask &= _matches_regex(
                    self.tags, _attribute_pattern(selector.strip("[]"))
                )
            else:
                mask &= np.asarray(pc.equal(self.names, selector))
        return np.flatnonzero(mask[self.tag_at])

    def joined_texts(
        self, starts: np.ndarray, ends: np.ndarray, separator: str
    ) -> pa.Array:
        """Join the stripped, non-empty text nodes of each span with `separator`."""
        span_ids, indices = _expand_ranges(
            *self.text_positions.searchsorted([starts, ends])
        )
        return pc.binary_join(
            _build_list_array(self.texts.take(indices), span_ids, len(starts)),
            separator,
        )


@dataclass(frozen=True)
class Elements:
    """A list of elements in document order for each of `n_rows` rows. Initially there is one row per page.

    `tight`, `spaced` and `href` return the value of each row's first element, or null if the row has no elements.
    """

    markup: TagIndex
    n_rows: int
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __or__(self, other: "Elements") -> "Elements":
        return self._at(
            *np.divmod(
                np.union1d(self._keys(self.starts), other._keys(other.starts)),
                self._stride,
            )
        )

    def where(self, mask: np.ndarray) -> "Elements":
        """Filter the elements by `mask`. Rows may become empty."""
        return replace(
            self, rows=self.rows[mask], starts=self.starts[mask], ends=self.ends[mask]
        )

    def find(self, *selectors: str, class_part: str = "") -> "Elements":
        """Find descendants matching all `selectors` (`div`, `.price`, `[href]`) whose class contains `class_part`."""
        max_previous_end = np.r_[0, np.maximum.accumulate(self._keys(self.ends))][:-1]
        outermost = self.where(self._keys(self.starts) >= max_previous_end)
        candidates = self.markup.positions(selectors, class_part)
        parents, match_indices = _expand_ranges(
            *candidates.searchsorted([outermost.starts + 1, outermost.ends])
        )
        return self._at(outermost.rows[parents], candidates[match_indices])

    def nth(self, index: int) -> "Elements":
        """Select each row's element at the zero-based `index`."""
        return self.where(
            np.arange(len(self.rows)) - self.rows.searchsorted(self.rows) == index
        )

    def children(self) -> "Elements":
        """Return the child elements and text nodes, excluding those with no text."""
        depths = np.cumsum(1 - np.bincount(self.markup.ends))
        parents, positions = _expand_ranges(self.starts, self.ends)
        is_direct_text = depths[positions] == depths[self.starts][parents]
        is_node_start = is_direct_text | np.roll(is_direct_text, 1)
        starts = positions[is_node_start]
        ends = positions[np.roll(is_node_start, -1)] + 1
        nodes = replace(
            self, rows=self.rows[parents[is_node_start]], starts=starts, ends=ends
        )
        return nodes.where(
            np.less(*self.markup.text_positions.searchsorted([starts, ends]))
        )

    def each(self, extract: Callable[["Elements"], pa.Array]) -> pa.Array:
        """Apply `extract` to each element and collect the non-null results into one list per row."""
        values = extract(
            replace(self, n_rows=len(self.rows), rows=np.arange(len(self.rows)))
        )
        return _build_list_array(
            values.drop_null(), self.rows[np.asarray(values.is_valid())], self.n_rows
        )

    def tight(self) -> pa.Array:
        """Concatenate the stripped text nodes without a separator."""
        return self._of_first(
            lambda first: self.markup.joined_texts(first.starts, first.ends, "")
        )

    def spaced(self) -> pa.Array:
        """Join the stripped, non-empty text nodes with a single space."""
        return self._of_first(
            lambda first: self.markup.joined_texts(first.starts, first.ends, " ")
        )

    def href(self) -> pa.Array:
        """Return the `href` attribute with HTML entities decoded."""
        return self._of_first(
            lambda first: _extract_attribute(
                self.markup.tags.take(self.markup.tag_at[first.starts]), "href"
            )
        )

    def _of_first(self, extract: Callable[["Elements"], pa.Array]) -> pa.Array:
        first = self.nth(0)
        indices = np.full(self.n_rows, -1)
        indices[first.rows] = np.arange(len(first.rows))
        return extract(first).take(pa.array(indices, mask=indices < 0))

    def _at(self, rows: np.ndarray, starts: np.ndarray) -> "Elements":
        return replace(self, rows=rows, starts=starts, ends=self.markup.ends[starts])

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        """Return an integer sort key per element that orders by row, then by position."""
        return self.rows * self._stride + positions

    @property
    def _stride(self) -> int:
        return len(self.markup.ends) + 1


def parse_html(html: pa.Array) -> Elements:
    """Parse non-null pages into one root element each. Invalid UTF-8 bytes become replacement characters."""
    try:
        html.validate(full=True)
    except pa.ArrowInvalid:
        html = pa.array(
            page.decode(errors="replace") for page in html.cast(pa.binary()).to_pylist()
        )
    tag_index = TagIndex(html)
    return Elements(
        tag_index,
        len(html),
        np.arange(len(html)),
        tag_index.page_bounds[:-1],
        tag_index.page_bounds[1:] - 1,
    )


def _find_element_ends(
    depth_deltas: np.ndarray, name_codes: np.ndarray, page_bounds: np.ndarray
) -> np.ndarray:
    """Return each element's end position, given every tag's depth delta (1 opens, -1 closes) and name code.

    An unclosed element ends with its parent, an unmatched closing tag is ignored, and any other tag ends at itself.
    """
    page_ids, ends = _expand_ranges(page_bounds[:-1], page_bounds[1:])
    # Among tags with the same name and nesting depth, a closing tag directly follows its opening tag.
    positions = np.flatnonzero(depth_deltas)
    positions = positions[name_codes[positions].argsort(kind="stable")]
    positions = positions[
        (depth_deltas[positions].cumsum() - (depth_deltas[positions] > 0)).argsort(
            kind="stable"
        )
    ]
    is_pair = (
        (np.diff(depth_deltas[positions]) == -2)
        & (np.diff(name_codes[positions]) == 0)
        & (np.diff(page_ids[positions]) == 0)
    )
    opening = positions[:-1][is_pair]
    closing = positions[1:][is_pair]
    ends[opening] = closing

    n_tags = len(depth_deltas)
    paired_deltas = np.bincount(opening, minlength=n_tags) - np.bincount(
        closing, minlength=n_tags
    )
    unclosed = np.flatnonzero((depth_deltas > 0) & (paired_deltas == 0))
    depths = paired_deltas.cumsum()
    closing_keys = np.sort(depths[closing] * n_tags + closing)
    ends[unclosed] = (
        closing_keys[
            closing_keys.searchsorted((depths[unclosed] - 1) * n_tags + unclosed)
        ]
        % n_tags
    )
    return ends


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open `[start, end)` ranges into parallel arrays of range indices and values."""
    sizes = (ends - starts).clip(0)
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + sizes - sizes.cumsum())[range_ids],
    )


def _build_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        parent_indices.searchsorted(np.arange(n_lists + 1)), values
    )


def _matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, pattern))


def _group(texts: pa.Array, pattern: str) -> pa.Array:
    return pc.struct_field(pc.extract_regex(texts, pattern), 0)


def _attribute_pattern(name: str) -> str:
    return rf"""(?i)\A<[a-z](?:{_QUOTED_PATTERN}|[^"'>])*?\s{name}(?P<value>\s*=\s*(?:{_QUOTED_PATTERN}|[^\s>]*)|[\s/>])"""


def _extract_attribute(tags: pa.Array, name: str) -> pa.Array:
    """Return the attribute's value: an empty string if it has no value, or null if the attribute is absent."""
    raw_values = _group(tags, _attribute_pattern(name))
    return _unescape_html(
        pc.replace_substring_regex(
            raw_values, r"""\A(?:\s*=\s*["']?|[\s/>])|["']\z""", ""
        )
    )


def _unescape_html(texts: pa.Array) -> pa.Array:
    has_ampersand = pc.match_substring(texts, "&")
    distinct = texts.filter(has_ampersand).dictionary_encode()
    decoded = pa.array(map(unescape, distinct.dictionary.to_pylist()), pa.string())
    return pc.replace_with_mask(texts, has_ampersand, decoded.take(distinct.indices))
