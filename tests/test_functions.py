"""Unit tests for the Column parsing functions and the HTML parser."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rooftally.functions import cells, markup, places, urls, values
from rooftally.runtime import create_small_df
from tests.support import slow_pages
from tests.support.compare import rows

BASE_URL = "https://site.example"
CASES = {
    "number": (
        values.parse_number,
        {
            "75 m²": 75,
            "75 m2": 752,
            "80,5": 80.5,
            "4 m.": 4,
            "-3": 3,
            "1.234,5": None,
            ".": None,
            "": None,
            "٣": None,
        },
    ),
    "integer": (
        values.parse_integer,
        {"3 phòng": 3, "3,9": 3, "2147483647,9": 2**31 - 1, "2147483648": None},
    ),
    "price": (
        values.parse_price,
        {
            **{
                "6,9\u00a0TỶ": 6900,
                "500 triệu": 500,
                "1 tỷ 200 triệu": 1000,
                "200 triệu, 1ty": 1000,
                "6,9 tỉ": 6.9,
            },
            **{"1,00005 tỷ": 1000, "0,75 triệu": 0.8, "5. tỷ": 5000, ". tỷ 5 triệu": 5},
            **{
                "1.2.3 tỷ 5 triệu": None,
                "... tỷ": None,
                "Thỏa thuận": None,
                ". 7": None,
            },
        },
    ),
    "flag": (
        values.parse_flag,
        {"Có": True, "không có": True, "KHÔNG": False, "co": None, "?": None, "": None},
    ),
    "district": (
        places.canonical_district,
        {
            "12 Lê Lợi, Quận 1": "Quận 1",
            "Quận 12": "Quận 1",
            "THỦ ĐỨC": "TP. Thủ Đức",
            "gò vấp": "Gò Vấp",
            "Huế": None,
        },
    ),
    "whole_district": (
        lambda text: places.canonical_district(text, whole_numbers=True),
        {"Quận 12": "Quận 12", "Quận 12, gần quận 1": "Quận 1", "Quận 13": None},
    ),
    "link": (
        lambda text: urls.resolve_url(lit(BASE_URL), text),
        {
            **{
                "/a?b=/../#c": f"{BASE_URL}/a",
                "a/b": f"{BASE_URL}/a/b",
                "../a/./b/../c": f"{BASE_URL}/a/c",
            },
            **{"//other.example/a": "https://other.example/a"},
            **{"http://other.example/a./b": "http://other.example/a./b"},
        },
    ),
    "number_cell": (
        lambda _: cells.number("text"),
        {
            **{"75": 75, " +81 ": 81, "90.": 90, ".5": 0.5, "4.2e3": 4200},
            **dict.fromkeys(
                [
                    "72,5",
                    "58f",
                    "1d",
                    "1_900",
                    "inf",
                    "NaN",
                    "1e999",
                    "0x1p3",
                    "5\n",
                    "\t5",
                    "",
                ]
            ),
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_functions_parse_text(spark, name):
    parser, expected = CASES[name]
    df = create_small_df(spark, [(text,) for text in [*expected, None]], "text string")
    assert dict(df.select("text", parser(col("text"))).collect()) == {
        **expected,
        None: None,
    }


_TEXT_NODES = ["x", " y\n", "&amp;", "&nbsp;", "1 &lt; 2"]
_LEAF_NODES = [
    *_TEXT_NODES,
    "<br>",
    '<img alt="<p>">',
    "<!-- <p> -->",
    "<script>'</p>'</script>",
]
_OPENING_TAGS = [
    "div",
    "p",
    'div class="a"',
    "p class='ab b'",
    'div title="class=a>" CLASS="b\na"',
]
_HTML_STRATEGY = st.recursive(
    st.sampled_from(_LEAF_NODES),
    lambda child_strategy: st.builds(
        lambda tag, children: f"<{tag}>{''.join(children)}</{tag.split()[0]}>",
        st.sampled_from(_OPENING_TAGS),
        st.lists(child_strategy, max_size=4),
    ),
)


def _child_texts(element):
    return element.children().each(markup.Elements.tight)


@settings(deadline=None)
@given(st.lists(_HTML_STRATEGY, max_size=3))
def test_selectors_match_reference_parser(documents):
    pages = markup.parse_html(pa.array(documents, pa.string()))
    trees = [slow_pages.tree(html) for html in documents]
    assert pages.spaced().to_pylist() == [tree.text(" ") for tree in trees]
    assert pages.find(".a").find("p").each(markup.Elements.tight).to_pylist() == [
        tree.texts(".a p") for tree in trees
    ]
    union = pages.find("div", ".b") | pages.find(class_part="ab")
    assert union.each(markup.Elements.spaced).to_pylist() == [
        tree.texts("div.b", "~ab", glue=" ") for tree in trees
    ]
    for divs, tree in zip(
        pages.find("div").each(_child_texts).to_pylist(), trees, strict=True
    ):
        for actual, node in zip(divs, tree.all("div"), strict=True):
            texts = (
                child.strip() if isinstance(child, str) else child.text()
                for child in node.children
            )
            assert actual == [text for text in texts if text]


def test_malformed_html_is_parsed_within_page_boundaries():
    # Synthetic, intentionally malformed HTML: unclosed elements, unmatched closing tags, a truncated tag and comment.
    pages = markup.parse_html(
        pa.array(
            [
                '<div><b>a<i>b</div></p>c < d<a href="e',
                "<div><b>f<!-- g",
                "h</b></div>i",
            ]
        )
    )
    assert pages.find("b").tight().to_pylist() == ["ab", "f", None]
    assert _child_texts(pages.find("div")).to_pylist() == [["ab"], ["f"], []]
    assert pages.spaced().to_pylist() == ["a b c < d", "f", "h i"]


def test_href_is_extracted_from_first_exact_attribute_match():
    links = {
        '<a href="/a?b=1&amp;c=2">': "/a?b=1&c=2",
        """<a title=' href="/no"' data-href="/no" HREF = '"yes"' href="/second">""": '"yes"',
        "<a href=/bare>": "/bare",
        '<a href="">': "",
        "<a href>": "",
        '<a hreflang="vi">': None,
    }
    pages = markup.parse_html(pa.array(f"{tag}</a>" for tag in links))
    assert (
        pages.find("a").href().to_pylist()
        == pages.find("a", "[href]").href().to_pylist()
        == list(links.values())
    )
