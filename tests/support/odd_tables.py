"""Edge-case rows for every input table. All listings, names and malformed files are synthetic."""

import json
import random
import unicodedata
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rooftally.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
LOTUS_URL = "https://lotus.example"
BLOCKED_HTML = "<html><script>load('challenge-platform')</script></html>"
# This local time does not exist in the tests' time zone (DST gap).
_START_TIME = datetime(2026, 3, 29, 2, 30, 0, 999_999)


def write_table(path: Path, table_name: str, records: list[dict]) -> None:
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(","))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records,
            pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields),
        ),
        path,
    )


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def _records_to_dicts(table_name: str, records: list[tuple]) -> list[dict]:
    columns = [field.split()[0] for field in TABLE_SCHEMAS[table_name].split(",")]
    return [dict(zip(columns, record, strict=True)) for record in records]


def _build_fetch_log(*fetches: tuple[str, str, str | None]) -> list[dict]:
    """Build a fetch log in which timestamps decrease as IDs increase and every fourth row is duplicated."""
    records = [
        (fetch_id, portal, url, _START_TIME - timedelta(minutes=fetch_id), html)
        for fetch_id, (portal, url, html) in enumerate(fetches, 1)
    ]
    return _records_to_dicts("search_pages", records[::-1] + records[::4])


def _build_page(body: str, title: str = "Tin") -> str:
    non_content_tags = (
        "<script>t='<h1>9 tỷ gym</h1></div>'</script><style>.price{}</style>"
    )
    head = f"<head><title>{title}</title>{non_content_tags}</head>"
    return (
        f"<!DOCTYPE html><html>{head}<!-- <h1>1 tỷ</h1> --><body>{body}</body></html>"
    )


def _build_search_page(*hrefs: str) -> str:
    cards = (
        f'<div class="x-card-full2"><a>.</a><a href="{h}"></a><a href="/b-pr99999"></a></div>'
        for h in hrefs
    )
    return _build_page("".join(cards))


def _build_divs(classes: str, *contents: str) -> str:
    return "".join(f'<div class="{classes}">{content}</div>' for content in contents)


def _build_spec_items(*pairs: tuple[str, str]) -> str:
    css_class = "re__pr-specs-content-item"
    return _build_divs(
        css_class,
        *(
            f'<b class="{css_class}-title">{label}</b><div class="{css_class}-value">{value}</div>'
            for label, value in pairs
        ),
    )


_PORTALS = [
    (name, f"https://{name}.example", f"data-{name}.csv")
    for name in "lotus bamboo mango palm reed fern".split()
]

_TARGETS = [
    (1, "flats", "lotus", f"{LOTUS_URL}/flats/p1//", "?v=1", 2, 5),
    (2, "houses", "lotus", f"{LOTUS_URL}/houses", None, 1, 3),
    (3, "houses again", "lotus", f"{LOTUS_URL}/houses", "", 1, 2),
    (4, "backwards", "lotus", f"{LOTUS_URL}/land", None, 9, 1),
    (5, "bamboo", "bamboo", "https://bamboo.example/s", None, 1, 2),
    (6, "mango", "mango", "https://mango.example/s/", None, 1, 2),
    (7, "palm", "palm", "https://palm.example/a.html/b.html", None, 1, 2),
    (8, "reed", "reed", "https://reed.example/s.htm", None, 1, 12),
    (9, "fern", "fern", "https://fern.example/s", None, 1, 2),
]

_SEARCH_PAGES = _build_fetch_log(
    (
        "lotus",
        f"{LOTUS_URL}/flats/p1//?v=1",
        _build_search_page(
            "/a-pr10001?x=1&amp;y=2#top", "a-pr10002", "/short-pr123", ""
        ),
    ),
    ("lotus", f"{LOTUS_URL}/flats/p2?v=1", BLOCKED_HTML),
    (
        "lotus",
        f"{LOTUS_URL}/flats/p2?v=1",
        _build_search_page(
            "//lotus.example/a-pr10003", "x/.././a-pr10001", "/a-pr10001"
        ),
    ),
    ("lotus", f"{LOTUS_URL}/flats/p2?v=1", _build_search_page("/a-pr10004")),
    ("lotus", f"{LOTUS_URL}/flats/p3?v=1", _build_search_page("/a-pr10003")),
    (
        "lotus",
        f"{LOTUS_URL}/flats/p4?v=1",
        _build_search_page(f"{LOTUS_URL}/a-pr10005"),
    ),
    ("lotus", f"{LOTUS_URL}/flats/p5?v=1", None),
    ("lotus", f"{LOTUS_URL}/flats/p5?v=1", ""),
    ("lotus", f"{LOTUS_URL}/houses", _build_search_page("/news")),
    (
        "lotus",
        f"{LOTUS_URL}/houses/p2",
        _build_page("<a href='/a-pr10001'>a</a><A HREF='/a-pr10006#x'>b</A>"),
    ),
    ("lotus", f"{LOTUS_URL}/land", _build_search_page("/a-pr10002")),
    ("lotus", f"{LOTUS_URL}/unplanned", _build_page("")),
    (
        "bamboo",
        "https://bamboo.example/s?cp=2",
        _build_page(
            "".join(
                f'<a class="link-overlay" href="{h}"></a>'
                for h in ("//a-id1", "/news/id2", "http://id3", "/x")
            )
        ),
    ),
    (
        "mango",
        "https://mango.example/s/page-2/",
        _build_page(
            "".join(
                f'<a title="a > b" href="{h}"></a>'
                for h in ("a-1.html", "/ho-tro-2.html", "/a-3.html?p")
            )
        ),
    ),
    (
        "palm",
        "https://palm.example/a/trang--2.html/b/trang--2.html",
        _build_page(
            '<a class="link" href="/no"></a>'
            '<article class="property-item"><p><a class="link" href="/1"></a></p></article>'
        ),
    ),
    (
        "reed",
        "https://reed.example/s.htm",
        _build_page(
            '<ul class="list-box"><li><div class="info">'
            '<h3><a href="1"></a><a href="http://x"></a></h3></div></li></ul>'
        ),
    ),
    ("fern", "https://fern.example/s", _build_search_page("/a-pr10009")),
)

_FULL_LOTUS_LISTING_HTML = _build_page(
    '<ul class="re__breadcrumb"><li><a href="/">TRANG CHỦ</a></li><li><a href="/du-an-1">Ngắn</a></li>'
    '<li><a href="/project/2">Vườn <b>Mây</b></a></li><li><a href="/q"> </a></li><li><a>Hà Nội</a></li></ul>'
    "<h1>\n Nhà &amp; vườn&nbsp;</h1><h1>Khác</h1>"
    + _build_divs(
        "re__agent-name re__agent-infor", "<b>Sàn Thử</b> <a>Xem thêm 3 tin</a>"
    )
    + _build_divs(
        "re__pr-short-info-item js__pr-short-info-item",
        "Khoảng giá 5,2 TỶ",
        "Giá tốt",
        "Rộng 80,5&nbsp;m²",
        "Sân",
    )
    + _build_divs(
        "re__pr-short-info-item js__pr-config-item",
        "Ngày đăng 31/02/2026",
        "Ngày đăng ?",
        "Loại tin <i>HOT</i>",
    )
    + _build_spec_items(
        ("Diện tích sàn:", "75 m2"),
        ("Số tầng", "3,9"),
        ("Số tầng", "?"),
        ("Tầng", "9999999999"),
        ("Pháp lý", ""),
    )
    + _build_spec_items(
        ("Chỗ để xe hơi", "Không có"),
        ("Thang máy", "không"),
        ("Giá/m²", "45,25 triệu"),
        ("Màu sơn", "xanh"),
    )
    + _build_divs(
        "re__pr-specs-content-item",
        "Mặt tiền<br><!-- 9 --><p>4 <b>m.</b></p>7",
        "<p>Toilet</p>",
    )
    + _build_divs(
        "js__detail-content-2",
        "<div>Phí quản lý: 12.5k.</div> SWIMMING POOL, thang&nbsp;máy, 2 Phòng ngủ",
    )
    + "<p>Mật độ xây dựng 1m² 35,5 %, gần siêu thị</p>"
)

_DETAIL_PAGES = _build_fetch_log(
    ("lotus", f"{LOTUS_URL}/a-pr10001", BLOCKED_HTML),
    ("lotus", f"{LOTUS_URL}/a-pr10001", _FULL_LOTUS_LISTING_HTML),
    ("lotus", f"{LOTUS_URL}/a-pr10001", _build_page("<h1>Đã gỡ</h1>")),
    ("lotus", f"{LOTUS_URL}/a-pr10002", None),
    (
        "lotus",
        f"{LOTUS_URL}/a-pr10003",
        _build_page(
            "<h1>Bán CHUNG CƯ mây Đông 2 - rẻ</h1>" + "chữ " * 30_000 + "6,9 tỉ, 64m2"
        ),
    ),
    (
        "lotus",
        f"{LOTUS_URL}/a-pr10005?from=list",
        _build_page(
            _build_divs(
                "re__pr-short-info-item js__pr-config-item",
                "Mã tin 12",
                "Mã tin 123456",
                "Mã tin 654321",
            )
            + _build_divs(
                "re__pr-short-info-item js__pr-short-info-item",
                "Mức giá 2 tỷ",
                "Mức giá Thỏa thuận",
            )
            + _build_divs("my-address-value", "")
            + _build_divs(
                "re__pr-description", unicodedata.normalize("NFD", "hồ bơi, gara")
            )
            + _build_spec_items(("Mức giá", "0"), ("Diện tích", "50"))
        ),
    ),
    ("lotus", f"{LOTUS_URL}/a-pr10006", "no markup at all"),
    (
        "bamboo",
        "https://bamboo.example/a-id1",
        _build_page(
            _build_divs("price", "1 tỷ 200 triệu", "1.2.3 tỷ", ". tỷ 5 triệu", "")
            + _build_divs("address", "A,, Quận 7 ,")
            + _build_divs(
                "info-attr",
                "Diện tích 60 m<sup>2</sup> 9 m2",
                "Diện tích phòng ngủ 4",
                "Toilet<b>2</b>",
            )
            + _build_divs(
                "info-attr", "Pháp lý a Pháp lý Sổ hồng", "Phòng ngủ 3", "Phòng ngủ: 5"
            ),
            title="Căn góc 🏡",
        ),
    ),
    (
        "bamboo",
        "http://id3",
        _build_page(
            _build_divs("info-attr", "PHÁP LÝ đủ") + _build_divs("address", "Huế")
        ),
    ),
    (
        "mango",
        "https://mango.example/a-1.html",
        _build_page(
            "<h1>Lô đất</h1>"
            + _build_divs("infor-data-x", "3 tỷ", "0 tỉ", "70 M2", "m²", "2PN")
            + "<p>Giá : 950 triệu. Diện tích: 40,5 m2. Địa chỉ:&nbsp;Phường 1, Quận 3, Sài Gòn</p>\n<p>Liên hệ</p>"
        ),
    ),
    (
        "mango",
        "https://mango.example/a-2.html",
        _build_page(_build_divs("infor-data", "0 tỷ", "0m2") + "Địa chỉ: a, b"),
    ),
    (
        "palm",
        "https://palm.example/1",
        _build_page(
            '<h1>Nhà</h1><p class="price">1</p><span class="price">Giá: 4 Ty</span>'
            '<span class="area">50 M<sup>2</sup></span>'
            '<p class="current-address">B,&nbsp;Quận 7 , C</p><table><tr><th>x</th></tr>'
            "<tr><td>Tầng, phòng ngủ</td><td>2</td><td>Hướng</td><td>Tây</td><td>Pháp lý</td><td>thừa</td></tr>"
            "<tr><td>Hướng ban công</td><td>Nam</td><td>Pháp lý</td></tr><tr><td>Số tầng</td><td>---</td></tr></table>"
        ),
    ),
    (
        "reed",
        "https://reed.example/1",
        _build_page(
            '<h1></h1><div class="price-area"><span>5 tỷ</span><span>30 triệu/M2</span></div>'
            '<div class="location"><b>Địa chỉ:</b> Quận 7, C</div><ul class="pd-tien-ich">'
            '<li><span class="lbl">Số tầng</span><span class="val">2 tầng</span></li>'
            '<li><span class="lbl">Số tầng</span></li>'
            '<li><span class="lbl">PHÁP LÝ</span><span class="val"></span></li></ul>'
        ),
    ),
    ("fern", f"{LOTUS_URL}/a-pr10004", _build_page(_build_divs("price", "7 tỷ"))),
)


def _save(
    seen_ids: list[int] | None, queued_ids: list[int] | None, **extra_fields: str
) -> str:
    seen_urls, queued_urls = (
        post_ids and [f"{LOTUS_URL}/a-pr{post_id}" for post_id in post_ids]
        for post_ids in (seen_ids, queued_ids)
    )
    return json.dumps(
        {"seen_urls": seen_urls, "remaining_queue": queued_urls, **extra_fields}
    )


_CHECKPOINTS = [
    (1, 1, _save([10003], [10004], saved_at="2026-05-01T00:00:00")),
    (2, 1, _save([10002, 10002], [], saved_at="2026-04-01T00:00:00")),
    (3, 1, _save([10001], [10005])[:-1]),
    (4, 1, _save([10001], [10005]) + " {}"),
    (5, 2, " " + _save([10003], [10003, 10001, 10001, 10002]) + "\n"),
    (6, 3, ""),
    (7, 3, "[{}]"),
    (8, 3, "{'seen_urls': []}"),
    (9, 3, '{"seen_urls": ["a"], "saved_at": {}'),
    (10, 4, _save(None, None)),
    (11, 5, _save([10007], [10008])),
    (12, 77, "{}"),
]

EDGE_CASE_STRINGS = (
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "line\nfeed",
    "carriage\r\nreturn\r",
    "\ttab",
    "#hash",
    "🏡",
    "Ａ",
    unicodedata.normalize("NFD", "Quận 7"),
)

_SAVED_LISTINGS = [
    {
        "row_id": 1,
        "target_id": 2,
        "post_id": "1",
        "url": f"{LOTUS_URL}/a-pr10001",
        "price": 100.0,
        "area": 3.0,
    },
    {
        "row_id": 2,
        "target_id": 1,
        "post_id": "1",
        "url": "",
        "price": 200.0,
        "area": 3.0,
        "is_urgent": False,
    },
    {"row_id": 3, "target_id": 1, "post_id": "1", "price": 1.0, "district": "Quận 7"},
    {"row_id": 4, "target_id": 2, "price": 5.0, "area": 0.0, "floors": 2},
    {"row_id": 5, "target_id": 3, "price": 6.0},
    {
        "row_id": 6,
        "target_id": 5,
        "post_id": "",
        "price": 1e-7,
        "area": 2.0,
        "price_per_m2": 9.0,
    },
    *(
        {
            "row_id": 10 + index,
            "target_id": 3,
            "post_id": text,
            "url": "NA",
            "ward": text,
            "has_gym": True,
        }
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ),
]

_EXPORT_FILES = [
    (
        "data-a.csv",
        '\ufeff Property-Type ,PRICE,Area,district,price,Ghi chú,HAS GYM\r\n"a ""b""\r\nc",3500,70,Q,1,,TRUE\r\n',
    ),
    (
        "data-b c+%.csv",
        'district,area,price,property_type\n\nQ,70,3500.0,"a ""b""\r\nc"\nQ, 60 ,3e3,x\\\n \nNA,"",1,2,3,4',
    ),
    (
        "data-c.csv",
        "property_type,district,price,area,ward\n"
        + "".join(f'n{i},Q,{3000 + i},60,"\n\n"\n' for i in range(8)),
    ),
    (
        "data-d.csv",
        "\n\r\nprice,area,district,property_type,url\n400000,6,Q,dear,u\n400000,6,Q,dear,u\n5\n",
    ),
    ("data-.csv", ""),
    ("data-[header].csv", "\ufeffurl,,\n"),
    ("Data-e.csv", "url\nx\n"),
    ("data-f.csv.bak", "url\nx\n"),
]


def _build_raw_listings() -> list[dict]:
    rng = random.Random(1)
    numeric_inputs = ["3", "3.9", "-2", "+81", "90.", ".5", " 4.2e3 "]
    numeric_inputs += ["72,5", "58f", "1_900", "inf", "1e999", "3e9", "NA", None]
    addresses = [
        "1 Lê Lợi, QUẬN 12",
        "Gò Vấp, gần quận 9",
        "quận 13",
        "Quận\u00a07",
        "Quận 100, Quận 3",
        "null",
        None,
    ]
    records = [
        {
            "source_file": rng.choice(
                ["data-lotus.csv"] * 3 + ["data-palm.csv", "data-archive.csv"]
            ),
            "url": rng.choice(
                [f"{LOTUS_URL}/a-pr10003", f"{LOTUS_URL}/A-PR10001", "N/A", None]
            ),
            "property_type": rng.choice([*EDGE_CASE_STRINGS, "nan"]),
            "district": rng.choice(["Quận 7"] * 4 + ["quận 7", "Gò Vấp", " ", None]),
            "price": rng.choice(
                [
                    "3500",
                    "3500.0",
                    "4200",
                    "2900",
                    "5100",
                    "100",
                    "500",
                    "500000",
                    "99",
                    "giá tốt",
                    "",
                ]
            ),
            "area": rng.choice(
                [
                    "70",
                    "70.0",
                    "64",
                    "81.5",
                    "55",
                    "20",
                    "5",
                    "1000",
                    "0",
                    "-4",
                    "64 m²",
                    None,
                ]
            ),
            "bedrooms": rng.choice(numeric_inputs),
            "frontage": rng.choice(numeric_inputs),
            "has_gym": rng.choice(["True", "FALSE", " true", "1", "có", "None"]),
            "seller_type": rng.choice([*EDGE_CASE_STRINGS, "", None]),
            "address_full": rng.choice(addresses),
            "post_date": rng.choice(
                ["29/02/2024", "29/02/2026", "1/2/2026", "2026-02-01", None]
            ),
            "crawled_at": rng.choice(
                [
                    "2026-03-29 02:30:00",
                    "2026-02-30 10:00:00",
                    "2026-02-01T10:00:00",
                    None,
                ]
            ),
        }
        for _ in range(240)
    ]
    hot_key_record = {
        "source_file": "data-palm.csv",
        "property_type": "hot",
        "district": "Huế",
        "price": "3000",
        "area": "60",
    }
    records += [
        {**hot_key_record, "city": rng.choice(["NA", "", None])} for _ in range(120)
    ] + records[:20]
    rng.shuffle(records)
    return [{"row_id": row_id, **record} for row_id, record in enumerate(records, -5)][
        ::-1
    ]


def _build_model_listings() -> list[dict]:
    """Build listings with a dense outlying cluster, a few isolated large properties and a third of the rows identical."""
    rng = random.Random(2)
    base_unit_prices = {"Quận 1": 120, "Quận 7": 70, "quận 7": 70, "Đông Anh": 25}
    records = []
    for index in range(300):
        district = rng.choice(list(base_unit_prices))
        area = (
            600 + index
            if index < 14
            else rng.randrange(250, 1000) if index < 22 else rng.randrange(40, 120, 5)
        )
        unit_price = (
            30 if index < 14 else base_unit_prices[district] * rng.uniform(0.8, 1.2)
        )
        price = round(area * unit_price, -2) * 1e6
        rooms = rng.choice([None, 0.0, 1.0, 2.0, 3.0])
        categorical_features = (
            rng.choice([None, "nan", "Sổ hồng"]),
            "Không rõ",
            rng.choice(EDGE_CASE_STRINGS),
        )
        numeric_features = (
            rooms,
            rng.choice([None, 1.0, 2.0]),
            float(index % 3),
            0.1,
            None,
        )
        records.append(
            (
                f"Nhà {index}",
                district,
                price,
                float(area),
                round(price / area, 2),
                *numeric_features,
                *categorical_features,
            )
        )
    records += [
        (
            "hot",
            "Huế",
            4.2e9,
            70.0,
            6e7,
            2.0,
            2.0,
            1.0,
            0.1,
            0.0,
            "Sổ hồng",
            "Không rõ",
            None,
        )
    ] * 151
    rng.shuffle(records)
    return _records_to_dicts(
        "model_listings",
        [(7 * index - 50, *record) for index, record in enumerate(records)][::-1],
    )


TABLES = {
    "portals": _records_to_dicts("portals", _PORTALS),
    "crawl_targets": _records_to_dicts("crawl_targets", _TARGETS),
    "search_pages": _SEARCH_PAGES,
    "detail_pages": _DETAIL_PAGES,
    "crawl_progress": _records_to_dicts("crawl_progress", _CHECKPOINTS),
    "saved_listings": _SAVED_LISTINGS,
    "listing_files": _records_to_dicts("listing_files", _EXPORT_FILES),
    "raw_listings": _build_raw_listings(),
    "model_listings": _build_model_listings(),
}
