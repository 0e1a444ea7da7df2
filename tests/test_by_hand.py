"""Check keyword lists and results against hard-coded values, to catch bugs shared with the reference code."""

from rooftally.functions.cells import NULL_TOKENS
from rooftally.functions.places import DISTRICTS, MERGED_DISTRICTS
from rooftally.functions.values import NO_WORDS, YES_WORDS
from rooftally.plans import cleaning
from rooftally.plans.extraction import CHALLENGE_MARKERS
from rooftally.portals import bamboo, lotus, mango
from rooftally.runtime import create_small_df
from rooftally.schema import LISTING_FIELDS, LISTING_TEXT_SCHEMA
from rooftally.sources.progress import get_latest_states, explode_url_states


def _format_keywords(keywords):
    return "; ".join(
        f"{field}: {', '.join(words)}" for field, words in keywords.items()
    )


def _create_raw_listings(spark, listings):
    """Build a raw listings DataFrame from (file, title, price, area) tuples, all in one district."""
    records = [
        {"district": "D", **dict(zip(("file", "property_type", "price", "area"), row))}
        for row in listings
    ]
    rows = [
        (row_id, record["file"], *map(record.get, LISTING_FIELDS))
        for row_id, record in enumerate(records)
    ]
    return create_small_df(
        spark, rows, f"row_id bigint, source_file string, {LISTING_TEXT_SCHEMA}"
    )


def test_null_tokens_and_challenge_markers():
    null_tokens = "|NA|N/A|n/a|#N/A|#N/A N/A|#NA|<NA>|NULL|null|None|NaN|nan|-NaN|-nan|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN"
    markers = "cf-turnstile|Just a moment|challenge-platform|Performing security|Checking your browser"
    assert set(NULL_TOKENS) == set(null_tokens.split("|")) and set(
        CHALLENGE_MARKERS
    ) == set(markers.split("|"))


def test_districts():
    assert ", ".join(DISTRICTS) == (
        "quận 1, quận 2, quận 3, quận 4, quận 5, quận 6, quận 7, quận 8, quận 9, quận 10, quận 11, quận 12, bình tân, "
        "bình thạnh, gò vấp, phú nhuận, tân bình, tân phú, thủ đức, bình chánh, cần giờ, củ chi, hóc môn, nhà bè"
    )
    assert MERGED_DISTRICTS == {
        "quận 2": "TP. Thủ Đức",
        "quận 9": "TP. Thủ Đức",
        "thủ đức": "TP. Thủ Đức",
    }


def test_specification_and_amenity_keywords():
    assert _format_keywords(lotus.SPEC_KEYWORDS) == (
        "area: diện tích; area_used: dt sử dụng; price: mức giá; price_per_m2: giá/m², giá trên m²; floors: số tầng; "
        "floors_apartment: tầng; bedrooms: phòng ngủ; bathrooms: toilet, phòng tắm; frontage: mặt tiền; "
        "acces_road: đường vào; house_direction: hướng nhà, hướng cửa chính; balcony_direction: hướng ban công; "
        "year_built: năm xây dựng; legal_status: pháp lý; furniture_state: nội thất; has_garage: gara, chỗ để xe hơi; "
        "has_pool: hồ bơi; has_elevator: thang máy; has_security: bảo vệ, an ninh; has_parking: chỗ để xe, bãi đậu xe; "
        "management_fee: phí quản lý; has_gym: gym; has_supermarket: siêu thị, trung tâm thương mại; "
        "building_density: mật độ xây dựng; project_name: tên dự án"
    )
    assert _format_keywords(lotus.DESCRIPTION_AMENITIES) == (
        "has_garage: hầm để xe, gara, ô tô vào nhà, ô tô đỗ cửa; has_pool: hồ bơi, bể bơi, swimming pool; "
        "has_elevator: thang máy, thang may, elevator; has_security: bảo vệ 24, an ninh 24, security, bảo vệ tòa nhà; "
        "has_parking: chỗ để xe, bãi đỗ xe, parking, bãi xe, để xe máy"
    )
    assert _format_keywords(lotus.PAGE_AMENITIES) == (
        "has_swimming_pool: hồ bơi, bể bơi; has_gym: gym, fitness, phòng tập; "
        "has_supermarket: siêu thị, trung tâm thương mại, shophouse"
    )


def test_lotus_and_boolean_keywords():
    assert _format_keywords(lotus.HEADLINE_KEYWORDS) == "price: giá, tỷ, triệu"
    assert (
        _format_keywords(lotus.DETAIL_KEYWORDS)
        == "date: ngày đăng; type: loại tin; id: mã tin"
    )
    assert ", ".join(lotus.URGENT_WORDS) == "gấp, hot, urgent"
    assert (
        ", ".join(lotus.NAVIGATION_BREADCRUMBS)
        == "trang chủ, mua bán, cho thuê, lotus.example"
    )
    assert (
        ", ".join(lotus.GENERIC_BREADCRUMBS)
        == "Trang chủ, Mua bán, Cho thuê, Hà Nội, Hồ Chí Minh, Đà Nẵng"
    )
    assert ", ".join(lotus.PROJECT_LINKS) == "/du-an-, /project"
    assert (
        "|".join(YES_WORDS) == "có|co |yes|✓|x"
        and "|".join(NO_WORDS) == "không|khong|no"
    )


def test_bamboo_and_mango_keywords():
    assert _format_keywords(bamboo.ATTRIBUTE_KEYWORDS) == (
        "area: diện tích; bedrooms: phòng ngủ; bathrooms: nhà tắm, phòng tắm, toilet; legal_status: pháp lý"
    )
    assert (
        _format_keywords(mango.UNITS)
        == "price: tỷ, triệu, tỉ; area: m2, m²; bedrooms: pn, phòng"
    )
    assert ", ".join(mango.SERVICE_PAGES) == "dang-tin, moi-gioi, ho-tro"


def test_cleaning_funnel(spark):
    # The valid listings cost 20, 21, 22, 23 and 27 million per m², so the IQR fences are 18 and 26.
    valid = [
        ("a", "T", price, "50") for price in ("1000", "1050", "1100", "1150", "1350")
    ]
    rejected = [
        valid[0],
        ("b", "T", "1000.0", "50"),
        ("b", "NA", "1000", "50"),
        ("b", "T", "99", "50"),
    ]
    assert sorted(
        cleaning.count_rows_by_stage(
            _create_raw_listings(spark, valid + rejected)
        ).collect()
    ) == [
        ("a", "kept", 4),
        ("a", "outlier", 1),
        ("a", "repeated", 1),
        ("b", "duplicate", 1),
        ("b", "incomplete", 1),
        ("b", "out_of_range", 1),
    ]


def test_source_overlap(spark):
    titles_by_file = {"a": "PPQRS", "b": "PQ", "c": "T"}
    raw_df = _create_raw_listings(
        spark,
        [
            (file, title, "1000", "50")
            for file, titles in titles_by_file.items()
            for title in titles
        ],
    )
    assert sorted(cleaning.compute_file_overlap(raw_df).collect()) == [
        ("a", "b", 2, 50.0),
        ("b", "a", 2, 100.0),
    ]


def test_cast_to_listing_schema(spark):
    raw_df = _create_raw_listings(
        spark, [("a", "NA", " 4.2e3", "72,5"), ("a", " T", "inf", "58f")]
    )
    typed_df = (
        cleaning.cast_to_listing_schema(raw_df)
        .orderBy("row_id")
        .select("property_type", "price", "area", "bad_cells")
    )
    assert typed_df.collect() == [(None, 4200.0, None, 1), (" T", None, None, 2)]


def test_latest_crawl_state(spark):
    # The last two JSON bodies are intentionally truncated.
    bodies = [
        '{"seen_urls": ["old"]}',
        '{"seen_urls": ["a", "a"], "remaining_queue": ["b"]}',
        '{"seen_urls": [',
        "",
    ]
    progress_df = create_small_df(
        spark,
        zip((1, 2, 3, 4), (7, 7, 7, 8), bodies),
        "save_id bigint, target_id bigint, body string",
    )
    states_df = (
        explode_url_states(get_latest_states(progress_df))
        .orderBy("target_id", "url")
        .drop("saved_at")
    )
    assert states_df.collect() == [
        (7, 2, 1, "a", True, False),
        (7, 2, 1, "b", False, True),
        (8, None, 1, None, None, None),
    ]
