"""Check CSV export reading, auditing and cleaning against the standard library's CSV reader and pandas."""

from collections import Counter

import pandas as pd
import pytest

from rooftally.plans.cleaning import PROPERTY_KEY, UNKNOWN
from rooftally.queries import cleaning
from rooftally.runtime import create_small_df
from rooftally.schema import LISTING_FIELDS
from rooftally.sources.exports import audit_exports, parse_exports, read_exports
from tests.support.compare import assert_rows_equal, load
from tests.support.slow_exports import load_export_records, parsed_exports
from tests.support.slow_stats import within_iqr_fences


def test_read_listing_files(spark, tables):
    assert_rows_equal(
        cleaning.read_listing_files(spark, tables), load_export_records(tables)
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 150])
def test_oversized_files_are_read_in_splits(
    spark, tables, built, tmp_path, whole_file_bytes
):
    for row in load(tables, "listing_files"):
        (tmp_path / row["file_name"]).write_bytes(row["content"].encode())
    spark.conf.set(
        "spark.sql.files.maxPartitionBytes", "40" if tables == built else "20000"
    )
    try:
        assert_rows_equal(
            read_exports(spark, str(tmp_path), whole_file_bytes),
            load_export_records(tables),
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _expected_audits(tables):
    return [
        {
            "file_name": name,
            "n_columns": len(header),
            "n_records": len(records),
            "ragged_records": sum(len(record) != len(header) for record in records),
            "absent_fields": ",".join(sorted(set(LISTING_FIELDS) - set(header))),
            "unknown_columns": ",".join(sorted(set(header) - set(LISTING_FIELDS))),
            "colliding_columns": ",".join(
                sorted(column for column, n in Counter(header).items() if n > 1)
            ),
        }
        for name, (header, records) in parsed_exports(tables).items()
    ]


def test_header_audit(spark, tables):
    assert_rows_equal(
        cleaning.listing_file_header_audit(spark, tables), _expected_audits(tables)
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 150, 10**6])
def test_audit_is_independent_of_file_size_threshold(
    spark, built, tmp_path, whole_file_bytes
):
    for row in load(built, "listing_files"):
        (tmp_path / row["file_name"]).write_bytes(row["content"].encode())
    expected = [audit for audit in _expected_audits(built) if audit["n_columns"]]
    assert_rows_equal(audit_exports(spark, str(tmp_path), whole_file_bytes), expected)


def test_clean_listing_files(spark, tables):
    df = pd.DataFrame(
        load_export_records(tables),
        columns=["file_name", "record_no", *LISTING_FIELDS],
        dtype=object,
    )
    optional_cols = ["bedrooms", "bathrooms", "floors", "frontage", "acces_road"]
    for name in ("price", "area", *optional_cols):
        is_number = (
            df[name]
            .astype(str)
            .str.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
        )
        df[name] = df[name].where(is_number).astype(float)
    df = df.drop_duplicates(list(PROPERTY_KEY)).dropna(subset=list(PROPERTY_KEY))
    df = df.assign(price_vnd=df.price * 1e6, area_clean=df.area)
    df = df.query("5 <= area <= 1000 and 1e8 <= price_vnd <= 5e11")
    df = df[within_iqr_fences(df.price_vnd / df.area)]
    df = df.assign(
        price_per_m2_clean=(df.price_vnd / df.area).round(2),
        **{name: df[name].fillna(0.0) for name in optional_cols},
        **{
            name: df[name].where(df[name].notna(), UNKNOWN)
            for name in ("ward", "city", "legal_status")
        },
        **{
            name: df[name].astype(str).str.lower() == "true"
            for name in ("is_urgent", "has_gym")
        },
    )
    assert_rows_equal(
        cleaning.clean_listing_files(spark, tables), df.to_dict("records")
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_malformed_csv_parsing_is_independent_of_file_size_threshold(
    spark, tmp_path, whole_file_bytes
):
    # These files are intentionally malformed.
    files = {
        "data-stray.csv": (
            'url,city\nTV 55" wide,a\n"x\n\n"",y",b"\nlast,c\n',
            ['TV 55" wide', 'x\n\n",y', "last"],
        ),
        "data-cut.csv": ('url\r\nfirst\r\n"cut off\n', ["first", "cut off"]),
        "data-flips.csv": ('url,city\n"\n","\n"\n\n"\n",a\n', ["\n", "\n"]),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content.encode())
    actual = (
        read_exports(spark, str(tmp_path), whole_file_bytes)
        .select("file_name", "record_no", "url")
        .collect()
    )
    assert sorted(actual) == sorted(
        (name, *row) for name, (_, urls) in files.items() for row in enumerate(urls, 1)
    )


def test_archived_names_need_not_be_valid_paths(spark):
    names = ["data-../../a.csv", "data-10:00.csv"]
    files_df = create_small_df(
        spark,
        [(name, "url\nu\n") for name in [*names, "a.csv"]],
        "file_name string, content string",
    )
    assert sorted(row.file_name for row in parse_exports(files_df).collect()) == names
