"""Tests for batch job outputs, reports, idempotency and recovery from interrupted runs."""

import csv
import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit, sequence

from rooftally import cli
from rooftally.jobs import cleaning, ingestion, market, resume, snapshots
from rooftally.jobs.reporting import read_report
from rooftally.runtime import create_scratch_folder, get_shared_folder
from rooftally.schema import LISTING_FIELDS
from rooftally.sources.folders import CommitLog, Folder
from rooftally.sources.tables import CrawlLogs, read_table
from tests.conftest import nothing_is_small
from tests.support.compare import assert_rows_equal, rows
from tests.support.odd_tables import LOTUS_URL


@pytest.fixture
def logs(spark, built):
    return CrawlLogs.read(spark, built)


def _read_csv_records(folder, pattern="**/*.csv"):
    records = []
    for path in sorted(folder.glob(pattern)):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def _collect_new_urls(snapshot_df):
    return sorted(
        (row.target_id, row.url.removeprefix(LOTUS_URL))
        for row in snapshot_df.where("is_new").collect()
    )


def _raise_interrupted(*arguments, **options):
    raise InterruptedError


def test_incremental_ingestion_appends_each_listing_once(logs, tmp_path, reports):
    store_dir = str(tmp_path / "store")
    partial_logs = replace(
        logs, detail_pages=logs.detail_pages.where("portal = 'lotus'")
    )
    appended_per_run = [
        rows(ingestion.ingest_portals(run_logs, store_dir))
        for run_logs in (partial_logs, logs, logs)
    ]
    assert [len(run) for run in appended_per_run] == [3, 5, 0]
    stored_rows = _read_csv_records(tmp_path)
    assert sorted(row["url"] for row in stored_rows) == sorted(
        row["url"] for run in appended_per_run for row in run
    )
    assert all(tuple(row) == LISTING_FIELDS for row in stored_rows)
    assert "'stored_urls': 8" in reports.records[-1].message


def test_snapshot_refresh_is_per_target_and_atomic(
    spark, built, logs, tmp_path, monkeypatch, reports
):
    location = str(tmp_path)
    initial_df = read_table(spark, built, "saved_listings")
    first_run_df = snapshots.refresh_snapshots(
        logs,
        location,
        initial=initial_df,
        target_names=["flats"],
        start_pages={"flats": 3},
    )
    assert _collect_new_urls(first_run_df) == [(1, "/a-pr10003")]
    assert "{'target_id': 1, 'listings': 3, 'new': 1}" in reports.text

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_json", _raise_interrupted)
        snapshots.refresh_snapshots(logs, location)
    assert_rows_equal(
        snapshots.read_snapshots(spark, location).drop("row_id"), rows(first_run_df)
    )

    second_run_df = snapshots.refresh_snapshots(logs, location, initial=initial_df)
    assert _collect_new_urls(second_run_df) == [
        (1, "/a-pr10001"),
        (2, "/a-pr10006"),
        (3, "/a-pr10001"),
        (3, "/a-pr10006"),
    ]
    third_run_df = snapshots.refresh_snapshots(logs, location)
    assert not _collect_new_urls(third_run_df)
    assert_rows_equal(third_run_df.drop("is_new"), rows(second_run_df))
    version_dir = Path(CommitLog(spark, location).paths()[2]).name
    assert [
        tuple(row)
        for row in _read_csv_records(tmp_path, f"{version_dir}/target_id=1/*.csv")
    ] == [LISTING_FIELDS] * 4
    assert not list(tmp_path.glob("v*3-*/target_id=*"))


def test_refresh_writes_only_changed_partitions_and_reports_all_targets(
    spark, built, logs, tmp_path
):
    location = str(tmp_path)
    saved_df = read_table(spark, built, "saved_listings")
    extra_ids = explode(sequence(lit(100), lit(1199)).cast("array<bigint>"))
    unchanged_df = logs.targets.where("target_id = 2").withColumn(
        "target_id", extra_ids
    )
    extended_logs = replace(logs, targets=logs.targets.union(unchanged_df))
    initial_df = saved_df.unionByName(
        unchanged_df.selectExpr("target_id", "target_id AS row_id"),
        allowMissingColumns=True,
    )
    snapshots.refresh_snapshots(
        extended_logs, location, initial=initial_df, target_names=[]
    )
    snapshots.refresh_snapshots(extended_logs, location, target_names=["flats"])
    assert [path.name for path in tmp_path.glob("v*2-*/target_id=*")] == ["target_id=1"]
    report = {
        row.target_id: (row.listings, row.new)
        for row in read_report(spark, location, "targets").collect()
    }
    assert report[1] == (4, 2) and all(
        report[target_id] == (1, 0) for target_id in range(100, 1200)
    )


def test_missing_snapshots_read_as_empty_and_merge_output_is_timestamped(
    spark, logs, tmp_path, reports
):
    location = str(tmp_path / "snapshots")
    assert snapshots.read_snapshots(spark, location).isEmpty()
    snapshots.refresh_snapshots(logs, location)
    stored_df = snapshots.read_snapshots(spark, location)
    merged_df = snapshots.merge_snapshots(
        stored_df, str(tmp_path), datetime(2026, 5, 4, 3, 2)
    )
    posts = sorted((row.post_id, row.target_id) for row in merged_df.collect())
    assert posts == [("10001", 1), ("10003", 1), ("10006", 2)]
    assert len(_read_csv_records(tmp_path, "merged_20260504_0302*/*.csv")) == 3
    assert "Merged 6 snapshot rows into 3 posts" in reports.text
    assert_rows_equal(
        snapshots.merge_snapshots(merged_df, str(tmp_path)), rows(merged_df)
    )


def test_large_snapshot_preserves_row_order_across_files(spark, built, logs, tmp_path):
    sequence_df = spark.range(400).selectExpr(
        "id AS row_id", "1L AS target_id", "string(id) AS url"
    )
    initial_df = sequence_df.unionByName(
        read_table(spark, built, "saved_listings").limit(0), allowMissingColumns=True
    )
    with nothing_is_small(spark):
        snapshots.refresh_snapshots(
            logs, str(tmp_path), initial=initial_df, target_names=[]
        )
    assert len(list(tmp_path.glob("*/target_id=1/*.csv"))) > 1
    stored_rows = sorted(
        snapshots.read_snapshots(spark, str(tmp_path)).select("row_id", "url").collect()
    )
    assert [row.url for row in stored_rows] == [str(i) for i in range(400)]


def test_resumed_crawl_matches_uninterrupted_run(
    spark, built, logs, tmp_path, monkeypatch, reports
):
    progress_df = read_table(spark, built, "crawl_progress")
    location = str(tmp_path / "stopped")
    expected = rows(resume.resume_crawls(logs, progress_df, str(tmp_path / "whole")))
    assert "'field': 'post_id'" in reports.text

    writers = iter([resume.write_csv, _raise_interrupted])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(resume, "write_csv", lambda *arguments: next(writers)(*arguments))
        resume.resume_crawls(logs, progress_df, location, legs=3)
    assert (
        not resume.read_progress(spark, location).where("status = 'queued'").isEmpty()
    )

    # The restart must recover from the checkpoint alone.
    logs_without_search = replace(logs, search_pages=logs.search_pages.limit(0))
    assert_rows_equal(
        resume.resume_crawls(logs_without_search, progress_df.limit(0), location),
        expected,
    )
    assert resume.read_progress(spark, location).where("status = 'queued'").isEmpty()
    assert_rows_equal(resume.resume_crawls(logs, progress_df, location), expected)
    stored_rows = _read_csv_records(tmp_path / "stopped")
    assert sorted(row["url"] for row in stored_rows) == sorted(
        row["url"] for row in expected if row["status"] == "saved"
    )
    assert "Nhà & vườn" in {row["property_type"] for row in stored_rows}


def test_json_export_is_readable_and_replaced_on_rerun(spark, built, tmp_path):
    saved_df = read_table(spark, built, "saved_listings")
    ingestion.export_json(saved_df, str(tmp_path))
    ingestion.export_json(saved_df.where("row_id = 3"), str(tmp_path))
    assert [
        row.row_id for row in ingestion.read_json_export(spark, str(tmp_path)).collect()
    ] == [3]
    line = "".join(path.read_text("utf-8") for path in tmp_path.glob("v*2-*/*.json"))
    assert "Quận 7" in line and list(json.loads(line)) == ["row_id", *LISTING_FIELDS]


def test_cleaning_raises_on_missing_key_columns(spark, built, tmp_path):
    with pytest.raises(ValueError, match="district, area"):
        cleaning.clean_store(
            read_table(spark, built, "raw_listings").drop("area", "district"),
            str(tmp_path),
        )


def test_cleaning_and_model_input_skip_missing_optional_columns(
    spark, built, tmp_path, reports
):
    raw_df = read_table(spark, built, "raw_listings").drop(
        "floors", "legal_status", "has_gym"
    )
    cleaned_df = cleaning.clean_store(raw_df, f"{tmp_path}/clean")
    assert cleaned_df.columns == [
        *raw_df.columns,
        "price_vnd",
        "area_clean",
        "price_per_m2_clean",
    ]
    assert (
        f"Clean table: {cleaned_df.count()} rows" in reports.text
        and f"'post_id': {cleaned_df.count()}" in reports.text
    )
    assert (
        "outliers removed" in reports.text
        and reports.records[-1].message.count("'row_id'") == 5
    )
    model_input_df = cleaning.write_model_input(
        spark, f"{tmp_path}/clean", f"{tmp_path}/input"
    )
    assert len(model_input_df.columns) == 11
    assert_rows_equal(model_input_df, rows(cleaned_df))


def test_overview_is_published_in_both_sort_orders(spark, sample, tmp_path):
    raw_df, portals_df = (
        read_table(spark, sample, name) for name in ("raw_listings", "portals")
    )
    market.publish_overview(raw_df, portals_df, str(tmp_path))
    for ranking, metric in (
        ("by_listings", "listings"),
        ("by_median", "median_price_per_m2"),
    ):
        values = [
            float(row[metric])
            for row in _read_csv_records(tmp_path, f"*/{ranking}/*.csv")
        ]
        assert len(values) > 1 and values == sorted(values, reverse=True)


def test_source_quality_warns_about_empty_portals(spark, built, reports):
    market.score_source_quality(
        read_table(spark, built, "raw_listings"), read_table(spark, built, "portals")
    )
    assert sorted(record.args[0] for record in reports.records) == [
        "bamboo",
        "fern",
        "mango",
        "reed",
    ]


def test_source_reports_read_registered_files_and_skip_missing_files(
    spark, built, tmp_path, reports
):
    portals_df = read_table(spark, built, "portals")
    exports_dir = tmp_path / "exports [new]"
    exports_dir.mkdir()
    assert market.read_registered_exports(portals_df, str(exports_dir)).isEmpty()
    (exports_dir / "data-lotus.csv").write_text(
        "\ufeffPrice,Area\r\n1000,50\r\n3000,NA\r\n", "utf-8", newline=""
    )
    (exports_dir / "data-reed.csv").write_text(
        "bedrooms,area,price\n2,40,2000\n", "utf-8"
    )
    (exports_dir / "data-unregistered.csv").write_text("price,area\n1000,50\n", "utf-8")

    cli.main(
        [
            "sources",
            "--input",
            built,
            "--exports",
            str(exports_dir),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    quality, prices = (
        sorted(
            tuple(row.values())
            for row in _read_csv_records(tmp_path, f"out/*/{name}/*.csv")
        )
        for name in ("quality", "prices")
    )
    assert quality == [("lotus", "2", "50.0", "0.0"), ("reed", "1", "100.0", "100.0")]
    assert prices == [("lotus", "1", "1000.0", "50.0"), ("reed", "1", "2000.0", "40.0")]
    assert (
        len(_read_csv_records(tmp_path, "out/*/missing_rates/*.csv"))
        == 4 * portals_df.count()
    )
    assert "The export of portal palm has no rows" in reports.text


def test_read_model_input_parses_spreadsheet_csv(spark, tmp_path):
    content = '\ufeffdistrict,notes,price_vnd\r\n"Huế, ""cũ""",x,2e9\r\nAn,y,\r\n'
    (tmp_path / "input.csv").write_text(content, "utf-8", newline="")
    listings_df = cleaning.read_model_input(spark, f"{tmp_path}/input.csv")
    assert sorted(listings_df.collect()) == [(1, "An", None), (2, 'Huế, "cũ"', 2e9)]


def test_merge_can_retain_rows_with_null_post_id(spark, built, tmp_path):
    saved_df = read_table(spark, built, "saved_listings")
    merged_df = snapshots.merge_snapshots(
        saved_df, str(tmp_path), keep_unidentified=True
    )
    assert (
        merged_df.where("post_id IS NULL").count()
        == saved_df.where("post_id IS NULL").count()
        > 1
    )
    default_merged_df = snapshots.merge_snapshots(saved_df, str(tmp_path))
    assert_rows_equal(
        merged_df.dropna(subset="post_id"),
        rows(default_merged_df.dropna(subset="post_id")),
    )


def test_scratch_folder_is_under_shared_folder_and_rejects_existing_path(
    spark, tmp_path
):
    assert create_scratch_folder(spark, "test").startswith(get_shared_folder(spark))
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).make_temporary()


def test_cli_audits_input_folder(spark, tmp_path):
    (tmp_path / "data-a.csv").write_text("Price,colour,price\n1,red,2\n3\n")
    cli.main(["audit-files", "--input", str(tmp_path), "--output", f"{tmp_path}/audit"])
    audit_df = spark.read.parquet(CommitLog(spark, f"{tmp_path}/audit").latest()).drop(
        "absent_fields"
    )
    assert audit_df.collect() == [("data-a.csv", 3, 2, 1, "colour", "price")]


def test_cleaned_exports_produce_model_input_and_reports_with_logging_suppressed(
    spark, tmp_path, caplog
):
    caplog.set_level("ERROR", logger="rooftally")
    (tmp_path / "data-a.csv").write_text(
        "property_type,district,price,area\nA,B,1000,50\nC,B,1200,60\n"
    )
    cleaning.clean_export_folder(spark, str(tmp_path), f"{tmp_path}/clean")
    listings_df = cleaning.write_model_input(
        spark, f"{tmp_path}/clean", f"{tmp_path}/input"
    )
    assert sorted(row[:5] for row in listings_df.collect()) == [
        ("A", "B", 1e9, 50, 2e7),
        ("C", "B", 1.2e9, 60, 2e7),
    ]
    summary = read_report(spark, f"{tmp_path}/clean", "summary").first()
    assert (summary.n_rows, summary.nulls["url"], summary.outliers_removed) == (2, 2, 0)
    assert_rows_equal(
        read_report(spark, f"{tmp_path}/input", "first_rows"), rows(listings_df)
    )
