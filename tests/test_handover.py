"""End-to-end tests from crawl logs to model input, validated against the cleaning SQL on the updated store."""

import duckdb
from pyspark.sql.functions import udf

from rooftally.jobs import cleaning
from rooftally.jobs.cleaning import read_model_input
from rooftally.jobs.handover import prepare_model_input
from rooftally.jobs.ingestion import ingest_portals
from rooftally.jobs.reporting import read_report
from rooftally.queries.cleaning_sql import CLEAN_LISTINGS
from rooftally.queries.shared_sql import text
from rooftally.runtime import create_small_df
from rooftally.schema import TABLE_SCHEMAS
from rooftally.sources.folders import CommitLog
from rooftally.sources.tables import CrawlLogs, read_table
from tests.support import odd_tables
from tests.support.compare import assert_rows_equal, rows


def _clean_with_duckdb(tables_dir, store_dir):
    with duckdb.connect() as connection:
        connection.execute(f"""
            CREATE TABLE raw_listings AS
            SELECT *, false AS is_new FROM '{tables_dir}/raw_listings.parquet'
            UNION ALL BY NAME
            SELECT *, true AS is_new, 1000000000 + row_number() OVER (ORDER BY url) AS row_id
            FROM read_csv('{store_dir}/*.csv', header = true, all_varchar = true, delim = ',', quote = '"', escape = '"')
        """)
        provenance_sql = (
            f"SELECT row_id, is_new, {text('source')} AS source FROM raw_listings"
        )
        result = connection.sql(
            f"FROM ({CLEAN_LISTINGS}) JOIN ({provenance_sql}) USING (row_id)"
        )
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def test_existing_and_new_listings_are_cleaned_together_and_rerun_adds_no_rows(
    spark, sample, tmp_path
):
    logs = CrawlLogs.read(spark, sample)
    initial_df = read_table(spark, sample, "raw_listings")
    store_dir = f"{tmp_path}/store"
    output_dir = f"{tmp_path}/output"
    first_run_df = prepare_model_input(logs, initial_df, store_dir, output_dir)
    expected = _clean_with_duckdb(sample, store_dir)
    assert_rows_equal(first_run_df, expected)
    assert {None, "bamboo", "mango"} <= {
        row["source"] for row in expected if row["is_new"]
    }

    assert_rows_equal(
        prepare_model_input(logs, initial_df, store_dir, output_dir),
        [row | {"is_new": False} for row in expected],
    )
    for folder in CommitLog(spark, f"{output_dir}/model_input").paths().values():
        assert_rows_equal(read_model_input(spark, folder).drop("listing_id"), expected)


def test_model_input_and_result_do_not_rescan_cleaned_files(
    spark, built, tmp_path, monkeypatch
):
    input_files_per_write = []
    original_write_csv = cleaning.write_csv

    def write_csv_spy(df, path):
        input_files_per_write.append(df.inputFiles())
        original_write_csv(df, path)

    monkeypatch.setattr(cleaning, "write_csv", write_csv_spy)
    logs = CrawlLogs.read(spark, built)
    initial_df = read_table(spark, built, "raw_listings")
    result_df = prepare_model_input(
        logs, initial_df, f"{tmp_path}/store", str(tmp_path)
    )
    assert_rows_equal(result_df, _clean_with_duckdb(built, f"{tmp_path}/store"))
    _, model_input_sources = input_files_per_write
    assert not model_input_sources and not result_df.inputFiles()


def test_stored_urls_are_skipped_and_counted_in_one_pass(
    spark, built, tmp_path, any_size
):
    urls = [
        None,
        "",
        "NA",
        "elsewhere",
        "elsewhere",
        f"{odd_tables.LOTUS_URL}/a-pr10001",
    ]
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    initial_df = create_small_df(spark, [(url,) for url in urls], "url string").where(
        count_rows_udf()
    )
    for n_new in (7, 0):
        appended_df = ingest_portals(
            CrawlLogs.read(spark, built), f"{tmp_path}/store", initial_df
        )
        assert appended_df.count() == n_new
        assert rows(read_report(spark, f"{tmp_path}/store", "stored_urls")) == [
            {"stored_urls": 9}
        ]
    assert rows_read.value == 2 * len(urls)
    assert "Join" not in appended_df._jdf.queryExecution().optimizedPlan().toString()


def test_preview_contains_lowest_row_ids_across_cleaned_files(spark, tmp_path):
    listings = [(7 * i % 40, f"Nhà {i}", "Huế", "3500", "70") for i in range(40)]
    edge_cases = [
        listings[0],
        (None, "No id", "Huế", "3500", "70"),
        (-1, None, "Huế", "3500", "70"),
        (-2, "", "", "", ""),
    ]
    schema = "row_id bigint, property_type string, district string, price string, area string"
    cleaned_df = cleaning.clean_store_to_csv(
        create_small_df(spark, [*listings, *edge_cases], schema).repartition(8),
        str(tmp_path),
    )
    stored_df = cleaning.read_clean_table(spark, str(tmp_path))
    assert (
        len(stored_df.inputFiles()) > cleaning.PREVIEW_ROWS
        and cleaned_df.columns == stored_df.columns
    )
    assert_rows_equal(cleaned_df, rows(stored_df))
    preview = rows(read_report(spark, str(tmp_path), "first_rows"))
    assert [row["row_id"] for row in preview] == [0, 0, 1, 2, 3]
    assert preview == rows(stored_df.orderBy("row_id").limit(cleaning.PREVIEW_ROWS))


def test_empty_input_commits_empty_tables_and_reports(spark, tmp_path):
    tables_dir = odd_tables.write(tmp_path, dict.fromkeys(TABLE_SCHEMAS, []))
    logs = CrawlLogs.read(spark, tables_dir)
    initial_df = read_table(spark, tables_dir, "raw_listings")
    assert not rows(
        prepare_model_input(logs, initial_df, f"{tmp_path}/store", f"{tmp_path}/output")
    )
    assert rows(read_report(spark, f"{tmp_path}/store", "stored_urls")) == [
        {"stored_urls": 0}
    ]
    for name in ("clean", "model_input"):
        assert not rows(read_report(spark, f"{tmp_path}/output/{name}", "first_rows"))
