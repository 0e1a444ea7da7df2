"""Check that queries handle empty input by returning no rows or reporting that there is no data."""

import pytest

from rooftally.queries import named_queries
from rooftally.schema import TABLE_SCHEMAS
from tests.support import odd_tables

EMPTY_RESULT_QUERIES = (
    *(
        "clean_listings",
        "clean_listing_files",
        "select_model_columns",
        "cleaning_funnel",
        "district_price_outliers",
    ),
    *(
        "source_overlap",
        "clean_district_medians",
        "district_market_overview",
        "source_quality_report",
    ),
    *(
        "pending_search_pages",
        "sample_crawl_queue",
        "target_crawl_coverage",
        "pages_to_district_prices",
    ),
    *(
        "ingest_all_portals",
        "refresh_target_snapshots",
        "resume_saved_crawls",
        "merge_target_snapshots",
    ),
    *(
        "export_listings_json",
        "feature_matrix",
        "split_price_histogram",
        "cv_fold_assignment",
        "density_clusters",
    ),
    *(
        "stream_ingest_listings",
        "stream_ingest_totals",
        "stream_listing_files",
        "stream_source_quality",
    ),
)


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    """Write a dataset in which every table except `portals` is empty."""
    tables = {
        **dict.fromkeys(TABLE_SCHEMAS, []),
        "portals": odd_tables.TABLES["portals"],
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.mark.parametrize("name", EMPTY_RESULT_QUERIES)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert named_queries()[name](spark, empty).collect() == []


def test_outlier_bounds_are_null_without_valid_rows(spark, empty):
    assert named_queries()["price_outlier_bounds"](spark, empty).collect() == [
        (0, None, None, None, None, 0, 0)
    ]
    assert named_queries()["approx_outlier_bounds"](spark, empty).collect() == [
        (0, None, None, None, None, 0)
    ]


@pytest.mark.parametrize("name", ["kmeans_elbow"])
def test_training_raises_on_empty_input(spark, empty, name):
    with pytest.raises(ValueError, match="There are no"):
        named_queries()[name](spark, empty)
